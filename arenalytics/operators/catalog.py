"""Problem catalog queries: counts, filters, pages, details and families of
similar problems. The catalog is small next to the event tables, but nothing
here assumes it fits in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenalytics.operators.submissions import LEVEL_SQL, level_label
from arenalytics.session import checkpoint_root

SIMILAR_SCHEMA = "array<struct<title:string,titleSlug:string,difficulty:string>>"
PROBLEM_COLUMNS = ("question_id", "frontend_id", "title", "title_slug", "difficulty", "is_paid_only")


def catalog_counts(problems: DataFrame) -> DataFrame:
    """Problems per level plus an All total, in one rollup."""
    out = problems.select(level_label("difficulty").alias("lv")).rollup("lv").agg(
        F.count(F.lit(1)).alias("count"), F.grouping("lv").alias("g"))
    return out.select(F.when(F.col("g") == 1, "All").otherwise(F.col("lv")).alias("difficulty"),
                      "count")


def split_tags(tags: str | None) -> list[str]:
    """Space-separated tag slugs; empty items are ignored."""
    return [t for t in (tags or "").split(" ") if t]


def filter_problems(problems: DataFrame, tags: str | None = None, difficulty: str | None = None,
                    match: str = "all") -> DataFrame:
    """Problems carrying all (or any) of the tag slugs, at the given level
    (EASY, MEDIUM or HARD, compared with the upper-cased difficulty)."""
    if match not in ("all", "any"):
        raise ValueError(f"match must be 'all' or 'any', got {match!r}")
    wanted = split_tags(tags)
    df = problems
    if wanted:
        slugs = F.transform("topic_tags", lambda t: t["slug"])
        tests = [F.coalesce(F.array_contains(slugs, t), F.lit(False)) for t in wanted]
        cond = tests[0]
        for t in tests[1:]:
            cond = (cond & t) if match == "all" else (cond | t)
        df = df.where(cond)
    if difficulty:
        df = df.where(F.upper("difficulty") == difficulty.upper())
    return df


def page_problems(problems: DataFrame, tags: str | None = None, difficulty: str | None = None,
                  match: str = "all", limit: int | None = None, skip: int | None = None) -> DataFrame:
    """One page of the filtered list, ordered by question_id, with the number
    of all matches and the page size on every row. The limit is 20, or 1 when
    only ``skip`` is given."""
    if limit is None:
        limit = 1 if skip is not None else 20
    skip = skip or 0
    if limit < 0 or skip < 0:
        raise ValueError("limit and skip must not be negative")
    matches = filter_problems(problems, tags, difficulty, match).select(*PROBLEM_COLUMNS)
    total = matches.agg(F.count(F.lit(1))).scalar()
    page = matches.orderBy("question_id").offset(skip).limit(limit)
    # The page holds at most ``limit`` rows, so numbering it in one pass is cheap.
    w = Window.orderBy("question_id")
    return page.select((F.row_number().over(w) + F.lit(skip)).cast("long").alias("row_num"),
                       *PROBLEM_COLUMNS, total.alias("totalQuestions"),
                       F.count(F.lit(1)).over(Window.partitionBy()).alias("count"))


def problem_details(problems: DataFrame, title_slug: str | None = None,
                    base_url: str = "https://site.example") -> DataFrame:
    """Detail fields of one problem (by exact slug) or of all, with a link."""
    df = problems if not title_slug else problems.where(F.col("title_slug") == title_slug)
    return df.select(
        "question_id",
        F.concat(F.lit(base_url.rstrip("/") + "/problems/"), F.col("title_slug")).alias("link"),
        F.col("frontend_id").alias("questionFrontendId"), F.col("title").alias("questionTitle"),
        F.col("title_slug").alias("titleSlug"), "difficulty", F.col("is_paid_only").alias("isPaidOnly"),
        F.col("content").alias("question"), F.col("topic_tags").alias("topicTags"), "hints",
        "likes", "dislikes", F.col("similar_questions").alias("similarQuestions"))


def similar_links(problems: DataFrame) -> DataFrame:
    """Undirected links (src, dst) between catalog problems, both directions.
    Text that is not a JSON list gives none."""
    ids = problems.select(F.col("question_id").alias("dst"), F.col("title_slug").alias("slug"))
    items = problems.where(F.ltrim("similar_questions").startswith("[")).select(
        F.col("question_id").alias("src"),
        F.explode(F.from_json("similar_questions", SIMILAR_SCHEMA)).alias("item"))
    one_way = (items.join(ids, F.col("item.titleSlug") == F.col("slug"))
               .where(F.col("src") != F.col("dst")).select("src", "dst"))
    both = one_way.unionByName(one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.distinct()


def similar_problem_groups(spark: SparkSession, problems: DataFrame) -> DataFrame:
    """Connected families of problems through similar-question links: each
    problem gets the smallest question_id of its family and the family size.

    Minimum-label propagation with pointer jumping: every round each problem
    takes the smallest label among itself and its neighbours, then the label
    of its label, until no label changes. Labels are always members of the
    problem's own family and never grow, so the fixed point is the family's
    smallest id. Each round is two joins and an aggregate; labels are
    checkpointed to the shared checkpoint folder so lineage stays short.
    """
    checkpoint_root(spark)
    edges = similar_links(problems).checkpoint()
    labels = problems.select(F.col("question_id").alias("node"),
                             F.col("question_id").alias("label")).checkpoint()
    while True:
        offered = (edges.join(labels, edges["src"] == labels["node"])
                   .select(F.col("dst").alias("node"), F.col("label").alias("offer")))
        best = offered.groupBy("node").agg(F.min("offer").alias("offer"))
        hooked = labels.join(best, "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", F.coalesce("offer", "label")).alias("label"))
        jumps = hooked.select(F.col("node").alias("via"), F.col("label").alias("via_label"))
        new = (hooked.join(jumps, hooked["label"] == jumps["via"], "left")
               .select("node", "old", F.least("label", F.coalesce("via_label", "label")).alias("label"))
               .checkpoint())
        changed = new.where(F.col("label") != F.col("old")).limit(1).count()
        labels = new.select("node", "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("question_id"),
                                              F.col("label").alias("group_id"), "group_size")

CATALOG_COUNTS_SQL = f"""
SELECT {LEVEL_SQL} AS difficulty, count(*) AS count FROM problems GROUP BY 1
UNION ALL SELECT 'All', count(*) FROM problems"""

FILTER_PROBLEMS_ARRAY_HASH_TABLE_MEDIUM_SQL = """
SELECT question_id, frontend_id, title, title_slug, difficulty, is_paid_only FROM problems
WHERE list_contains(list_transform(topic_tags, lambda t: t.slug), 'array')
  AND list_contains(list_transform(topic_tags, lambda t: t.slug), 'hash-table')
  AND upper(difficulty) = 'MEDIUM'"""

PAGE_PROBLEMS_SKIP20_LIMIT20_SQL = """
WITH n AS (SELECT row_number() OVER (ORDER BY question_id) AS row_num, question_id, frontend_id,
                  title, title_slug, difficulty, is_paid_only FROM problems),
p AS (SELECT * FROM n WHERE row_num BETWEEN 21 AND 40)
SELECT p.*, (SELECT count(*) FROM problems) AS totalQuestions, (SELECT count(*) FROM p) AS count FROM p"""

PROBLEM_DETAILS_SQL = """
SELECT question_id, 'https://site.example/problems/' || title_slug AS link,
       frontend_id AS questionFrontendId, title AS questionTitle, title_slug AS titleSlug, difficulty,
       is_paid_only AS isPaidOnly, content AS question, topic_tags AS topicTags, hints, likes, dislikes,
       similar_questions AS similarQuestions
FROM problems"""
