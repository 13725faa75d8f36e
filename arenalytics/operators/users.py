"""The scraped user list and the enrichment runs built on it: cleaning,
resumable slices, lookups, duplicate reports, merging appended runs and
flattening each user's landed responses into the two stats tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalytics.functions.numbers import int_text, lenient_number
from arenalytics.functions.text import strip_ws, usable_name
from arenalytics.operators.ordering import number_rows

USER_COLUMNS = ("global_rank", "username", "display_name", "score", "country", "contests_attended",
                "page", "position")
LIST_ORDER = ("page", "position", "global_rank", "username")

#: Slots of the stored user list in one part.
PART_SLOTS = 100_000

LANGUAGE_HEADER = {"username": "username", "languagename": "languageName", "problemssolved": "problemsSolved"}


def clean_usernames(users: DataFrame) -> DataFrame:
    """Strip outer Unicode white space from usernames; drop blank or NULL
    names. 'N/A' is a name here. Other columns and repeats are kept."""
    out = users.withColumn("username", strip_ws("username"))
    out = out.where(F.col("username").isNotNull() & (F.col("username") != ""))
    return out.select(*USER_COLUMNS)


def _list_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in LIST_ORDER]


def numbered_users(spark: SparkSession, users: DataFrame) -> DataFrame:
    """Every slot (0-based) of the list in (page, position, rank, name) order, with its stripped name."""
    numbered = number_rows(spark, users.select(*LIST_ORDER), _list_order(), "n")
    return numbered.select((F.col("n") - 1).alias("slot"), strip_ws("username").alias("username"))


def store_slots(spark: SparkSession, users: DataFrame, path: str) -> None:
    """Number the user list once and store it in parts of ``PART_SLOTS`` slots, so that a slice needs only its own parts."""
    (numbered_users(spark, users).withColumn("part", F.floor(F.col("slot") / PART_SLOTS)).repartition("part")
     .write.partitionBy("part").parquet(path))


def stored_slice(slots: DataFrame, start: int = 0, count: int | None = None) -> DataFrame:
    """Slots ``start`` .. ``start + count - 1`` of a stored list. Blank slots keep their number but are dropped;
    ``count=None`` runs to the end."""
    if start < 0 or (count is not None and count < 0):
        raise ValueError("start and count must not be negative")
    wanted = (F.col("part") >= start // PART_SLOTS) & (F.col("slot") >= start)
    if count is not None:
        wanted &= (F.col("part") <= (start + count) // PART_SLOTS) & (F.col("slot") < start + count)
    return slots.where(wanted & (F.col("username") != "")).select("slot", "username")


def user_lookup(table: DataFrame, username: str | None = None, columns: list[str] | None = None) -> DataFrame:
    """Rows of one user (exact name) or of all, optionally only ``columns``,
    in the given order. Rows come back as stored."""
    out = table if not username else table.where(F.col("username") == username)
    return out.select(*columns) if columns else out


def duplicate_user_report(users: DataFrame) -> DataFrame:
    """Usernames listed more than once: rows, distinct countries (NULL is a
    value), the non-NULL countries in binary order, best numeric rank."""
    named = users.where(usable_name("username"))
    out = named.groupBy("username").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_distinct("country") + F.max(F.col("country").isNull().cast("int"))).cast("long")
        .alias("distinct_countries"),
        F.sort_array(F.collect_set("country")).alias("countries"),
        F.min(lenient_number("global_rank")).cast("long").alias("best_rank"))
    return out.where(F.col("rows") > 1)


def merge_batches(*batches: DataFrame, drop_repeated_headers: bool = True) -> DataFrame:
    """Concatenate the language stats of several runs, keep repeats, drop rows
    equal to the CSV header (unless told not to) and read the count as an
    integer."""
    if not batches:
        raise ValueError("give at least one batch")
    merged = batches[0]
    for b in batches[1:]:
        merged = merged.unionByName(b)
    header = ((F.col("username") == "username") & (F.col("languagename") == "languageName")
              & (F.col("problemssolved") == "problemsSolved"))
    if drop_repeated_headers:
        merged = merged.where(~F.coalesce(header, F.lit(False)))
    return merged.select(
        "username", "languagename", int_text("problemssolved").alias("problemssolved"))


def enrich_slice(slots: DataFrame, solved_flat: DataFrame, language_flat: DataFrame,
                 responses_meta: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Solved and language stats rows for one slice of the user list (``slot``, ``username``).

    ``solved_flat`` and ``language_flat`` are the flattened 'solved' and
    'languages' responses (one row per response, one per language item);
    ``responses_meta`` gives ``response_id, family, req_key, fetched_at`` so
    the latest response per user can be chosen. A user without a usable
    solved response gets an all-zero row. Language rows come from the user's
    latest 'languages' response, whatever became of the solved one.
    """
    meta = responses_meta.select("response_id", "family", "req_key", "fetched_at")

    def latest(family):
        m = meta.where(F.col("family") == family)
        return (m.groupBy("req_key")
                .agg(F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("response_id")))
    solved_ids = latest("solved")
    counts = ("easy", "medium", "hard", "ac_easy", "ac_medium", "ac_hard")
    solved = (slots.join(solved_ids, slots["username"] == solved_ids["req_key"], "left")
              .join(solved_flat.drop("username"), "response_id", "left")
              .select("slot", "username", *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in counts]))
    lang_ids = latest("languages")
    languages = (slots.join(lang_ids, slots["username"] == lang_ids["req_key"])
                 .join(language_flat.drop("username"), "response_id")
                 .select("slot", "username", "item_index", "languagename", "problemssolved"))
    return solved, languages


# Expected-result SQL (DuckDB).
USER_LOOKUP_SOLVED_SQL = "SELECT username, easy, ac_easy FROM solved_stats"

DUPLICATE_USER_REPORT_SQL = """
SELECT username, count(*) AS rows,
       count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) AS distinct_countries,
       coalesce(list_sort(list_distinct(list(country) FILTER (WHERE country IS NOT NULL))),
                CAST([] AS VARCHAR[])) AS countries,
       CAST(min(TRY_CAST(trim(global_rank) AS DOUBLE)) AS BIGINT) AS best_rank
FROM ranked_users
WHERE username IS NOT NULL AND username NOT IN ('', 'N/A', 'NA', 'None', 'null')
GROUP BY username HAVING count(*) > 1"""

MERGE_BATCHES_SQL = """
SELECT username, languagename,
       TRY_CAST(NULLIF(regexp_extract(problemssolved, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS INTEGER) AS problemssolved
FROM language_stats
WHERE NOT coalesce(username = 'username' AND languagename = 'languageName'
                   AND problemssolved = 'problemsSolved', false)"""

NORMALIZE_SUBMISSIONS_SQL = """
SELECT submission_id, username, title, title_slug, status_display, lang, submitted_epoch,
       CASE WHEN is_accepted IN ('True', 'true', '1') THEN true
            WHEN is_accepted IN ('False', 'false', '0') THEN false END AS is_accepted,
       landed_at
FROM submissions"""
