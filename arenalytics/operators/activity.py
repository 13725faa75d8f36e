"""Per-user activity statistics computed from submission events.

The event table is the largest input and one account may hold a tenth of it.
Every query here therefore aggregates with partial (map-side) aggregation
before it shuffles by user, limits top-N lists with ranking windows that Spark
applies before the shuffle, and orders a user's events only inside (user, day)
partitions, never across a whole user's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalytics.functions.numbers import int_text
from arenalytics.functions.text import usable_name
from arenalytics.operators.reports import _INT, drop_header_users
from arenalytics.operators.submissions import (
    JOINED_CTE,
    LEVELS,
    UNIQUE_SUBMISSIONS_CTE,
    catalog,
    joined_submissions,
    submitted_at,
    unique_submissions,
    with_time,
)


def _require_limit(limit) -> int:
    if isinstance(limit, bool) or not isinstance(limit, int) or limit < 0:
        raise ValueError(f"limit must be a whole number of at least 0, got {limit!r}")
    return limit


def daily_submission_counts(submissions: DataFrame) -> DataFrame:
    """Submissions of any status per user and UTC day; idle days have no row."""
    s = with_time(unique_submissions(submissions)).where(F.col("sec").isNotNull())
    return (s.groupBy("username", "day").agg(F.count(F.lit(1)).alias("submissions")))


def _per_problem(joined: DataFrame) -> DataFrame:
    """One row per (user, level, problem): submissions and accepted ones."""
    return (joined.groupBy("username", "level", "title_slug")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.col("accepted").cast("long")).alias("a")))


def _tried_problems(submissions: DataFrame) -> DataFrame:
    """One row per (user, problem) and whether it was ever accepted. Repeated
    landings of a submission change nothing here, so they stay in."""
    return (with_time(submissions).groupBy("username", "title_slug")
            .agg(F.max("accepted").alias("solved")))


def _level_struct(level: str | None, count, subs, ac_count, ac_subs):
    return F.struct(F.lit(level if level else "All").alias("difficulty"),
                    count.alias("count"), subs.alias("submissions"),
                    ac_count.alias("ac_count"), ac_subs.alias("ac_submissions"))


def submit_stats(submissions: DataFrame, problems: DataFrame) -> DataFrame:
    """Per user and level (plus All): distinct problems tried and accepted,
    submissions made and accepted. Levels without activity give zeros."""
    return _stats_by_level(_per_problem(joined_submissions(submissions, problems)))


def submit_stats_from_status(status: DataFrame, problems: DataFrame) -> DataFrame:
    """The same statistics from the stored standing of every user on every problem."""
    return _stats_by_level(status.join(catalog(problems), "title_slug").select(
        "username", "level", F.col("submissions").alias("n"), F.col("accepted_submissions").alias("a")))


def _stats_by_level(pp: DataFrame) -> DataFrame:
    aggs = []
    for lv in LEVELS:
        here = F.col("level") == lv
        aggs += [F.count_if(here).alias(f"{lv}_c"),
                 F.sum(F.when(here, F.col("n")).otherwise(0)).alias(f"{lv}_s"),
                 F.count_if(here & (F.col("a") > 0)).alias(f"{lv}_ac"),
                 F.sum(F.when(here, F.col("a")).otherwise(0)).alias(f"{lv}_as")]
    per_user = pp.groupBy("username").agg(*aggs)

    def total(suffix):
        return sum((F.col(f"{lv}_{suffix}") for lv in LEVELS[1:]), F.col(f"{LEVELS[0]}_{suffix}"))

    rows = [_level_struct(None, total("c"), total("s"), total("ac"), total("as"))]
    rows += [_level_struct(lv, F.col(f"{lv}_c"), F.col(f"{lv}_s"), F.col(f"{lv}_ac"),
                           F.col(f"{lv}_as")) for lv in LEVELS]
    out = per_user.select("username", F.inline(F.array(*rows)))
    return out.select("username", "difficulty", *[F.col(c).cast("long").alias(c) for c in
                                                 ("count", "submissions", "ac_count", "ac_submissions")])


def language_problem_counts(submissions: DataFrame) -> DataFrame:
    """Distinct accepted problems per user and language (NULL language left out)."""
    s = with_time(unique_submissions(submissions)).where(F.col("accepted") & F.col("lang").isNotNull())
    return (s.groupBy("username", "lang")
            .agg(F.count_distinct("title_slug").alias("problems_solved")))


def _tag_slugs(problems: DataFrame) -> DataFrame:
    """title_slug and each distinct tag slug of the problem, one row each."""
    return problems.select(
        "title_slug",
        F.explode(F.array_distinct(F.transform("topic_tags", lambda t: t["slug"]))).alias("tag_slug"))


def skill_stats(submissions: DataFrame, problems: DataFrame, tag_tiers: DataFrame) -> DataFrame:
    """Distinct accepted problems per user and topic tag, with the tag's tier.

    Accepted (user, problem) pairs are made distinct before the tags are
    exploded, so the explode works on solved problems, not on raw events.
    """
    solved = with_time(submissions).where("accepted").select("username", "title_slug").distinct()
    tiers = tag_tiers.select("tag_slug", "tag_name", "tier")
    tagged = solved.join(_tag_slugs(problems), "title_slug").join(tiers, "tag_slug")
    return (tagged.groupBy("username", "tag_slug", "tier", "tag_name")
            .agg(F.count_distinct("title_slug").alias("problems_solved"))
            .select("username", "tier", "tag_slug", "tag_name", "problems_solved"))


def _beats(per_level: DataFrame, value_col: str) -> DataFrame:
    """Percentage of users with a strictly smaller value, per level.

    Works on the histogram of distinct values per level, which is bounded by
    the catalog size, and joins the cumulative counts back."""
    hist = per_level.groupBy("difficulty", value_col).agg(F.count(F.lit(1)).alias("users"))
    w_order = Window.partitionBy("difficulty").orderBy(value_col)
    w_all = Window.partitionBy("difficulty")
    hist = hist.select(
        "difficulty", value_col,
        (F.coalesce(F.sum("users").over(w_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
         * F.lit(100.0) / F.sum("users").over(w_all)).alias("beats_percentage"))
    return per_level.join(hist, ["difficulty", value_col])


def question_progress(submissions: DataFrame, problems: DataFrame) -> DataFrame:
    """Per user and level: problems accepted, failed (tried, never accepted),
    untouched (rest of the catalog level) and percent of users beaten.
    Law: accepted + failed + untouched = catalog count of the level."""
    return question_progress_from_status(_tried_problems(submissions), problems)


def question_progress_from_status(status: DataFrame, problems: DataFrame) -> DataFrame:
    """The same progress from the standing of every user on every problem: ``username``, ``title_slug``, ``solved``."""
    pp = status.join(catalog(problems), "title_slug")
    per_user = pp.groupBy("username").agg(*[
        x for lv in LEVELS for x in (
            F.count_if((F.col("level") == lv) & F.col("solved")).alias(f"{lv}_acc"),
            F.count_if((F.col("level") == lv) & ~F.col("solved")).alias(f"{lv}_fail"))])
    long = per_user.select("username", F.inline(F.array(*[
        F.struct(F.lit(lv).alias("difficulty"), F.col(f"{lv}_acc").cast("long").alias("accepted"),
                 F.col(f"{lv}_fail").cast("long").alias("failed")) for lv in LEVELS])))
    level_sizes = (catalog(problems).groupBy(F.col("level").alias("difficulty"))
                   .agg(F.count(F.lit(1)).alias("catalog_count")))
    long = long.join(level_sizes, "difficulty", "left")
    long = long.withColumn(
        "untouched",
        (F.coalesce(F.col("catalog_count"), F.lit(0)) - F.col("accepted") - F.col("failed")).cast("long"))
    out = _beats(long, "accepted")
    return out.select("username", "difficulty", "accepted", "failed", "untouched", "beats_percentage")


def recent_submissions(submissions: DataFrame, limit: int = 20) -> DataFrame:
    """Newest ``limit`` submissions per user, by epoch then id, descending.

    Copies of one submission share (epoch, id) and so share a ``dense_rank``;
    the rank filter runs before the shuffle (partial window group limit), so
    the hot user's history never crosses the network whole. Of the copies
    left, the first-landed one is kept, inside the user's partition.
    """
    limit = _require_limit(limit)
    s = with_time(submissions)
    w = Window.partitionBy("username").orderBy(F.col("sec").desc_nulls_last(),
                                               F.col("submission_id").desc())
    ranked = s.withColumn("recent_rank", F.dense_rank().over(w)).where(F.col("recent_rank") <= limit)
    first_copy = Window.partitionBy("username", "recent_rank").orderBy("landed_at")
    ranked = ranked.withColumn("copy", F.row_number().over(first_copy)).where(F.col("copy") == 1)
    return (ranked
            .select("username", F.col("recent_rank").cast("int"), "submission_id", "title_slug",
                    "status_display", "lang", submitted_at()))


def recent_accepted(submissions: DataFrame, limit: int = 20) -> DataFrame:
    """Newest ``limit`` accepted submissions per user, where each run of
    consecutive accepts of one problem keeps only its newest entry.

    An accept stays if the next newer one is of another problem. That one is
    found inside (user, day) partitions; the last accept of a day is compared
    with the first of the user's next active day, in a window that holds one
    row per day. No window ever holds a whole user's history.
    """
    limit = _require_limit(limit)
    acc = with_time(submissions).where(F.col("accepted") & F.col("sec").isNotNull())
    in_day = Window.partitionBy("username", "day").orderBy("sec", "submission_id", "landed_at")
    older_id = F.lag("submission_id").over(in_day)
    acc = acc.withColumn("older_id", older_id).where(F.col("older_id").isNull() | (F.col("older_id") != F.col("submission_id")))
    acc = acc.withColumns({"ends_day": F.lead("submission_id").over(in_day).isNull(),
                           "newer_slug": F.lead("title_slug").over(in_day),
                           "day_opens_with": F.first("title_slug").over(in_day)})
    acc = acc.where(F.col("ends_day") | ~F.col("newer_slug").eqNullSafe(F.col("title_slug")))
    # The ends of all days share a partition per user; other accepts stay spread by day.
    across_days = Window.partitionBy("username", F.when(~F.col("ends_day"), F.col("day"))).orderBy("day")
    acc = acc.withColumns({"next_day": F.lead("day").over(across_days),
                           "next_slug": F.lead("day_opens_with").over(across_days)})
    kept = acc.where(~F.col("ends_day") | F.col("next_day").isNull() | ~F.col("next_slug").eqNullSafe(F.col("title_slug")))
    w = Window.partitionBy("username").orderBy(F.col("sec").desc(), F.col("submission_id").desc())
    ranked = kept.withColumn("recent_rank", F.row_number().over(w)).where(F.col("recent_rank") <= limit)
    return ranked.select("username", F.col("recent_rank").cast("int"), "submission_id", "title_slug",
                         "lang", submitted_at())


def _active_days(submissions: DataFrame) -> DataFrame:
    """Distinct (user, day) pairs; a user's day is NULL where an epoch can't be read."""
    return with_time(submissions).select("username", "day").distinct()


def _runs(days: DataFrame, *keys: str) -> DataFrame:
    """Runs of consecutive days per key (gaps and islands). A user's window
    holds at most one row per calendar day, so it stays small."""
    w = Window.partitionBy(*keys).orderBy("day")
    grouped = days.withColumn("grp", F.date_sub("day", F.row_number().over(w).cast("int")))
    return (grouped.groupBy(*keys, "grp")
            .agg(F.count(F.lit(1)).alias("length"), F.min("day").alias("start"),
                 F.max("day").alias("end")))


def parse_year(year) -> int:
    if isinstance(year, bool):
        raise ValueError(f"year must be a whole number, got {year!r}")
    if isinstance(year, int):
        return year
    if isinstance(year, str) and year.strip().lstrip("+-").isdigit():
        return int(year.strip())
    raise ValueError(f"year must be a whole number, got {year!r}")


def year_calendar(submissions: DataFrame, year, badges: DataFrame | None = None) -> DataFrame:
    """Per user: years with activity (all time), and for ``year`` the active
    days and the longest run of consecutive active days inside the year. A user
    whose epochs can't be read has no active years.

    ``badges`` (username, badge, awarded_on date), when given, adds the
    user's badges awarded in the year, oldest first, as ``badges``."""
    year = parse_year(year)
    runs = _runs(_active_days(submissions).withColumn("year", F.year("day")), "username", "year")
    length = F.when(F.col("year") == year, F.col("length"))
    out = runs.groupBy("username").agg(
        F.sort_array(F.collect_set("year")).alias("active_years"),
        F.coalesce(F.sum(length), F.lit(0)).cast("int").alias("total_active_days"),
        F.coalesce(F.max(length), F.lit(0)).cast("int").alias("streak"))
    if badges is None:
        return out
    # A user holds a handful of badges a year, so the per-user list is small.
    held = (badges.where(F.year("awarded_on") == year).groupBy("username")
            .agg(F.sort_array(F.collect_list(F.struct("awarded_on", "badge"))).alias("b")))
    return (out.join(held, "username", "left")
            .withColumn("badges", F.coalesce(F.transform("b", lambda x: x["badge"]), F.array().cast("array<string>")))
            .drop("b"))


def activity_streaks(submissions: DataFrame) -> DataFrame:
    """Each user's longest run of consecutive active days over all time; the
    earliest run wins a tie."""
    runs = _runs(_active_days(submissions).where(F.col("day").isNotNull()), "username")
    best = runs.groupBy("username").agg(
        F.max_by(F.struct("length", "start", "end"),
                 F.struct("length", (-F.unix_date("start")).alias("neg_start"))).alias("b"))
    return best.select("username", F.col("b.length").cast("int").alias("longest_streak"),
                       F.col("b.start").alias("streak_start"), F.col("b.end").alias("streak_end"))


def first_accept_effort(submissions: DataFrame) -> DataFrame:
    """Per user and solved problem: failed tries before the first accept and
    seconds from the first try to it.

    No event is joined back and no window spans a whole (user, problem)
    history: tries before a day's first accept are counted inside (user,
    problem, day) windows, then a window over the pair's active days (one row
    per day) adds the tries of the days before the first accepted day.
    """
    key = F.struct("sec", "submission_id")
    s = (with_time(unique_submissions(submissions)).where(F.col("sec").isNotNull())
         .select("username", "title_slug", "submission_id", "sec", "day", "accepted"))
    w_day = Window.partitionBy("username", "title_slug", "day")
    s = s.withColumn("day_first_acc", F.min(F.when(F.col("accepted"), key)).over(w_day))
    daily = s.groupBy("username", "title_slug", "day").agg(
        F.count(F.lit(1)).alias("n"), F.min("day_first_acc").alias("fa"),
        F.count_if(F.col("day_first_acc").isNotNull() & (key < F.col("day_first_acc"))).alias("before_in_day"),
        F.min("sec").alias("day_first_sec"))
    pair = Window.partitionBy("username", "title_slug")
    daily = (daily
             .withColumn("n_before", F.coalesce(F.sum("n").over(
                 pair.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .withColumn("first_sec", F.min("day_first_sec").over(pair)))
    firsts = (daily.where(F.col("fa").isNotNull()).groupBy("username", "title_slug")
              .agg(F.min(F.struct("day", "fa", "n_before", "before_in_day", "first_sec")).alias("r")))
    return firsts.select("username", "title_slug",
                         F.timestamp_seconds(F.col("r.fa.sec")).alias("first_accepted_at"),
                         (F.col("r.n_before") + F.col("r.before_in_day")).cast("long").alias("attempts_before"),
                         (F.col("r.fa.sec") - F.col("r.first_sec")).cast("long").alias("seconds_to_accept"))


def user_activity_summary(submissions: DataFrame) -> DataFrame:
    """Per user: volume, acceptance, problems tried and solved, active span,
    active days and languages used."""
    s = with_time(unique_submissions(submissions)).where(F.col("sec").isNotNull())
    return s.groupBy("username").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_if("accepted").alias("accepted_submissions"),
        F.count_distinct("title_slug").alias("problems_tried"),
        F.count_distinct(F.when(F.col("accepted"), F.col("title_slug"))).alias("problems_solved"),
        F.timestamp_seconds(F.min("sec")).alias("first_submitted"),
        F.timestamp_seconds(F.max("sec")).alias("last_submitted"),
        F.count_distinct("day").alias("active_days"),
        F.count_distinct("lang").alias("languages_used"))


def language_monthly_trend(submissions: DataFrame) -> DataFrame:
    """Submissions, distinct users and accepts per UTC month and language."""
    s = (with_time(unique_submissions(submissions))
         .where(F.col("sec").isNotNull() & F.col("lang").isNotNull()))
    return (s.groupBy(F.trunc("day", "month").alias("month"), "lang")
            .agg(F.count(F.lit(1)).alias("submissions"),
                 F.count_distinct("username").alias("users"),
                 F.count_if("accepted").alias("accepted_submissions")))


def problem_acceptance(submissions: DataFrame) -> DataFrame:
    """Per problem: submissions, accepted ones and the acceptance rate (%)."""
    s = with_time(unique_submissions(submissions))
    out = s.groupBy("title_slug").agg(F.count(F.lit(1)).alias("submitted"),
                                      F.count_if("accepted").alias("accepted"))
    return out.withColumn("acRate", F.col("accepted") * F.lit(100.0) / F.col("submitted"))


def difficulty_funnel(submissions: DataFrame, problems: DataFrame) -> DataFrame:
    """Per level: users who tried and solved, submissions, accepts, rate."""
    per_user = joined_submissions(submissions, problems).groupBy("level", "username").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("accepted").alias("a"))
    out = per_user.groupBy(F.col("level").alias("difficulty")).agg(
        F.count("username").alias("users_tried"),
        F.count(F.when(F.col("a") > 0, F.col("username"))).alias("users_solved"),
        F.sum("n").alias("submissions"), F.sum("a").alias("accepted_submissions"))
    return out.withColumn("acceptance_rate",
                          F.col("accepted_submissions") * F.lit(100.0) / F.col("submissions"))


def tag_acceptance(submissions: DataFrame, problems: DataFrame) -> DataFrame:
    """Per topic tag: submissions and accepts of problems carrying it,
    distinct solvers and the rate. Events are reduced per user and problem
    before tags are exploded, then per tag and user."""
    pairs = (with_time(unique_submissions(submissions)).groupBy("username", "title_slug")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if("accepted").alias("a")))
    per_user = (pairs.join(_tag_slugs(problems), "title_slug").groupBy("tag_slug", "username")
                .agg(F.sum("n").alias("n"), F.sum("a").alias("a")))
    out = per_user.groupBy("tag_slug").agg(
        F.sum("n").alias("submissions"), F.sum("a").alias("accepted_submissions"),
        F.count(F.when(F.col("a") > 0, F.col("username"))).alias("solvers"))
    return out.select("tag_slug", "submissions", "accepted_submissions", "solvers",
                      (F.col("accepted_submissions") * F.lit(100.0) / F.col("submissions")).alias("acRate"))


def problem_popularity_rank(submissions: DataFrame, problems: DataFrame) -> DataFrame:
    """Dense rank of problems within their level by distinct solvers."""
    per = (_tried_problems(submissions).groupBy("title_slug")
           .agg(F.count(F.when(F.col("solved"), F.col("username"))).alias("solvers")))
    per = per.join(catalog(problems), "title_slug").withColumnRenamed("level", "difficulty")
    values = per.select("difficulty", "solvers").distinct()
    ranks = values.withColumn("popularity_rank", F.dense_rank().over(
        Window.partitionBy("difficulty").orderBy(F.col("solvers").desc())))
    out = per.join(ranks, ["difficulty", "solvers"])
    return out.select("question_id", "title_slug", "difficulty", "solvers",
                      F.col("popularity_rank").cast("int"))


def top_solvers_by_country(submissions: DataFrame, users: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` users per country by distinct accepted problems."""
    s = with_time(submissions).where("accepted")
    solved = s.groupBy("username").agg(F.count_distinct("title_slug").alias("problems_solved"))
    countries = users.where(usable_name("username")).select("country", "username").distinct()
    joined = solved.join(countries, "username")
    w = Window.partitionBy("country").orderBy(F.col("problems_solved").desc(), F.col("username").asc())
    ranked = joined.withColumn("country_rank", F.row_number().over(w)).where(F.col("country_rank") <= top)
    return ranked.select("country", F.col("country_rank").cast("int"), "username", "problems_solved")


def country_activity_summary(submissions: DataFrame, users: DataFrame) -> DataFrame:
    """Per country of the user list: users with submissions, submissions,
    accepted submissions, acceptance rate and the mean number of distinct
    problems solved per active user, recomputed from events rather than
    from the stored stats. A user listed in several countries counts in each.

    Events are reduced to one row per user first, so the join and the
    country grouping work on users, not on submissions.
    """
    s = with_time(unique_submissions(submissions))
    per_user = s.groupBy("username").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("accepted").alias("a"),
        F.count_distinct(F.when(F.col("accepted"), F.col("title_slug"))).alias("solved"))
    countries = users.where(usable_name("username")).select("country", "username").distinct()
    out = per_user.join(countries, "username").groupBy("country").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("n").alias("submissions"),
        F.sum("a").alias("accepted_submissions"), F.avg("solved").alias("avg_problems_solved"))
    return out.select("country", "active_users", "submissions", "accepted_submissions",
                      (F.col("accepted_submissions") * F.lit(100.0) / F.col("submissions")).alias("acceptance_rate"),
                      "avg_problems_solved")


def hourly_activity_profile(submissions: DataFrame) -> DataFrame:
    """Submissions, distinct users, accepts and acceptance rate per ISO
    weekday (1 = Monday) and UTC hour of day, over all time. 168 groups at
    most; the distinct-user count shuffles on (slot, user) first, so the
    busiest hour is not one task."""
    s = with_time(unique_submissions(submissions)).where(F.col("sec").isNotNull())
    weekday = (F.dayofweek("day") + F.lit(5)) % 7 + 1
    hour = F.floor(F.pmod(F.col("sec"), F.lit(86400)) / 3600).cast("int")
    out = s.groupBy(weekday.cast("int").alias("weekday"), hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("submissions"), F.count_distinct("username").alias("users"),
        F.count_if("accepted").alias("accepted_submissions"))
    return out.withColumn("acceptance_rate", F.col("accepted_submissions") * F.lit(100.0) / F.col("submissions"))


def stats_drift(solved_stats: DataFrame, submissions: DataFrame, problems: DataFrame) -> DataFrame:
    """Stored attempted/accepted counts per user and level against the same
    counts recomputed from submissions."""
    stored = drop_header_users(solved_stats).groupBy("username").agg(*[
        F.max(int_text(c, "long")).alias(c)
        for c in ("easy", "medium", "hard", "ac_easy", "ac_medium", "ac_hard")])
    stored = stored.select("username", F.inline(F.array(*[
        F.struct(F.lit(lv).alias("difficulty"), F.col(lv.lower()).alias("stored_attempted"),
                 F.col("ac_" + lv.lower()).alias("stored_accepted")) for lv in LEVELS])))
    # Problems outside the catalog have no level; their users still have a row.
    tried = _tried_problems(submissions).join(catalog(problems), "title_slug", "left")
    per_user = tried.groupBy("username").agg(*[
        x for lv in LEVELS for x in (
            F.count_if(F.col("level") == lv).alias(f"{lv}_tried"),
            F.count_if((F.col("level") == lv) & F.col("solved")).alias(f"{lv}_solved"))])
    computed = per_user.select("username", F.inline(F.array(*[
        F.struct(F.lit(lv).alias("difficulty"), F.col(f"{lv}_tried").alias("computed_attempted"),
                 F.col(f"{lv}_solved").alias("computed_accepted")) for lv in LEVELS])))
    out = stored.join(computed, ["username", "difficulty"]).select(
        "username", "difficulty", "stored_attempted", "computed_attempted", "stored_accepted", "computed_accepted")
    return out.withColumn("matches", F.coalesce(
        (F.col("stored_attempted") == F.col("computed_attempted"))
        & (F.col("stored_accepted") == F.col("computed_accepted")), F.lit(False)))


# Expected-result SQL (DuckDB). Each states the result of the query of the same name.

_TAGS_CTE = """tags AS (SELECT title_slug,
    unnest(list_distinct(list_transform(topic_tags, lambda t: t.slug))) AS tag_slug FROM problems)"""
_LEVELS_CTE = "lv AS (SELECT * FROM (VALUES ('Easy'), ('Medium'), ('Hard')) t(level))"

DAILY_SUBMISSION_COUNTS_SQL = f"""WITH {UNIQUE_SUBMISSIONS_CTE}
SELECT username, day, count(*) AS submissions FROM sd WHERE sec IS NOT NULL GROUP BY 1, 2"""

SUBMIT_STATS_SQL = f"""WITH {JOINED_CTE}, {_LEVELS_CTE},
pp AS (SELECT username, level, title_slug, count(*) AS n, sum(accepted::INT) AS a FROM j GROUP BY ALL),
users AS (SELECT DISTINCT username FROM j),
per AS (
  SELECT u.username, lv.level AS difficulty, count(pp.title_slug) AS count,
         coalesce(sum(pp.n), 0) AS submissions, count(CASE WHEN pp.a > 0 THEN 1 END) AS ac_count,
         coalesce(sum(pp.a), 0) AS ac_submissions
  FROM users u CROSS JOIN lv LEFT JOIN pp ON pp.username = u.username AND pp.level = lv.level
  GROUP BY 1, 2)
SELECT * FROM per
UNION ALL
SELECT username, 'All', sum(count), sum(submissions), sum(ac_count), sum(ac_submissions)
FROM per GROUP BY username"""

LANGUAGE_PROBLEM_COUNTS_SQL = f"""WITH {UNIQUE_SUBMISSIONS_CTE}
SELECT username, lang, count(DISTINCT title_slug) AS problems_solved
FROM sd WHERE accepted AND lang IS NOT NULL GROUP BY 1, 2"""

SKILL_STATS_SQL = f"""WITH {UNIQUE_SUBMISSIONS_CTE}, {_TAGS_CTE},
solved AS (SELECT DISTINCT username, title_slug FROM s WHERE accepted)
SELECT username, tt.tier, tt.tag_slug, tt.tag_name, count(DISTINCT solved.title_slug) AS problems_solved
FROM solved JOIN tags USING (title_slug) JOIN tag_tiers tt USING (tag_slug)
GROUP BY ALL"""

QUESTION_PROGRESS_SQL = f"""WITH {JOINED_CTE}, {_LEVELS_CTE},
sizes AS (SELECT level, count(*) AS cnt FROM cat GROUP BY level),
pp AS (SELECT username, level, title_slug, max(accepted::INT) AS a FROM j GROUP BY ALL),
users AS (SELECT DISTINCT username FROM j),
per AS (
  SELECT u.username, lv.level AS difficulty,
         count(CASE WHEN pp.a = 1 THEN 1 END) AS accepted,
         count(CASE WHEN pp.a = 0 THEN 1 END) AS failed
  FROM users u CROSS JOIN lv LEFT JOIN pp ON pp.username = u.username AND pp.level = lv.level
  GROUP BY 1, 2)
SELECT per.username, per.difficulty, accepted, failed,
       coalesce(sizes.cnt, 0) - accepted - failed AS untouched,
       100.0 * (rank() OVER (PARTITION BY per.difficulty ORDER BY accepted) - 1)
             / count(*) OVER (PARTITION BY per.difficulty) AS beats_percentage
FROM per LEFT JOIN sizes ON sizes.level = per.difficulty"""

RECENT_SUBMISSIONS_SQL = f"""WITH {UNIQUE_SUBMISSIONS_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY username
                                   ORDER BY sec DESC NULLS LAST, submission_id DESC) AS rn FROM sd)
SELECT username, rn AS recent_rank, submission_id, title_slug, status_display, lang, ts AS submitted_at
FROM r WHERE rn <= 20"""

RECENT_ACCEPTED_SQL = f"""WITH {UNIQUE_SUBMISSIONS_CTE},
a AS (SELECT *, lag(title_slug) OVER newest_first AS newer_slug, lag(submission_id) OVER newest_first AS newer_id
      FROM sd WHERE accepted AND sec IS NOT NULL
      WINDOW newest_first AS (PARTITION BY username ORDER BY sec DESC, submission_id DESC)),
k AS (SELECT *, row_number() OVER (PARTITION BY username ORDER BY sec DESC, submission_id DESC) AS rn
      FROM a WHERE newer_id IS NULL OR newer_slug IS DISTINCT FROM title_slug)
SELECT username, rn AS recent_rank, submission_id, title_slug, lang, ts AS submitted_at
FROM k WHERE rn <= 20"""

_DAYS_CTE = """d AS (SELECT DISTINCT username, day FROM sd WHERE day IS NOT NULL)"""

YEAR_CALENDAR_2025_SQL = f"""WITH {UNIQUE_SUBMISSIONS_CTE}, {_DAYS_CTE},
y AS (SELECT username, coalesce(list_sort(list_distinct(list(year(day)) FILTER (WHERE day IS NOT NULL))), []) AS active_years
      FROM sd GROUP BY 1),
iy AS (SELECT username, day,
              day - CAST(row_number() OVER (PARTITION BY username ORDER BY day) AS INTEGER) AS grp
       FROM d WHERE year(day) = 2025),
runs AS (SELECT username, grp, count(*) AS len FROM iy GROUP BY 1, 2),
st AS (SELECT username, sum(len) AS tad, max(len) AS streak FROM runs GROUP BY 1)
SELECT y.username, y.active_years, CAST(coalesce(st.tad, 0) AS INTEGER) AS total_active_days,
       CAST(coalesce(st.streak, 0) AS INTEGER) AS streak
FROM y LEFT JOIN st USING (username)"""

ACTIVITY_STREAKS_SQL = f"""WITH {UNIQUE_SUBMISSIONS_CTE}, {_DAYS_CTE},
g AS (SELECT username, day,
             day - CAST(row_number() OVER (PARTITION BY username ORDER BY day) AS INTEGER) AS grp FROM d),
runs AS (SELECT username, grp, count(*) AS len, min(day) AS st, max(day) AS en FROM g GROUP BY 1, 2)
SELECT username, CAST(len AS INTEGER) AS longest_streak, st AS streak_start, en AS streak_end
FROM runs QUALIFY row_number() OVER (PARTITION BY username ORDER BY len DESC, st) = 1"""

FIRST_ACCEPT_EFFORT_SQL = f"""WITH {UNIQUE_SUBMISSIONS_CTE},
o AS (SELECT *, row_number() OVER (PARTITION BY username, title_slug ORDER BY sec, submission_id) - 1 AS idx,
             min(sec) OVER (PARTITION BY username, title_slug) AS first_sec
      FROM sd WHERE sec IS NOT NULL)
SELECT username, title_slug, ts AS first_accepted_at, idx AS attempts_before,
       sec - first_sec AS seconds_to_accept
FROM o WHERE accepted
QUALIFY row_number() OVER (PARTITION BY username, title_slug ORDER BY sec, submission_id) = 1"""

USER_ACTIVITY_SUMMARY_SQL = f"""WITH {UNIQUE_SUBMISSIONS_CTE}
SELECT username, count(*) AS submissions, count(*) FILTER (WHERE accepted) AS accepted_submissions,
       count(DISTINCT title_slug) AS problems_tried,
       count(DISTINCT CASE WHEN accepted THEN title_slug END) AS problems_solved,
       make_timestamp(min(sec) * 1000000) AS first_submitted,
       make_timestamp(max(sec) * 1000000) AS last_submitted,
       count(DISTINCT day) AS active_days, count(DISTINCT lang) AS languages_used
FROM sd WHERE sec IS NOT NULL GROUP BY 1"""

LANGUAGE_MONTHLY_TREND_SQL = f"""WITH {UNIQUE_SUBMISSIONS_CTE}
SELECT CAST(date_trunc('month', day) AS DATE) AS month, lang, count(*) AS submissions,
       count(DISTINCT username) AS users, count(*) FILTER (WHERE accepted) AS accepted_submissions
FROM sd WHERE sec IS NOT NULL AND lang IS NOT NULL GROUP BY 1, 2"""

PROBLEM_ACCEPTANCE_SQL = f"""WITH {UNIQUE_SUBMISSIONS_CTE}
SELECT title_slug, count(*) AS submitted, count(*) FILTER (WHERE accepted) AS accepted,
       100.0 * count(*) FILTER (WHERE accepted) / count(*) AS acRate
FROM s GROUP BY 1"""

DIFFICULTY_FUNNEL_SQL = f"""WITH {JOINED_CTE}
SELECT level AS difficulty, count(DISTINCT username) AS users_tried,
       count(DISTINCT CASE WHEN accepted THEN username END) AS users_solved,
       count(*) AS submissions, count(*) FILTER (WHERE accepted) AS accepted_submissions,
       100.0 * count(*) FILTER (WHERE accepted) / count(*) AS acceptance_rate
FROM j GROUP BY 1"""

TAG_ACCEPTANCE_SQL = f"""WITH {UNIQUE_SUBMISSIONS_CTE}, {_TAGS_CTE},
x AS (SELECT s.*, tags.tag_slug FROM s JOIN tags USING (title_slug))
SELECT tag_slug, count(*) AS submissions, count(*) FILTER (WHERE accepted) AS accepted_submissions,
       count(DISTINCT CASE WHEN accepted THEN username END) AS solvers,
       100.0 * count(*) FILTER (WHERE accepted) / count(*) AS acRate
FROM x GROUP BY 1"""

PROBLEM_POPULARITY_RANK_SQL = f"""WITH {JOINED_CTE},
per AS (SELECT title_slug, count(DISTINCT CASE WHEN accepted THEN username END) AS solvers FROM s GROUP BY 1),
c AS (SELECT question_id, title_slug, level, solvers FROM cat JOIN per USING (title_slug))
SELECT question_id, title_slug, level AS difficulty, solvers,
       CAST(dense_rank() OVER (PARTITION BY level ORDER BY solvers DESC) AS INTEGER) AS popularity_rank
FROM c"""

TOP_SOLVERS_BY_COUNTRY_SQL = f"""WITH {UNIQUE_SUBMISSIONS_CTE},
solved AS (SELECT username, count(DISTINCT title_slug) AS ps FROM s WHERE accepted GROUP BY 1),
uc AS (SELECT DISTINCT country, username FROM ranked_users
       WHERE username IS NOT NULL AND username NOT IN ('', 'N/A', 'NA', 'None', 'null')),
x AS (SELECT uc.country, solved.username, ps,
             row_number() OVER (PARTITION BY uc.country ORDER BY ps DESC, solved.username) AS rn
      FROM solved JOIN uc USING (username))
SELECT country, CAST(rn AS INTEGER) AS country_rank, username, ps AS problems_solved FROM x WHERE rn <= 10"""

STATS_DRIFT_SQL = f"""WITH {JOINED_CTE},
st AS (SELECT username, {', '.join('max(' + _INT.format(c=c) + ') AS ' + c for c in ('easy', 'medium', 'hard', 'ac_easy', 'ac_medium', 'ac_hard'))}
       FROM solved_stats WHERE username IS DISTINCT FROM 'username' GROUP BY 1),
stl AS (SELECT username, 'Easy' AS difficulty, easy AS sa, ac_easy AS sc FROM st
        UNION ALL SELECT username, 'Medium', medium, ac_medium FROM st
        UNION ALL SELECT username, 'Hard', hard, ac_hard FROM st),
pp AS (SELECT username, level, title_slug, max(accepted::INT) AS a FROM j GROUP BY ALL),
comp AS (SELECT username, level, count(*) AS ca, count(*) FILTER (WHERE a = 1) AS cc FROM pp GROUP BY ALL),
users AS (SELECT DISTINCT username FROM s)
SELECT stl.username, stl.difficulty, stl.sa AS stored_attempted, coalesce(comp.ca, 0) AS computed_attempted,
       stl.sc AS stored_accepted, coalesce(comp.cc, 0) AS computed_accepted,
       coalesce(stl.sa = coalesce(comp.ca, 0) AND stl.sc = coalesce(comp.cc, 0), false) AS matches
FROM stl JOIN users USING (username)
LEFT JOIN comp ON comp.username = stl.username AND comp.level = stl.difficulty"""

COUNTRY_ACTIVITY_SUMMARY_SQL = f"""WITH {UNIQUE_SUBMISSIONS_CTE},
pu AS (SELECT username, count(*) AS n, count(*) FILTER (WHERE accepted) AS a,
              count(DISTINCT CASE WHEN accepted THEN title_slug END) AS solved FROM s GROUP BY 1),
uc AS (SELECT DISTINCT country, username FROM ranked_users
       WHERE username IS NOT NULL AND username NOT IN ('', 'N/A', 'NA', 'None', 'null'))
SELECT uc.country, count(*) AS active_users, sum(n) AS submissions, sum(a) AS accepted_submissions,
       100.0 * sum(a) / sum(n) AS acceptance_rate, avg(solved) AS avg_problems_solved
FROM pu JOIN uc USING (username) GROUP BY uc.country"""

HOURLY_ACTIVITY_PROFILE_SQL = f"""WITH {UNIQUE_SUBMISSIONS_CTE}
SELECT CAST(isodow(day) AS INTEGER) AS weekday, CAST((((sec % 86400) + 86400) % 86400) // 3600 AS INTEGER) AS hour,
       count(*) AS submissions, count(DISTINCT username) AS users,
       count(*) FILTER (WHERE accepted) AS accepted_submissions,
       100.0 * count(*) FILTER (WHERE accepted) / count(*) AS acceptance_rate
FROM sd WHERE sec IS NOT NULL GROUP BY 1, 2"""
