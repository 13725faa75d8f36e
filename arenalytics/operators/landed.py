"""Queries over landed API responses: flattening each family's payload into
rows, and comparing landed figures with figures recomputed from events.

Every query reads one family (the filter reaches the Parquet scan), parses
each body once into a typed struct and works row by row, so the work is
spread over the table's splits with no shuffle unless a key is grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalytics.functions.numbers import int_text
from arenalytics.functions.time import epoch_day, epoch_seconds
from arenalytics.sources.responses import (
    DIFF_COUNT,
    SCHEMAS,
    STATUSES,
    TAG_COUNT,
    classify,
    family_rows,
    latest_per_key,
    usable,
)

LEVELS = ("Easy", "Medium", "Hard")
TIERS = ("advanced", "intermediate", "fundamental")


def _first_count(arr: Column, label: str) -> Column:
    """``count`` of the first item whose difficulty is exactly ``label``, else 0."""
    return F.coalesce(F.get(F.filter(arr, lambda x: x["difficulty"] == label), 0)["count"], F.lit(0))


def flatten_solved_stats(responses: DataFrame) -> DataFrame:
    """One row per 'solved' response: attempted (totalSubmissionNum) and
    accepted (acSubmissionNum) counts per level, found by label. A failed,
    malformed or error response gives zeros."""
    rows = family_rows(responses, "solved")
    ok = F.col("status") == "ok"
    cols = []
    for prefix, arr in (("", "doc.totalSubmissionNum"), ("ac_", "doc.acSubmissionNum")):
        for lv in LEVELS:
            cols.append(F.when(ok, _first_count(F.col(arr), lv)).otherwise(F.lit(0))
                        .cast("int").alias(prefix + lv.lower()))
    return rows.select("response_id", F.col("req_key").alias("username"), *cols)


def flatten_language_stats(responses: DataFrame) -> DataFrame:
    """One row per item of a usable 'languages' response; absent name ->
    'Unknown', absent count -> 0. Unusable responses give no rows."""
    rows = usable(responses, "languages")
    items = rows.select("response_id", "req_key",
                        F.posexplode("doc.matchedUser.languageProblemCount").alias("item_index", "item"))
    return items.select("response_id", F.col("item_index").cast("int"), F.col("req_key").alias("username"),
                        F.coalesce(F.col("item.languageName"), F.lit("Unknown")).alias("languagename"),
                        F.coalesce(F.col("item.problemsSolved"), F.lit(0)).cast("int").alias("problemssolved"))


def _profiles(responses: DataFrame) -> DataFrame:
    return usable(responses, "profile").where(F.col("doc.data.matchedUser").isNotNull()) \
        .withColumn("m", F.col("doc.data.matchedUser"))


def user_profiles(responses: DataFrame) -> DataFrame:
    """The fifteen public profile fields of each usable profile response."""
    p = _profiles(responses)
    pr = "m.profile."
    return p.select(
        "response_id", F.col("m.username").alias("username"), F.col(pr + "realName").alias("name"),
        F.col(pr + "birthday").alias("birthday"), F.col(pr + "userAvatar").alias("avatar"),
        F.col(pr + "ranking").alias("ranking"), F.col(pr + "reputation").alias("reputation"),
        F.col("m.githubUrl").alias("gitHub"), F.col("m.twitterUrl").alias("twitter"),
        F.col("m.linkedinUrl").alias("linkedIN"), F.col(pr + "websites").alias("website"),
        F.col(pr + "countryName").alias("country"), F.col(pr + "company").alias("company"),
        F.col(pr + "school").alias("school"), F.col(pr + "skillTags").alias("skillTags"),
        F.col(pr + "aboutMe").alias("about"))


def _size_or_null(c: Column) -> Column:
    return F.when(c.isNotNull(), F.size(c)).cast("int")


def user_badges(responses: DataFrame) -> DataFrame:
    """Badges, their number, upcoming badges and the active badge."""
    p = _profiles(responses)
    return p.select("response_id", F.col("req_key").alias("username"),
                    _size_or_null(F.col("m.badges")).alias("badgesCount"),
                    F.col("m.badges").alias("badges"), F.col("m.upcomingBadges").alias("upcomingBadges"),
                    F.col("m.activeBadge").alias("activeBadge"))


def solved_summary(responses: DataFrame) -> DataFrame:
    """Accepted totals by array position (All, Easy, Medium, Hard as the
    site orders them) and both raw arrays."""
    p = _profiles(responses)
    a = F.col("m.submitStats.acSubmissionNum")
    return p.select("response_id", F.col("req_key").alias("username"),
                    *[F.get(a, i)["count"].alias(n) for i, n in
                      enumerate(("solvedProblem", "easySolved", "mediumSolved", "hardSolved"))],
                    F.col("m.submitStats.totalSubmissionNum").alias("totalSubmissionNum"),
                    a.alias("acSubmissionNum"))


def contest_summary(responses: DataFrame) -> DataFrame:
    """Ranking summary and the contests actually attended, per response."""
    rows = usable(responses, "contest").where(F.col("doc.data").isNotNull())
    k = "doc.data.userContestRanking."
    attended = F.filter("doc.data.userContestRankingHistory",
                        lambda x: F.coalesce(x["attended"], F.lit(False)))
    return rows.select(
        "response_id", F.col("req_key").alias("username"),
        F.col(k + "attendedContestsCount").alias("contestAttend"), F.col(k + "rating").alias("contestRating"),
        F.col(k + "globalRanking").alias("contestGlobalRanking"),
        F.col(k + "totalParticipants").alias("totalParticipants"),
        F.col(k + "topPercentage").alias("contestTopPercentage"), F.col(k + "badge.name").alias("contestBadge"),
        _size_or_null(attended).alias("participation_count"), attended.alias("contestParticipation"))


def contest_history(responses: DataFrame) -> DataFrame:
    """Every contest history entry of each usable contest response."""
    rows = usable(responses, "contest")
    e = rows.select("response_id", "req_key",
                    F.posexplode("doc.data.userContestRankingHistory").alias("entry_index", "e"))
    return e.select("response_id", F.col("entry_index").cast("int"), F.col("req_key").alias("username"),
                    *[F.col("e." + c).alias(c) for c in ("attended", "rating", "ranking", "trendDirection",
                                                        "problemsSolved", "totalProblems", "finishTimeInSeconds")],
                    F.col("e.contest.title").alias("contest_title"),
                    F.col("e.contest.startTime").alias("contest_start"))


def submission_lists(responses: DataFrame) -> DataFrame:
    """The recent submissions carried by each usable profile response."""
    rows = usable(responses, "profile")
    s = rows.select("response_id", "req_key",
                    F.posexplode("doc.data.recentSubmissionList").alias("position", "s"))
    return s.select("response_id", F.col("position").cast("int"), F.col("req_key").alias("username"),
                    *[F.col("s." + c).alias(c) for c in ("title", "titleSlug", "timestamp", "statusDisplay", "lang")])


def _calendar_texts(responses: DataFrame) -> DataFrame:
    prof = usable(responses, "profile").select(
        "response_id", "family", "req_key", "fetched_at",
        F.col("doc.data.matchedUser.submissionCalendar").alias("calendar"))
    cal = usable(responses, "calendar").select(
        "response_id", "family", "req_key", "fetched_at",
        F.col("doc.data.matchedUser.userCalendar.submissionCalendar").alias("calendar"))
    return prof.unionByName(cal)


def calendar_days(texts: DataFrame) -> DataFrame:
    """Calendar JSON text (epoch seconds -> count) to one row per UTC day;
    keys that are not integers and null counts are skipped."""
    entries = texts.select("response_id", "family", "req_key",
                           F.explode(F.from_json("calendar", "map<string,string>")).alias("k", "n"))
    entries = entries.select("response_id", "family", "req_key",
                             epoch_day(epoch_seconds(F.col("k"))).alias("day"),
                             int_text(F.col("n"), "long").alias("n"))
    entries = entries.where(F.col("day").isNotNull() & F.col("n").isNotNull())
    return (entries.groupBy("response_id", "family", "req_key", "day")
            .agg(F.sum("n").alias("submissions"))
            .select("response_id", "family", F.col("req_key").alias("username"), "day", "submissions"))


def submission_calendar(responses: DataFrame, parse: bool = True) -> DataFrame:
    """Calendar text of usable profile and calendar responses, by UTC day;
    with ``parse=False`` the calendar text itself, one row per response."""
    texts = _calendar_texts(responses)
    if not parse:
        return texts.select("response_id", "family", F.col("req_key").alias("username"), "calendar")
    return calendar_days(texts)


def full_profiles(responses: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Accepted counts beside catalog totals per level (by position),
    ranking, points, reputation, parsed calendar, recent submissions and
    the raw stats of each usable profile response.

    The totals come from the payload's ``allQuestionsCount``; when
    ``totals`` (difficulty, count, as from ``catalog_counts``) is given they
    come from it instead, each as a scalar subquery over its one row."""
    p = _profiles(responses)
    a = F.col("m.submitStats.acSubmissionNum")
    q = F.col("doc.data.allQuestionsCount")
    if totals is None:
        tot = [F.get(q, i)["count"] for i in range(4)]
    else:
        tot = [totals.where(F.col("difficulty") == lv).select(F.max("count").cast("int")).scalar()
               for lv in ("All", "Easy", "Medium", "Hard")]
    return p.select(
        "response_id", F.col("req_key").alias("username"),
        F.get(a, 0)["count"].alias("totalSolved"), tot[0].alias("totalQuestions"),
        F.get(a, 1)["count"].alias("easySolved"), tot[1].alias("totalEasy"),
        F.get(a, 2)["count"].alias("mediumSolved"), tot[2].alias("totalMedium"),
        F.get(a, 3)["count"].alias("hardSolved"), tot[3].alias("totalHard"),
        F.col("m.profile.ranking").alias("ranking"), F.col("m.contributions.points").alias("contributionPoint"),
        F.col("m.profile.reputation").alias("reputation"),
        F.from_json("m.submissionCalendar", "map<string,int>").alias("submissionCalendar"),
        F.col("doc.data.recentSubmissionList").alias("recentSubmissions"),
        F.col("m.submitStats.totalSubmissionNum").alias("totalSubmissions"),
        F.col("m.submitStats").alias("matchedUserStats"))


def iso_date(c: Column) -> Column:
    """Text such as 2025-01-31 to a date; other text gives NULL."""
    return F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd")))


def daily_problems(responses: DataFrame, date: str | None = None,
                   base_url: str = "https://site.example", raw: bool = False) -> DataFrame:
    """One row per usable daily-challenge response: date, question link and
    the problem's fields; with ``raw=True`` the payload as landed."""
    rows = usable(responses, "daily").where(F.col("doc.data.activeDailyCodingChallengeQuestion").isNotNull())
    d = "doc.data.activeDailyCodingChallengeQuestion."
    if date is not None:
        rows = rows.where(F.col(d + "date") == date)
    if raw:
        return rows.select("response_id", F.col("doc.data").alias("data"))
    q = d + "question."
    return rows.select(
        "response_id", iso_date(F.col(d + "date")).alias("date"),
        F.concat(F.lit(base_url.rstrip("/")), F.col(d + "link")).alias("questionLink"),
        F.col(q + "questionId").alias("questionId"), F.col(q + "questionFrontendId").alias("questionFrontendId"),
        F.col(q + "title").alias("questionTitle"), F.col(q + "titleSlug").alias("titleSlug"),
        F.col(q + "difficulty").alias("difficulty"), F.col(q + "isPaidOnly").alias("isPaidOnly"),
        F.col(q + "content").alias("question"), F.col(q + "exampleTestcases").alias("exampleTestcases"),
        F.col(q + "topicTags").alias("topicTags"), F.col(q + "hints").alias("hints"),
        F.col(q + "solution").alias("solution"), F.col(q + "companyTagStats").alias("companyTagStats"),
        F.col(q + "likes").alias("likes"), F.col(q + "dislikes").alias("dislikes"),
        F.col(q + "similarQuestions").alias("similarQuestions"))


def official_solutions(responses: DataFrame, title_slug: str | None = None) -> DataFrame:
    """Each problem's landed official solution with rating and counters."""
    rows = usable(responses, "solution").where(F.col("doc.data.question.solution").isNotNull())
    if title_slug is not None:
        rows = rows.where(F.col("req_key") == title_slug)
    s = "doc.data.question.solution."
    return rows.select(
        "response_id", F.col("req_key").alias("title_slug"), F.col(s + "id").alias("solution_id"),
        F.col(s + "title").alias("title"), F.col(s + "content").alias("content"),
        F.col(s + "paidOnly").alias("paidOnly"), F.col(s + "rating.count").alias("rating_count"),
        F.col(s + "rating.average").alias("rating_average"), F.col(s + "topic.id").alias("topic_id"),
        F.col(s + "topic.commentCount").alias("comment_count"), F.col(s + "topic.viewCount").alias("view_count"))


def landed_skill_counts(responses: DataFrame) -> DataFrame:
    """One row per tier and tag item of each usable skills response."""
    rows = usable(responses, "skills").where(F.col("doc.data.matchedUser.tagProblemCounts").isNotNull())
    t = F.col("doc.data.matchedUser.tagProblemCounts")
    empty = F.array().cast(f"array<{TAG_COUNT}>")
    def tagged(tier):
        return lambda x, i: F.struct(F.lit(tier).alias("tier"), i.alias("item_index"), x.alias("item"))
    parts = [F.transform(F.coalesce(t[tier], empty), tagged(tier)) for tier in TIERS]
    items = rows.select("response_id", "req_key", F.inline(F.concat(*parts)))
    return items.select("response_id", "tier", F.col("item_index").cast("int"),
                        F.col("req_key").alias("username"), F.col("item.tagName").alias("tagName"),
                        F.col("item.tagSlug").alias("tagSlug"), F.col("item.problemsSolved").alias("problemsSolved"))


def landed_question_progress(responses: DataFrame) -> DataFrame:
    """One row per response and difficulty label of a usable progress
    response: accepted, failed, untouched counts and percent beaten."""
    rows = usable(responses, "progress").where(
        F.col("doc.data.userProfileUserQuestionProgressV2").isNotNull())
    p = F.col("doc.data.userProfileUserQuestionProgressV2")
    lists = ("numAcceptedQuestions", "numFailedQuestions", "numUntouchedQuestions", "userSessionBeatsPercentage")
    labels = F.array_compact(F.array_distinct(F.concat(*[
        F.coalesce(F.transform(p[n], lambda x: x["difficulty"]), F.array().cast("array<string>"))
        for n in lists])))
    rows = rows.select("response_id", "req_key", p.alias("p"), F.explode(labels).alias("difficulty"))

    def first(list_name, field):
        return F.get(F.filter(F.col("p")[list_name], lambda x: x["difficulty"] == F.col("difficulty")), 0)[field]
    return rows.select("response_id", "difficulty", F.col("req_key").alias("username"),
                       first("numAcceptedQuestions", "count").alias("accepted"),
                       first("numFailedQuestions", "count").alias("failed"),
                       first("numUntouchedQuestions", "count").alias("untouched"),
                       first("userSessionBeatsPercentage", "percentage").alias("beats_percentage"))


def landed_year_calendar(responses: DataFrame) -> DataFrame:
    """Active years, streak, active days, badge count and calendar days of
    each usable year-calendar response."""
    rows = usable(responses, "calendar").where(F.col("doc.data.matchedUser.userCalendar").isNotNull())
    c = "doc.data.matchedUser.userCalendar."
    return rows.select(
        "response_id", F.col("req_key").alias("username"), F.col(c + "activeYears").alias("activeYears"),
        F.col(c + "streak").alias("streak"), F.col(c + "totalActiveDays").alias("totalActiveDays"),
        _size_or_null(F.col(c + "dccBadges")).alias("dcc_badge_count"),
        _size_or_null(F.from_json(F.col(c + "submissionCalendar"), "map<string,string>")).alias("calendar_days"))


LANDING_COLUMNS = ("response_id", "family", "req_key", "status", "error_message", "has_data")


def response_landing(responses: DataFrame, out_dir: str) -> DataFrame:
    """Sort landed rows into typed tables and a quarantine below ``out_dir``, and
    return each row's status, first error message and payload presence.

    ``out_dir/classified`` holds every row with its status, ``out_dir/typed/<family>``
    the usable rows of a family with the payload in ``doc``, and
    ``out_dir/quarantine`` the failed, malformed and error rows with the reason.
    The request key stays on every row. Bodies are judged once; the tables are
    made from the classified rows, stored by family, so each reads its own part.
    A usable row of a family without a known schema is in ``classified`` only.
    Tables of an earlier run are replaced.
    """
    spark = responses.sparkSession
    classify(responses).withColumn("part", F.col("family")).write.mode("overwrite").partitionBy("part").parquet(f"{out_dir}/classified")
    rows = spark.read.parquet(f"{out_dir}/classified")
    for family, schema in SCHEMAS.items():
        (rows.where((F.col("part") == family) & (F.col("status") == "ok"))
         .select("response_id", "req_key", "fetched_at", "http_status", F.from_json("body", schema).alias("doc"))
         .write.mode("overwrite").parquet(f"{out_dir}/typed/{family}"))
    rows.where(F.col("status") != "ok").drop("part", "has_data").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return rows.select(*LANDING_COLUMNS)


def response_health_summary(responses: DataFrame) -> DataFrame:
    """Per family: responses by outcome, distinct and refetched keys and the
    commonest error message (ties: smallest text)."""
    c = classify(responses)
    per_key = c.groupBy("family", "req_key").agg(F.count(F.lit(1)).alias("n"))
    keys = per_key.groupBy("family").agg(F.count(F.lit(1)).alias("distinct_keys"),
                                         F.count_if(F.col("n") > 1).alias("refetched_keys"))
    counts = c.groupBy("family").agg(F.count(F.lit(1)).alias("responses"),
                                     *[F.count_if(F.col("status") == s).alias(s) for s in STATUSES])
    msgs = (c.where((F.col("status") == "error") & F.col("error_message").isNotNull())
            .groupBy("family", "error_message").agg(F.count(F.lit(1)).alias("n")))
    top = msgs.groupBy("family").agg(
        F.min_by("error_message", F.struct((-F.col("n")).alias("neg"), F.col("error_message"))).alias("top_error"))
    out = counts.join(keys, "family").join(top, "family", "left")
    return out.select("family", "responses", "distinct_keys", "ok", "error", "failed", "malformed",
                      "refetched_keys", "top_error")


def calendar_consistency(responses: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """Landed calendar counts against recomputed daily counts, per user and
    day, inside each calendar's first-to-last day range."""
    texts = (usable(responses, "profile")
             .select("response_id", "req_key", "fetched_at",
                     F.col("doc.data.matchedUser.submissionCalendar").alias("calendar"))
             .where(F.from_json("calendar", "map<string,string>").isNotNull()))
    latest = latest_per_key(texts.withColumn("family", F.lit("profile")))
    cal = calendar_days(latest.select("response_id", "family", "req_key", "calendar"))
    cal = cal.select("username", "day", F.col("submissions").alias("calendar_count"))
    bounds = cal.groupBy("username").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    comp = (daily_counts.join(bounds, "username")
            .where(F.col("day").between(F.col("lo"), F.col("hi")))
            .select("username", "day", F.col("submissions").alias("computed_count")))
    out = cal.join(comp, ["username", "day"], "full")
    out = out.select("username", "day", F.coalesce("calendar_count", F.lit(0)).cast("long").alias("calendar_count"),
                     F.coalesce("computed_count", F.lit(0)).cast("long").alias("computed_count"))
    return out.withColumn("matches", F.col("calendar_count") == F.col("computed_count"))


def daily_question_solvers(responses: DataFrame, accepted_submissions: DataFrame) -> DataFrame:
    """Per daily-challenge date, users who had that day's problem accepted
    on that UTC day, and how many such accepts there were.

    ``accepted_submissions`` holds one row per accepted submission with
    ``username``, ``title_slug`` and ``day``."""
    rows = usable(responses, "daily").where(F.col("doc.data.activeDailyCodingChallengeQuestion").isNotNull())
    d = "doc.data.activeDailyCodingChallengeQuestion."
    days = rows.select(iso_date(F.col(d + "date")).alias("date"), "fetched_at", "response_id",
                       F.col(d + "question.titleSlug").alias("title_slug")).where(F.col("date").isNotNull())
    latest = latest_per_key(days, keys=("date",)).select("date", "title_slug")
    hits = (accepted_submissions.join(latest, (accepted_submissions["title_slug"] == latest["title_slug"])
                                      & (accepted_submissions["day"] == latest["date"]))
            .groupBy("date").agg(F.count_distinct("username").alias("solvers"),
                                 F.count(F.lit(1)).alias("accepted_submissions")))
    out = latest.join(hits, "date", "left")
    return out.select("date", "title_slug", F.coalesce("solvers", F.lit(0)).alias("solvers"),
                      F.coalesce("accepted_submissions", F.lit(0)).alias("accepted_submissions"))


