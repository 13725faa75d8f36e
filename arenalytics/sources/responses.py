"""Landed API responses: classification and typed parsing per family.

A landed row is ``(response_id, family, req_key, fetched_at, http_status,
body)``; ``req_key`` is the requested username, problem slug or date, since
most bodies do not carry it. A body is classified once with
``try_parse_json`` (Spark's VARIANT type): NULL body -> failed, not one valid
JSON value -> malformed, a non-empty ``errors`` array -> error, else ok. The
typed payload of a family is read with ``from_json`` and an explicit schema;
members that are missing or of another type come back NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIFF_COUNT = "struct<difficulty:string,count:int,submissions:int>"
SUBMISSION = "struct<title:string,titleSlug:string,timestamp:string,statusDisplay:string,lang:string>"
BADGE = "struct<id:string,displayName:string,icon:string,creationDate:string>"
TAG_COUNT = "struct<tagName:string,tagSlug:string,problemsSolved:int>"
ERRORS = "errors array<struct<message:string>>"
CONTEST_ENTRY = ("struct<attended:boolean,rating:double,ranking:int,trendDirection:string,"
                 "problemsSolved:int,totalProblems:int,finishTimeInSeconds:bigint,"
                 "contest:struct<title:string,startTime:string>>")
QUESTION = ("struct<questionId:string,questionFrontendId:string,title:string,titleSlug:string,"
            "content:string,isPaidOnly:boolean,difficulty:string,likes:int,dislikes:int,"
            "similarQuestions:string,exampleTestcases:string,companyTagStats:string,stats:string,"
            "topicTags:array<struct<name:string,slug:string,translatedName:string>>,"
            "hints:array<string>,solution:struct<id:string,canSeeDetail:boolean,paidOnly:boolean,"
            "hasVideoSolution:boolean,paidOnlyVideo:boolean>>")
LEVEL_COUNT = "array<struct<count:int,difficulty:string>>"

SCHEMAS = {
    "languages": ("matchedUser struct<languageProblemCount:array<struct<languageName:string,"
                  f"problemsSolved:int>>>, {ERRORS}"),
    "solved": (f"solvedProblem int, easySolved int, mediumSolved int, hardSolved int, "
               f"totalSubmissionNum array<{DIFF_COUNT}>, acSubmissionNum array<{DIFF_COUNT}>, {ERRORS}"),
    "profile": (
        "data struct<matchedUser:struct<username:string,githubUrl:string,twitterUrl:string,"
        "linkedinUrl:string,contributions:struct<points:int,questionCount:int,testcaseCount:int>,"
        "profile:struct<realName:string,userAvatar:string,birthday:string,ranking:int,reputation:int,"
        "websites:array<string>,countryName:string,company:string,school:string,"
        "skillTags:array<string>,aboutMe:string,starRating:double>,"
        f"badges:array<{BADGE}>,upcomingBadges:array<struct<name:string,icon:string>>,"
        f"activeBadge:{BADGE},submitStats:struct<totalSubmissionNum:array<{DIFF_COUNT}>,"
        f"acSubmissionNum:array<{DIFF_COUNT}>>,submissionCalendar:string>,"
        "allQuestionsCount:array<struct<difficulty:string,count:int>>,"
        f"recentSubmissionList:array<{SUBMISSION}>>, {ERRORS}"),
    "contest": (
        "data struct<userContestRanking:struct<attendedContestsCount:int,rating:double,"
        "globalRanking:int,totalParticipants:int,topPercentage:double,badge:struct<name:string>>,"
        f"userContestRankingHistory:array<{CONTEST_ENTRY}>>, {ERRORS}"),
    "calendar": (
        "data struct<matchedUser:struct<userCalendar:struct<activeYears:array<int>,streak:int,"
        "totalActiveDays:int,dccBadges:array<struct<timestamp:string,badge:struct<name:string,"
        f"icon:string>>>,submissionCalendar:string>>>, {ERRORS}"),
    "skills": (
        f"data struct<matchedUser:struct<tagProblemCounts:struct<advanced:array<{TAG_COUNT}>,"
        f"intermediate:array<{TAG_COUNT}>,fundamental:array<{TAG_COUNT}>>>>, {ERRORS}"),
    "progress": (
        f"data struct<userProfileUserQuestionProgressV2:struct<numAcceptedQuestions:{LEVEL_COUNT},"
        f"numFailedQuestions:{LEVEL_COUNT},numUntouchedQuestions:{LEVEL_COUNT},"
        "userSessionBeatsPercentage:array<struct<difficulty:string,percentage:double>>>>, "
        f"{ERRORS}"),
    "accepted": f"data struct<recentAcSubmissionList:array<{SUBMISSION}>>, {ERRORS}",
    "daily": (f"data struct<activeDailyCodingChallengeQuestion:struct<date:string,link:string,"
              f"question:{QUESTION}>>, {ERRORS}"),
    "solution": ("data struct<question:struct<solution:struct<id:string,title:string,content:string,"
                 "paidOnly:boolean,rating:struct<count:int,average:double>,"
                 f"topic:struct<id:bigint,commentCount:int,viewCount:int>>>>, {ERRORS}"),
}

# The member that carries a family's payload; has_data tells it is present and not null.
MAIN_MEMBER = {
    "languages": "$.matchedUser",
    "solved": "$.acSubmissionNum",
    "profile": "$.data.matchedUser",
    "calendar": "$.data.matchedUser",
    "skills": "$.data.matchedUser",
    "contest": "$.data.userContestRankingHistory",
    "progress": "$.data.userProfileUserQuestionProgressV2",
    "accepted": "$.data.recentAcSubmissionList",
    "daily": "$.data.activeDailyCodingChallengeQuestion",
    "solution": "$.data.question.solution",
}

STATUSES = ("ok", "error", "failed", "malformed")


def _parsed(responses: DataFrame) -> Column:
    """The body as a VARIANT, NULL when it is not one valid JSON value. An object
    that repeats a key is valid; the last value counts."""
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json("body")


def _status(v: Column) -> Column:
    n_errors = F.size(F.try_variant_get(v, "$.errors", "array<variant>"))
    return (F.when(F.col("body").isNull(), "failed").when(v.isNull(), "malformed")
             .when(F.coalesce(n_errors > 0, F.lit(False)), "error").otherwise("ok"))


def _present(v: Column, path: str) -> Column:
    m = F.try_variant_get(v, path, "variant")
    return m.isNotNull() & ~F.coalesce(F.is_variant_null(m), F.lit(False))


def classify(responses: DataFrame) -> DataFrame:
    """Add ``status``, ``error_message`` (first error, for error rows) and
    ``has_data`` (ok rows whose family's main member is present and not
    null) to every landed row. One parse per body."""
    return (responses.withColumn("_v", _parsed(responses))
            .withColumn("status", _status(F.col("_v")))
            .withColumn("error_message", F.when(F.col("status") == "error",
                                                F.try_variant_get(F.col("_v"), "$.errors[0].message", "string")))
            .withColumn("has_data", (F.col("status") == "ok") & F.coalesce(
                _has_data(F.col("_v")), F.lit(False)))
            .drop("_v"))


def _has_data(v: Column) -> Column:
    out = F.lit(False)
    for family, path in MAIN_MEMBER.items():
        out = F.when(F.col("family") == family, _present(v, path)).otherwise(out)
    return out


def family_rows(responses: DataFrame, family: str) -> DataFrame:
    """Rows of one family with ``status`` and the typed payload ``doc``.

    The family filter reaches the Parquet scan as a pushed filter."""
    if family not in SCHEMAS:
        raise ValueError(f"unknown family {family!r}")
    rows = responses.where(F.col("family") == family)
    v = _parsed(rows)
    return (rows.withColumn("status", _status(v))
            .withColumn("doc", F.from_json("body", SCHEMAS[family])))


def usable(responses: DataFrame, family: str) -> DataFrame:
    """Rows of ``family`` whose body is valid JSON without a non-empty errors
    member, with the typed payload in ``doc``."""
    return family_rows(responses, family).where(F.col("status") == "ok")


def latest_per_key(df: DataFrame, keys=("family", "req_key")) -> DataFrame:
    """The latest-fetched row per key (ties: larger response_id), by an
    aggregate rather than a sort of each key's rows."""
    cols = [c for c in df.columns if c not in keys]
    order = F.struct("fetched_at", "response_id")
    return df.groupBy(*keys).agg(*[F.max_by(c, order).alias(c) for c in cols])


def read_payloads(spark, path: str, family: str, fmt: str = "parquet"):
    """Read landed responses of one family from ``path`` and split them into
    usable rows (typed payload in ``doc``) and the rest (failed, malformed or
    error rows with their status and first error message)."""
    rows = classify(spark.read.format(fmt).load(path).where(F.col("family") == family))
    rows = rows.withColumn("doc", F.from_json("body", SCHEMAS[family]))
    data = rows.where(F.col("status") == "ok").drop("error_message")
    errors = rows.where(F.col("status") != "ok").select("response_id", "family", "req_key", "fetched_at",
                                                        "status", "error_message")
    return data, errors
