"""Contest, catalog and discussion jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arenalytics.operators import catalog as C
from arenalytics.operators import contests as K
from arenalytics.operators import discussion as D
from arenalytics.sources.tables import read_table

# The site's address used to build problem links; pass the real one per run.
DEFAULT_SITE_URL = "https://site.example"


def contest_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.contest_ranking(read_table(spark, data_dir, "contest_entries"))


def contest_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.contest_rating_trend(read_table(spark, data_dir, "contest_entries"))


def country_contest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.country_contest_ratings(read_table(spark, data_dir, "contest_entries"),
                                     read_table(spark, data_dir, "ranked_users"))


def approx_rating_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.approx_rating_percentiles(read_table(spark, data_dir, "contest_entries"),
                                       read_table(spark, data_dir, "ranked_users"))


def contest_participation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.contest_participation_summary(read_table(spark, data_dir, "contest_entries"))


def catalog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.catalog_counts(read_table(spark, data_dir, "problems"))


def filter_problems(spark: SparkSession, data_dir: str, tags: str | None = None,
                    difficulty: str | None = None, match: str = "all") -> DataFrame:
    df = C.filter_problems(read_table(spark, data_dir, "problems"), tags, difficulty, match)
    return df.select(*C.PROBLEM_COLUMNS)


def page_problems(spark: SparkSession, data_dir: str, limit: int | None = None,
                  skip: int | None = None, tags: str | None = None, difficulty: str | None = None,
                  match: str = "all") -> DataFrame:
    return C.page_problems(read_table(spark, data_dir, "problems"), tags, difficulty, match, limit, skip)


def problem_details(spark: SparkSession, data_dir: str, title_slug: str | None = None,
                    base_url: str = DEFAULT_SITE_URL) -> DataFrame:
    return C.problem_details(read_table(spark, data_dir, "problems"), title_slug, base_url)


def similar_problem_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.similar_problem_groups(spark, read_table(spark, data_dir, "problems"))


def discussion_topics(spark: SparkSession, data_dir: str, topic_id: int | None = None) -> DataFrame:
    return D.discussion_topics(read_table(spark, data_dir, "topics"), topic_id)


def trending_topics(spark: SparkSession, data_dir: str, first: int) -> DataFrame:
    return D.trending_topics(read_table(spark, data_dir, "topics"), first)


def topic_comments(spark: SparkSession, data_dir: str, topic_id: int | None = None,
                   page_no: int = 1, per_page: int = 10) -> DataFrame:
    return D.topic_comments(read_table(spark, data_dir, "comments"), topic_id,
                            page_no=page_no, per_page=per_page)


def topic_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.topic_engagement(read_table(spark, data_dir, "topics"), read_table(spark, data_dir, "comments"))


def author_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.author_engagement(read_table(spark, data_dir, "topics"), read_table(spark, data_dir, "comments"))


def comment_thread_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.comment_thread_depth(spark, read_table(spark, data_dir, "comments"),
                                  read_table(spark, data_dir, "comment_replies"))
