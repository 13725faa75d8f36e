"""Sets of users as bitmaps, for exact distinct counts that add up.

Users are numbered once. A set of them is then one bitmap for every 32,768
numbers, and sets are united bit by bit. So one pass over the stats serves every
grouping, and sets of later runs merge into stored ones, where a distinct count
would have to start again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalytics.functions.text import usable_name
from arenalytics.operators.ordering import number_rows
from arenalytics.operators.reports import drop_header_users

GROUP = ("listed", "country", "languagename", "bucket")


def number_users(spark: SparkSession, names: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``username`` and a lasting ``number`` from 1 on for every usable name; those in ``known`` keep theirs."""
    new = names.where(usable_name("username")).select("username").distinct()
    if known is None:
        return number_rows(spark, new, [F.col("username")], "number")
    last = known.agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]
    added = number_rows(spark, new.join(known, "username", "left_anti"), [F.col("username")], "number")
    return known.select("username", "number").unionByName(added.select("username", (F.col("number") + last).alias("number")))


def language_user_sets(language_stats: DataFrame, users: DataFrame, numbers: DataFrame) -> DataFrame:
    """The users of every language, by country. Those in no country's list have ``listed`` false, and a language
    without usable names an empty set."""
    countries = users.where(usable_name("username")).select("username", "country").distinct().withColumn("listed", F.lit(True))
    rows = drop_header_users(language_stats).select("username", "languagename").join(numbers, "username", "left").join(countries, "username", "left")
    rows = rows.withColumn("listed", F.coalesce("listed", F.lit(False))).withColumn("bucket", F.bitmap_bucket_number("number"))
    return rows.groupBy(*GROUP).agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("members"))


def merge_user_sets(*sets: DataFrame) -> DataFrame:
    """Unite the sets of several runs that share one numbering."""
    merged = sets[0]
    for other in sets[1:]:
        merged = merged.unionByName(other)
    return merged.groupBy(*GROUP).agg(F.bitmap_or_agg("members").alias("members"))


def language_reach(sets: DataFrame) -> DataFrame:
    """Distinct users of each language in every country that lists any, and in all (``everywhere``), whether listed or not."""
    everywhere = sets.groupBy("languagename", "bucket").agg(F.bitmap_or_agg("members").alias("members"))
    count = F.sum(F.bitmap_count("members")).alias("user_count")
    by_country = sets.where("listed").groupBy("languagename", "country").agg(count)
    total = everywhere.groupBy("languagename").agg(count).withColumn("country", F.lit(None).cast("string"))
    return total.withColumn("everywhere", F.lit(True)).unionByName(by_country.withColumn("everywhere", F.lit(False))).select(
        "languagename", "everywhere", "country", "user_count")


# Expected-result SQL (DuckDB).
LANGUAGE_REACH_SQL = """
WITH l AS (SELECT CASE WHEN username NOT IN ('', 'N/A', 'NA', 'None', 'null') THEN username END AS username, languagename
           FROM language_stats WHERE username IS DISTINCT FROM 'username')
SELECT languagename, true AS everywhere, NULL AS country, count(DISTINCT username) AS user_count FROM l GROUP BY languagename
UNION ALL
SELECT languagename, false, country, count(DISTINCT username) FROM l JOIN ranked_users USING (username) GROUP BY languagename, country"""
