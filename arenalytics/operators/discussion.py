"""Discussion topics and comments: topic detail, trending list, comment pages
and engagement per topic and per author."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenalytics.session import checkpoint_root

COMMENT_ORDERS = ("newest_to_oldest",)


def _coin_count(c: str = "coin_rewards"):
    return F.coalesce(F.size(c), F.lit(0)).cast("int")


def _coin_score(c: str = "coin_rewards"):
    return F.coalesce(F.aggregate(c, F.lit(0).cast("long"),
                                  lambda acc, x: acc + F.coalesce(x["score"].cast("long"), F.lit(0))),
                      F.lit(0).cast("long"))


def discussion_topics(topics: DataFrame, topic_id: int | None = None) -> DataFrame:
    """One topic by id, or all, with views, tags, opening post, author and
    coin rewards (count and total score)."""
    df = topics if topic_id is None else topics.where(F.col("topic_id") == topic_id)
    return df.select(
        "topic_id", "title", F.col("view_count").alias("viewCount"),
        F.col("top_level_comment_count").alias("topLevelCommentCount"), "pinned", "tags",
        F.col("hide_from_trending").alias("hideFromTrending"), "post_id",
        F.col("content").alias("post_content"), F.col("vote_count").alias("post_voteCount"),
        F.timestamp_seconds("creation_epoch").alias("post_created"),
        F.timestamp_seconds("updation_epoch").alias("post_updated"),
        "author", F.col("author_is_active").alias("author_isActive"),
        _coin_count().alias("coin_reward_count"), _coin_score().alias("coin_reward_score"))


def parse_first(first) -> int:
    """``first`` is required: a whole number of at least 0, where 0 means 20."""
    if isinstance(first, bool) or not isinstance(first, int) or first < 0:
        raise ValueError(f"first must be a whole number of at least 0, got {first!r}")
    return first or 20


def trending_topics(topics: DataFrame, first, order_col: str = "trend_position") -> DataFrame:
    """The first N trending topics in the site's trending order (ties by id)."""
    n = parse_first(first)
    top = (topics.where(F.col(order_col).isNotNull())
           .orderBy(F.col(order_col).asc(), F.col("topic_id").asc()).limit(n))
    # At most ``n`` rows remain, so numbering them in one pass is cheap.
    w = Window.orderBy(F.col(order_col).asc(), F.col("topic_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("trend_rank"), "topic_id", "title",
                      "post_id", F.timestamp_seconds("creation_epoch").alias("post_created"),
                      "author", "author_is_active")


def topic_comments(comments: DataFrame, topic_id: int | None = None, order: str = "newest_to_oldest",
                   page_no: int = 1, per_page: int = 10) -> DataFrame:
    """One 1-based page of comments per topic, newest first (ties: larger id
    first). The rank filter is applied before the shuffle, so a topic with
    most of the comments sends only its first pages across the network."""
    if order not in COMMENT_ORDERS:
        raise ValueError(f"order must be one of {COMMENT_ORDERS}, got {order!r}")
    if page_no < 1 or per_page < 1:
        raise ValueError("page_no and per_page must be at least 1")
    df = comments if topic_id is None else comments.where(F.col("topic_id") == topic_id)
    lo, hi = (page_no - 1) * per_page + 1, page_no * per_page
    w = Window.partitionBy("topic_id").orderBy(F.col("creation_epoch").desc(), F.col("comment_id").desc())
    ranked = df.withColumn("comment_rank", F.row_number().over(w)).where(F.col("comment_rank") <= hi)
    return ranked.where(F.col("comment_rank") >= lo).select(
        "topic_id", F.col("comment_rank").cast("int"), "comment_id", "pinned", "num_children", "author",
        "vote_count", F.timestamp_seconds("creation_epoch").alias("created"), "is_hidden", "content")


def comment_thread_depth(spark: SparkSession, comments: DataFrame, replies: DataFrame) -> DataFrame:
    """Per topic, how deep the replies below its comments go and how they fan out.

    Every reply points at the post it answers; each round it takes over the
    pointer of that post, so the distance covered doubles and a thread of any
    depth needs few rounds. Replies whose parent is missing drop out. Once a
    round brings no reply to its comment, those left run in circles.
    """
    checkpoint_root(spark)
    comments = comments.select("comment_id", "topic_id").dropDuplicates(["comment_id"])
    replies = replies.select("reply_id", "parent_id").dropDuplicates(["reply_id"])
    state = (replies.join(comments, F.col("parent_id") == F.col("comment_id"), "left")
             .select("reply_id", "parent_id", F.col("parent_id").alias("above"), F.lit(1).alias("depth"), "topic_id")
             .checkpoint())
    placed, before = state.where("topic_id IS NOT NULL").count(), 0
    while placed > before:
        via = state.select(F.col("reply_id").alias("via"), F.col("above").alias("next"),
                           F.col("depth").alias("steps"), F.col("topic_id").alias("topic"))
        moved = (state.where("topic_id IS NULL").join(via, F.col("above") == F.col("via"))
                 .select("reply_id", "parent_id", F.col("next").alias("above"),
                         (F.col("depth") + F.col("steps")).alias("depth"), F.col("topic").alias("topic_id")))
        state = state.where("topic_id IS NOT NULL").unionByName(moved).checkpoint()
        placed, before = state.where("topic_id IS NOT NULL").count(), placed
    answered = (state.where("topic_id IS NOT NULL").groupBy("topic_id", "parent_id")
                .agg(F.count(F.lit(1)).alias("n"), F.max("depth").alias("depth")))
    threads = answered.groupBy("topic_id").agg(
        F.sum("n").alias("replies"), F.max("depth").alias("max_depth"), F.max("n").alias("max_fan_out"),
        F.avg("n").alias("mean_fan_out"))
    out = comments.groupBy("topic_id").agg(F.count(F.lit(1)).alias("comments")).join(threads, "topic_id", "left")
    return out.select("topic_id", "comments", *[F.coalesce(c, F.lit(0)).alias(c) for c in
                                               ("replies", "max_depth", "max_fan_out")], "mean_fan_out")


def topic_engagement(topics: DataFrame, comments: DataFrame) -> DataFrame:
    """Per topic: comments (hidden ones too), hidden comments, distinct
    commenters, first and last comment time and total comment votes."""
    per = comments.groupBy("topic_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(F.coalesce(F.col("is_hidden"), F.lit(False))).alias("hidden_comments"),
        F.count_distinct("author").alias("commenters"),
        F.min("creation_epoch").alias("first_epoch"), F.max("creation_epoch").alias("last_epoch"),
        F.sum("vote_count").alias("comment_votes"))
    out = topics.select("topic_id").join(per, "topic_id", "left")
    return out.select(
        "topic_id", F.coalesce("comments", F.lit(0)).cast("long").alias("comments"),
        F.coalesce("hidden_comments", F.lit(0)).cast("long").alias("hidden_comments"),
        F.coalesce("commenters", F.lit(0)).cast("long").alias("commenters"),
        F.timestamp_seconds("first_epoch").alias("first_comment_at"),
        F.timestamp_seconds("last_epoch").alias("last_comment_at"),
        F.coalesce("comment_votes", F.lit(0)).cast("long").alias("comment_votes"))


def author_engagement(topics: DataFrame, comments: DataFrame) -> DataFrame:
    """Per author: topics and comments written, votes received, coin score."""
    def part(df, is_topic):
        return df.where(F.col("author").isNotNull()).select(
            "author", F.lit(1 if is_topic else 0).alias("t"), F.lit(0 if is_topic else 1).alias("c"),
            F.col("vote_count").cast("long").alias("v"), _coin_score().alias("s"))
    both = part(topics, True).unionByName(part(comments, False))
    return both.groupBy("author").agg(
        F.sum("t").cast("long").alias("topics"), F.sum("c").cast("long").alias("comments"),
        F.coalesce(F.sum("v"), F.lit(0)).cast("long").alias("votes_received"),
        F.sum("s").cast("long").alias("coin_score"))


_COIN_SCORE_SQL = ("coalesce(list_sum(list_transform(coin_rewards, lambda x: coalesce(x.score, 0))), 0)")

DISCUSSION_TOPICS_SQL = f"""
SELECT topic_id, title, view_count AS viewCount, top_level_comment_count AS topLevelCommentCount, pinned,
       tags, hide_from_trending AS hideFromTrending, post_id, content AS post_content,
       vote_count AS post_voteCount, make_timestamp(creation_epoch * 1000000) AS post_created,
       make_timestamp(updation_epoch * 1000000) AS post_updated, author, author_is_active AS author_isActive,
       CAST(coalesce(len(coin_rewards), 0) AS INTEGER) AS coin_reward_count,
       CAST({_COIN_SCORE_SQL} AS BIGINT) AS coin_reward_score
FROM topics"""

TRENDING_TOPICS_FIRST20_SQL = """
SELECT CAST(row_number() OVER (ORDER BY trend_position, topic_id) AS INTEGER) AS trend_rank, topic_id, title,
       post_id, make_timestamp(creation_epoch * 1000000) AS post_created, author, author_is_active
FROM topics WHERE trend_position IS NOT NULL ORDER BY trend_position, topic_id LIMIT 20"""

TOPIC_COMMENTS_FIRST_PAGE_SQL = """
SELECT * FROM (
  SELECT topic_id, CAST(row_number() OVER (PARTITION BY topic_id ORDER BY creation_epoch DESC, comment_id DESC)
                        AS INTEGER) AS comment_rank,
         comment_id, pinned, num_children, author, vote_count,
         make_timestamp(creation_epoch * 1000000) AS created, is_hidden, content
  FROM comments) WHERE comment_rank BETWEEN 1 AND 10"""

TOPIC_ENGAGEMENT_SQL = """
SELECT t.topic_id, count(c.comment_id) AS comments, count(*) FILTER (WHERE c.is_hidden) AS hidden_comments,
       count(DISTINCT c.author) AS commenters,
       make_timestamp(min(c.creation_epoch) * 1000000) AS first_comment_at,
       make_timestamp(max(c.creation_epoch) * 1000000) AS last_comment_at,
       coalesce(sum(c.vote_count), 0) AS comment_votes
FROM topics t LEFT JOIN comments c USING (topic_id) GROUP BY t.topic_id"""

AUTHOR_ENGAGEMENT_SQL = f"""
WITH b AS (
  SELECT author, 1 AS t, 0 AS c, vote_count AS v, {_COIN_SCORE_SQL} AS s FROM topics WHERE author IS NOT NULL
  UNION ALL
  SELECT author, 0, 1, vote_count, {_COIN_SCORE_SQL} FROM comments WHERE author IS NOT NULL)
SELECT author, sum(t) AS topics, sum(c) AS comments, coalesce(sum(v), 0) AS votes_received,
       sum(s) AS coin_score
FROM b GROUP BY 1"""

COMMENT_THREAD_DEPTH_SQL = """
WITH RECURSIVE r AS (SELECT DISTINCT reply_id, parent_id FROM comment_replies),
c AS (SELECT DISTINCT comment_id, topic_id FROM comments),
t AS (SELECT r.reply_id, r.parent_id, c.topic_id, 1 AS depth FROM r JOIN c ON r.parent_id = c.comment_id
      UNION ALL
      SELECT r.reply_id, r.parent_id, t.topic_id, t.depth + 1 FROM r JOIN t ON r.parent_id = t.reply_id
      WHERE r.parent_id NOT IN (SELECT comment_id FROM c)),
p AS (SELECT topic_id, parent_id, count(*) AS n, max(depth) AS depth FROM t GROUP BY 1, 2),
s AS (SELECT topic_id, sum(n)::BIGINT AS replies, max(depth) AS max_depth, max(n) AS max_fan_out, avg(n) AS mean_fan_out
      FROM p GROUP BY 1)
SELECT topic_id, count(*) AS comments, coalesce(any_value(replies), 0), coalesce(any_value(max_depth), 0),
       coalesce(any_value(max_fan_out), 0), any_value(mean_fan_out)
FROM c LEFT JOIN s USING (topic_id) GROUP BY topic_id"""
