"""Rankings of languages, handles, places and posts over clean posts.

Grouped rankings aggregate map-side before the shuffle, which absorbs hot keys such as one
language holding most rows or one handle writing a tenth of them. Post rankings are top-k over
originals: each partition keeps its k best rows and one task merges them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscope.operators.cleaning import CLEAN_CTE
from postscope.operators.ranking import grouped_top_k, per_group_top_k, top_k
from postscope.operators.search import originals, reposts


def top_languages(df: DataFrame, k: int = 5) -> DataFrame:
    return grouped_top_k(df, "lang", k)


def top_posters(df: DataFrame, k: int = 10) -> DataFrame:
    """Handles with most originals."""
    return grouped_top_k(originals(df), "screen_name", k)


def top_reposters(df: DataFrame, k: int = 10) -> DataFrame:
    """Handles with most reposts made."""
    return grouped_top_k(reposts(df), "screen_name", k)


def top_active_users(df: DataFrame, k: int = 10) -> DataFrame:
    """Handles with most rows of any kind, null flags included."""
    return grouped_top_k(df, "screen_name", k)


def top_users_by_likes(df: DataFrame, k: int = 10) -> DataFrame:
    """Handles by summed likes over all their rows, repost rows included."""
    return grouped_top_k(df, "screen_name", k, "likes", F.sum(F.col("favorite_count").cast("bigint")))


def top_users_by_reposts(df: DataFrame, k: int = 10) -> DataFrame:
    """Handles by summed repost counts over all their rows, repost rows included."""
    return grouped_top_k(df, "screen_name", k, "reposts", F.sum(F.col("retweet_count").cast("bigint")))


def user_rankings(df: DataFrame, k: int = 10) -> DataFrame:
    """The five rankings of handles as (ranking, rank, name, value), from one aggregate by handle.

    Each equals the function of its name; a handle without originals or reposts is not ranked by them.
    """
    of_kind = {"top_posters": False, "top_reposters": True}
    sums = {"top_users_by_likes": "favorite_count", "top_users_by_reposts": "retweet_count"}
    totals = df.groupBy("screen_name").agg(
        *[F.nullif(F.count_if(F.col("retweeted") == F.lit(kind)), F.lit(0)).alias(name) for name, kind in of_kind.items()],
        F.count(F.lit(1)).alias("top_active_users"),
        *[F.sum(F.col(column).cast("bigint")).alias(name) for name, column in sums.items()],
    )
    values = totals.unpivot("screen_name", [*of_kind, "top_active_users", *sums], "ranking", "value")
    ranked = per_group_top_k(values.where("value is not null"), "ranking", "value", ["screen_name"], k)
    return ranked.select("ranking", "rank", F.col("screen_name").alias("name"), "value")


def top_places(df: DataFrame, k: int = 10) -> DataFrame:
    return grouped_top_k(df, "place_name", k)


# Tie-breakers after tweet_id: copies of one post share its id, so later keys make the choice
# at the cut repeatable.
POST_TIE_KEYS = ["tweet_id", "favorite_count", "retweet_count", "created_at", "text", "screen_name", "hashtags", "source"]


def top_reply_targets(df: DataFrame, k: int = 10) -> DataFrame:
    """The k handles most replied to; 'NA' (not a reply) and null do not count."""
    replies = df.filter(F.col("in_reply_to_screen_name").isNotNull() & (F.col("in_reply_to_screen_name") != "NA"))
    return grouped_top_k(replies.select(F.col("in_reply_to_screen_name").alias("handle")), "handle", k, "replies")


def _top_posts(df: DataFrame, measure, k: int) -> DataFrame:
    cols = df.columns
    scored = originals(df).withColumn("_measure", measure)
    return top_k(scored, "_measure", [c for c in POST_TIE_KEYS if c in cols], k).select("rank", *cols)


def top_posts_by_likes(df: DataFrame, k: int = 10) -> DataFrame:
    return _top_posts(df, F.col("favorite_count"), k)


def top_posts_by_reposts(df: DataFrame, k: int = 10) -> DataFrame:
    return _top_posts(df, F.col("retweet_count"), k)


def top_posts_by_engagement(df: DataFrame, k: int = 10) -> DataFrame:
    """Originals by likes plus reposts, summed as 64-bit integers; the sum is not returned."""
    return _top_posts(df, F.col("favorite_count").cast("bigint") + F.col("retweet_count").cast("bigint"), k)


def top_posts_per_day(df: DataFrame, k: int = 3) -> DataFrame:
    """For every day, the k most liked originals, ties by tweet_id."""
    ranked = per_group_top_k(originals(df), "day", "favorite_count", ["tweet_id"], k)
    return ranked.select("day", "rank", "tweet_id", "screen_name", "favorite_count", "text")


def user_activity_summary(df: DataFrame) -> DataFrame:
    """One profile per handle: rows by kind, likes and reposts gathered, first, last and active days."""
    return df.groupBy("screen_name").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("retweeted") == F.lit(False)).alias("originals"),
        F.count_if(F.col("retweeted") == F.lit(True)).alias("reposts"),
        F.sum(F.col("favorite_count").cast("bigint")).alias("likes"),
        F.sum(F.col("retweet_count").cast("bigint")).alias("reposts_received"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_distinct("day").alias("active_days"),
    )


# Reference SQL for DuckDB. A ranking orders by its measure descending, ties by key ascending.
def _ranked_sql(inner: str, key: str, measure: str, k: int) -> str:
    return CLEAN_CTE + (
        f"SELECT CAST(row_number() OVER (ORDER BY {measure} DESC, {key}) AS INT) AS rank, {key}, {measure}"
        f" FROM ({inner}) ORDER BY {measure} DESC, {key} LIMIT {k}"
    )


TOP_LANGUAGES_SQL = _ranked_sql("SELECT lang, count(*)::BIGINT AS posts FROM clean GROUP BY lang", "lang", "posts", 5)
TOP_POSTERS_SQL = _ranked_sql(
    "SELECT screen_name, count(*)::BIGINT AS posts FROM clean WHERE retweeted = false GROUP BY screen_name",
    "screen_name", "posts", 10,
)
TOP_REPOSTERS_SQL = _ranked_sql(
    "SELECT screen_name, count(*)::BIGINT AS posts FROM clean WHERE retweeted = true GROUP BY screen_name",
    "screen_name", "posts", 10,
)
TOP_ACTIVE_USERS_SQL = _ranked_sql(
    "SELECT screen_name, count(*)::BIGINT AS posts FROM clean GROUP BY screen_name", "screen_name", "posts", 10
)
TOP_USERS_BY_LIKES_SQL = _ranked_sql(
    "SELECT screen_name, sum(favorite_count)::BIGINT AS likes FROM clean GROUP BY screen_name",
    "screen_name", "likes", 10,
)
TOP_USERS_BY_REPOSTS_SQL = _ranked_sql(
    "SELECT screen_name, sum(retweet_count)::BIGINT AS reposts FROM clean GROUP BY screen_name",
    "screen_name", "reposts", 10,
)
TOP_PLACES_SQL = _ranked_sql(
    "SELECT place_name, count(*)::BIGINT AS posts FROM clean GROUP BY place_name", "place_name", "posts", 10
)


def _top_posts_sql(measure: str) -> str:
    ties = ", ".join(POST_TIE_KEYS)
    return CLEAN_CTE + (
        f"SELECT CAST(row_number() OVER (ORDER BY {measure} DESC, {ties}) AS INT) AS rank, *"
        f" FROM clean WHERE retweeted = false ORDER BY {measure} DESC, {ties} LIMIT 10"
    )


TOP_POSTS_BY_LIKES_SQL = _top_posts_sql("favorite_count")
TOP_POSTS_BY_REPOSTS_SQL = _top_posts_sql("retweet_count")
TOP_POSTS_BY_ENGAGEMENT_SQL = _top_posts_sql("(favorite_count::BIGINT + retweet_count::BIGINT)")
TOP_POSTS_PER_DAY_SQL = CLEAN_CTE + (
    "SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY favorite_count DESC, tweet_id) AS INT) AS rank,"
    " tweet_id, screen_name, favorite_count, text FROM clean WHERE retweeted = false"
    " QUALIFY row_number() OVER (PARTITION BY day ORDER BY favorite_count DESC, tweet_id) <= 3"
)
TOP_REPLY_TARGETS_SQL = _ranked_sql(
    "SELECT in_reply_to_screen_name AS handle, count(*)::BIGINT AS replies FROM clean"
    " WHERE in_reply_to_screen_name IS NOT NULL AND in_reply_to_screen_name <> 'NA' GROUP BY 1",
    "handle", "replies", 10,
)
USER_ACTIVITY_SUMMARY_SQL = CLEAN_CTE + (
    "SELECT screen_name, count(*)::BIGINT AS posts, count(*) FILTER (WHERE retweeted = false)::BIGINT AS originals,"
    " count(*) FILTER (WHERE retweeted = true)::BIGINT AS reposts, sum(favorite_count)::BIGINT AS likes,"
    " sum(retweet_count)::BIGINT AS reposts_received, min(day) AS first_day, max(day) AS last_day,"
    " count(DISTINCT day)::BIGINT AS active_days FROM clean GROUP BY screen_name"
)
REPORT_VIEW_SQL = (
    "SELECT rank, text, screen_name, favorite_count::DOUBLE AS measure FROM ("
    + TOP_POSTS_BY_LIKES_SQL
    + ")"
)
