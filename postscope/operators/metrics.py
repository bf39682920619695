"""Counts and daily series over clean posts. All are exact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postscope.functions.text import hashtag_pieces, hashtag_tags
from postscope.operators.cleaning import CLEAN_CTE
from postscope.operators.search import posts_between, posts_on_day


def _distinct_keeping_null(c: Column, skip_missing: bool) -> Column:
    """Distinct count where a null counts as one value, unless skip_missing."""
    return F.count_distinct(c) if skip_missing else F.count_distinct(F.struct(c))


def count_posts(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("posts"))


def count_users(df: DataFrame, skip_missing: bool = False) -> DataFrame:
    """Distinct user_id_str; a null id counts as one more user unless skip_missing."""
    return df.agg(_distinct_keeping_null(F.col("user_id_str"), skip_missing).alias("users"))


def count_hashtag_pieces(df: DataFrame, normalize: bool = False) -> DataFrame:
    """Distinct raw space-separated pieces of hashtags; normalize=True counts cleaned tags."""
    arr = hashtag_tags(F.col("hashtags")) if normalize else hashtag_pieces(F.col("hashtags"))
    return df.select(F.explode(arr).alias("piece")).agg(F.count_distinct("piece").alias("pieces"))


def count_places(df: DataFrame, skip_missing: bool = False) -> DataFrame:
    """Distinct place_name, 'NA' included."""
    return df.agg(_distinct_keeping_null(F.col("place_name"), skip_missing).alias("places"))


def _date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def count_on_day(df: DataFrame, day: str | dt.date = "2020-10-15") -> DataFrame:
    d = _date(day)
    return posts_on_day(df, d).agg(F.lit(d).alias("day"), F.count(F.lit(1)).alias("posts"))


def count_between(df: DataFrame, start: str | dt.date = "2020-10-10", end: str | dt.date = "2020-10-20") -> DataFrame:
    a, b = _date(start), _date(end)
    return posts_between(df, a, b).agg(
        F.lit(a).alias("start_day"), F.lit(b).alias("end_day"), F.count(F.lit(1)).alias("posts")
    )


def daily_counts(df: DataFrame) -> DataFrame:
    """Posts per day for the days that have any, ascending."""
    return (
        df.groupBy(F.col("day").alias("date"))
        .agg(F.count(F.lit(1)).alias("total_tweets"))
        .orderBy("date")
    )


def daily_calendar(
    spark: SparkSession, df: DataFrame, first: str | dt.date = "2020-10-01", last: str | dt.date = "2020-10-31"
) -> DataFrame:
    """Posts for every day from first to last inclusive, 0 on empty days; empty when reversed."""
    a, b = _date(first), _date(last)
    days = spark.range(1).select(
        F.explode(
            F.when(F.lit(a) <= F.lit(b), F.sequence(F.lit(a), F.lit(b), F.expr("interval 1 day"))).otherwise(
                F.array().cast("array<date>")
            )
        ).alias("date")
    )
    counts = posts_between(df, a, b).groupBy(F.col("day").alias("date")).agg(F.count(F.lit(1)).alias("n"))
    return (
        days.join(counts, "date", "left")
        .select("date", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("total_tweets"))
        .orderBy("date")
    )


def language_day_counts(df: DataFrame) -> DataFrame:
    """Posts per (day, lang), split into originals and reposts; a null flag counts in posts only."""
    return df.groupBy("day", "lang").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("retweeted") == F.lit(False)).alias("originals"),
        F.count_if(F.col("retweeted") == F.lit(True)).alias("reposts"),
    )


def place_daily_counts(df: DataFrame) -> DataFrame:
    """Posts per (day, place_name); 'NA' is a place like any other."""
    return df.groupBy("day", "place_name").agg(F.count(F.lit(1)).alias("posts"))


def overview(df: DataFrame) -> DataFrame:
    """The four headline totals as (metric, value) rows."""
    totals = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_tweets"),
        F.count_distinct(F.struct("user_id_str")).cast("bigint").alias("total_unique_users"),
        F.count_distinct(F.struct("place_name")).cast("bigint").alias("total_locations"),
    ).unpivot([], ["total_tweets", "total_unique_users", "total_locations"], "metric", "value")
    pieces = count_hashtag_pieces(df).select(
        F.lit("total_unique_hashtags").alias("metric"), F.col("pieces").cast("bigint").alias("value")
    )
    return totals.unionByName(pieces)


# Reference SQL for DuckDB (views posts, ...), one statement per query.

COUNT_POSTS_SQL = CLEAN_CTE + "SELECT count(*)::BIGINT AS posts FROM clean"
COUNT_USERS_SQL = CLEAN_CTE + (
    "SELECT (count(DISTINCT user_id_str) + CASE WHEN count(*) FILTER (WHERE user_id_str IS NULL) > 0"
    " THEN 1 ELSE 0 END)::BIGINT AS users FROM clean"
)
COUNT_HASHTAG_PIECES_SQL = CLEAN_CTE + (
    "SELECT count(DISTINCT piece)::BIGINT AS pieces FROM"
    " (SELECT unnest(string_split(hashtags, ' ')) AS piece FROM clean WHERE hashtags IS NOT NULL)"
)
COUNT_PLACES_SQL = CLEAN_CTE + "SELECT count(DISTINCT place_name)::BIGINT AS places FROM clean"
COUNT_ON_DAY_SQL = CLEAN_CTE + (
    "SELECT DATE '2020-10-15' AS day, count(*) FILTER (WHERE day = DATE '2020-10-15')::BIGINT AS posts FROM clean"
)
COUNT_BETWEEN_SQL = CLEAN_CTE + (
    "SELECT DATE '2020-10-10' AS start_day, DATE '2020-10-20' AS end_day,"
    " count(*) FILTER (WHERE day BETWEEN DATE '2020-10-10' AND DATE '2020-10-20')::BIGINT AS posts FROM clean"
)
DAILY_COUNTS_SQL = CLEAN_CTE + "SELECT day AS date, count(*)::BIGINT AS total_tweets FROM clean GROUP BY day"
DAILY_CALENDAR_SQL = CLEAN_CTE + (
    "SELECT CAST(d AS DATE) AS date, coalesce(n, 0)::BIGINT AS total_tweets"
    " FROM range(DATE '2020-10-01', DATE '2020-11-01', INTERVAL 1 DAY) AS cal(d)"
    " LEFT JOIN (SELECT day, count(*) AS n FROM clean GROUP BY day) c ON c.day = CAST(cal.d AS DATE)"
)
LANGUAGE_DAY_COUNTS_SQL = CLEAN_CTE + (
    "SELECT day, lang, count(*)::BIGINT AS posts,"
    " count(*) FILTER (WHERE retweeted = false)::BIGINT AS originals,"
    " count(*) FILTER (WHERE retweeted = true)::BIGINT AS reposts FROM clean GROUP BY day, lang"
)
OVERVIEW_SQL = CLEAN_CTE + (
    "SELECT 'total_tweets' AS metric, count(*)::BIGINT AS value FROM clean"
    " UNION ALL SELECT 'total_unique_users', (count(DISTINCT user_id_str) + CASE WHEN count(*) FILTER"
    " (WHERE user_id_str IS NULL) > 0 THEN 1 ELSE 0 END)::BIGINT FROM clean"
    " UNION ALL SELECT 'total_unique_hashtags', count(DISTINCT piece)::BIGINT FROM"
    " (SELECT unnest(string_split(hashtags, ' ')) AS piece FROM clean WHERE hashtags IS NOT NULL)"
    " UNION ALL SELECT 'total_locations', count(DISTINCT place_name)::BIGINT FROM clean"
)
PLACE_DAILY_COUNTS_SQL = CLEAN_CTE + "SELECT day, place_name, count(*)::BIGINT AS posts FROM clean GROUP BY day, place_name"
