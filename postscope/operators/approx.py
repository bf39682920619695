"""Approximate counts, heavy hitters and quantiles with mergeable sketches.

Each sketch is built per partition and merged, so memory per task is fixed whatever the data
size, and a hot key costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscope.functions.text import hashtag_tags
from postscope.operators.search import originals

# HyperLogLog++ relative standard deviation: 1% keeps estimates well inside a 5% bound.
DISTINCT_RSD = 0.01
# Items a frequent-items sketch tracks. Its error is about 3.5 / (0.75 x tracked) of all
# occurrences, 0.00047 of them at 10,000, inside a bound of 0.001.
TRACKED_ITEMS = 10_000
# Percentile accuracy: the rank error is at most 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_count_users(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null user ids."""
    return clean.agg(F.approx_count_distinct("user_id_str", rsd).cast("double").alias("users_estimate"))


def approx_count_hashtags(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct cleaned tags, case-sensitive."""
    tags = clean.select(F.explode(hashtag_tags(F.col("hashtags"))).alias("t"))
    return tags.agg(F.approx_count_distinct("t", rsd).cast("double").alias("tags_estimate"))


def approx_daily_distinct_users(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per day, estimated distinct non-null user ids; the set of days is exact."""
    return clean.groupBy("day").agg(
        F.approx_count_distinct("user_id_str", rsd).cast("double").alias("users_estimate")
    )


def approx_top_hashtags(clean: DataFrame, k: int = 10, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """The k tags with the highest frequent-items estimates, ties by tag, rank 1..k.

    Estimates never fall below the true count and exceed it by a bounded share of all
    occurrences.
    """
    tags = clean.select(F.explode(hashtag_tags(F.col("hashtags"))).alias("hashtag"))
    top = tags.agg(F.call_function("approx_top_k", F.col("hashtag"), F.lit(tracked), F.lit(tracked)).alias("top"))
    items = top.select(F.explode("top").alias("e")).select(
        F.col("e.item").alias("hashtag"), F.col("e.count").cast("bigint").alias("count_estimate")
    )
    from postscope.operators.ranking import top_k

    return top_k(items, "count_estimate", ["hashtag"], k)


def approx_engagement_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per language of originals: exact row count and approximate p50, p90 and p99 of likes."""
    q = F.percentile_approx("favorite_count", [0.5, 0.9, 0.99], accuracy)
    return (
        originals(clean)
        .groupBy("lang")
        .agg(F.count(F.lit(1)).alias("posts"), q.alias("q"))
        .select(
            "lang",
            "posts",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )
