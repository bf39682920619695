"""Display views of ranked results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The columns each ranked post list is ordered by; a list of two is their sum.
MEASURES: dict[str, list[str]] = {
    "top_posts_by_likes": ["favorite_count"],
    "top_posts_by_reposts": ["retweet_count"],
    "top_posts_by_engagement": ["favorite_count", "retweet_count"],
    "most_positive": ["sentiment"],
    "most_negative": ["sentiment"],
    "neutral_examples": ["sentiment"],
    "top_topic_examples": ["main_topic"],
}


def measure_of(source: str) -> Column:
    if source not in MEASURES:
        raise ValueError(f"unknown ranked list {source!r}; expected one of {sorted(MEASURES)}")
    cols = [F.col(c).cast("bigint") if len(MEASURES[source]) > 1 else F.col(c) for c in MEASURES[source]]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def report_view(ranked: DataFrame, source: str = "top_posts_by_likes") -> DataFrame:
    """rank, text, screen_name and the list's measure as a double; nothing else."""
    return ranked.select("rank", "text", "screen_name", measure_of(source).cast("double").alias("measure"))


def example_view(examples: DataFrame, source: str) -> DataFrame:
    """view (the list's name), text, screen_name and measure of a list without ranks."""
    return examples.select(F.lit(source).alias("view"), "text", "screen_name", measure_of(source).cast("double").alias("measure"))
