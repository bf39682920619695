"""Top-k helpers. Every ranking stays in the plan, so Spark runs sort-and-limit as a top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(measure: str, keys: Sequence[str], ascending: bool) -> list[Column]:
    first = F.col(measure).asc_nulls_last() if ascending else F.col(measure).desc_nulls_last()
    return [first] + [F.col(k).asc_nulls_last() for k in keys]


def top_k(
    df: DataFrame, measure: str, keys: Sequence[str], k: int, ascending: bool = False
) -> DataFrame:
    """The k first rows by measure (descending unless ascending), ties by keys ascending.

    Adds rank 1..k as the first column. The limit runs as a per-partition top-k and the
    numbering touches only the k rows left.
    """
    order = _order(measure, keys, ascending)
    limited = df.orderBy(*order).limit(k)
    ranked = limited.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *[c for c in df.columns])


def grouped_top_k(
    df: DataFrame, key: str, k: int, measure: str = "posts", value: Column | None = None
) -> DataFrame:
    """Group by key, measure each group (row count by default), keep the k largest.

    The grouped aggregate combines map-side, so a hot key costs one row per partition.
    """
    agg = F.count(F.lit(1)) if value is None else value
    grouped = df.groupBy(key).agg(agg.cast("bigint").alias(measure))
    return top_k(grouped, measure, [key], k)


def per_group_top_k(
    df: DataFrame, group: str, measure: str, keys: Sequence[str], k: int
) -> DataFrame:
    """The k first rows of every group by measure descending, ties by keys; adds rank.

    Filtering row_number() <= k lets Spark keep only k rows per group on each partition before
    the shuffle, so a hot group sends at most k rows per partition.
    """
    w = Window.partitionBy(group).orderBy(*_order(measure, keys, False))
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k)
