"""Splitting rows into ranges of an id, the same way on every run."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLES_PER_RANGE = 50


def range_cuts(rows: DataFrame, key: str, ranges: int) -> list[float]:
    """Cut points that split rows into about even ranges of the numeric column key.

    They are quantiles of the keys with the smallest hashes, 50 for each range, so they depend on
    the rows alone. Fewer come back when keys repeat.
    """
    sample = rows.select(F.col(key).cast("double").alias("key")).where("key is not null").orderBy(F.xxhash64("key"), "key").limit(SAMPLES_PER_RANGE * ranges)
    keys = sorted(r["key"] for r in sample.collect())
    return sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []


def with_range(rows: DataFrame, key: str, cuts: list[float], name: str) -> DataFrame:
    """rows with the number of each key's range; nulls are in the last."""
    if not cuts:
        return rows.withColumn(name, F.lit(0))
    edges = [float("-inf"), *cuts, float("inf")]
    halves = Bucketizer(splits=edges, inputCol="_range_key", outputCol="_range", handleInvalid="keep")
    numbered = halves.transform(rows.withColumn("_range_key", F.col(key).cast("double")))
    return numbered.withColumn(name, F.least(F.col("_range").cast("int"), F.lit(len(cuts)))).drop("_range_key", "_range")


def default_ranges(rows: DataFrame) -> int:
    """As many as the session gives shuffles."""
    return max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
