"""Connected components of a graph too large for one machine.

Alternating large-star and small-star rounds: every node links its larger neighbours, then its
smaller ones, to the smallest it knows, until each component is a star around its smallest node.
Rounds grow with the logarithm of the longest path. Each round is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscope.workspace import fresh_dir


def _roots(links: DataFrame, node: str, other: str) -> DataFrame:
    """Each node's smallest neighbour or itself. The hint lets a join split the links of a hot node."""
    return links.groupBy(node).agg(F.min(other).alias("_least")).select(node, F.least(node, "_least").alias("root")).hint("rebalance")


def connected_components(edges: DataFrame, one: str = "a", other: str = "b") -> DataFrame:
    """node and component, the smallest node that it is connected to, for every node of an edge.

    Edges have no direction and may repeat; those with a null end are left out. An edge from a
    node to itself makes it a component of its own. Nodes are of any type that can be ordered.
    """
    spark = edges.sparkSession
    folder, writes = fresh_dir(spark, "components"), 0

    def stored(df: DataFrame) -> DataFrame:
        nonlocal writes
        writes += 1
        df.write.parquet(f"{folder}/{writes}")
        return spark.read.parquet(f"{folder}/{writes}")

    given = edges.select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low")).where(F.col(one).isNotNull() & F.col(other).isNotNull())
    given = stored(given.distinct())
    pairs, before = given.where("high <> low"), None
    while True:
        both = pairs.select(F.col("high").alias("node"), F.col("low").alias("next")).union(pairs.select("low", "high"))
        large = both.join(_roots(both, "node", "next"), "node").where("next > node and next <> root")
        large = stored(large.select(F.col("next").alias("high"), F.col("root").alias("low")).distinct())
        small = large.join(_roots(large, "high", "low"), "high")
        small = small.select(F.inline(F.array(F.struct(F.col("high"), F.col("root").alias("low")), F.struct(F.col("low").alias("high"), F.col("root").alias("low")))))
        pairs = stored(small.where("high <> low").distinct())
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == before:
            break
        before = now
    stars = pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = pairs.select(F.col("low").alias("node")).union(given.where("high = low").select("low")).distinct().join(stars.select("node"), "node", "left_anti")
    return stars.union(roots.select("node", F.col("node").alias("component")))
