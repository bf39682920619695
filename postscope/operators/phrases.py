"""Fixed phrases: neighbouring words that stand together far more often than chance would put them.

Rounds join pairs of neighbours into one token, so longer phrases grow from shorter ones. Pairs are
counted with map-side sums. The places to join are found by a join with the qualifying pairs, which
Spark broadcasts when they are few, so no task needs to hold the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postscope.workspace import fresh_dir

LEAST_PLACES = 10
LEAST_LIFT = 10


def _neighbours(tokens: Column) -> Column:
    """Each token with the next one: an array of (x, y)."""
    return F.transform(F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0))), lambda t, i: F.struct(t.alias("x"), F.get(tokens, i + 1).alias("y")))


def _join_at(tokens: Column, places: Column) -> Column:
    """tokens, each of those at places (sorted, from 0) joined to the next unless the one before took it."""
    last = lambda taken: F.get(taken, F.size(taken) - 1)
    taken = F.aggregate(places, F.array().cast("array<int>"), lambda taken, p: F.when(last(taken) == p - 1, taken).otherwise(F.array_append(taken, p)))
    joined = lambda t, i: F.when(F.array_contains(taken, i), F.concat_ws(" ", t, F.get(tokens, i + 1))).when(~F.array_contains(taken, i - 1), t)
    return F.filter(F.transform(tokens, joined), lambda t: t.isNotNull())


def join_phrases(corpus: DataFrame, least: int = LEAST_PLACES, lift: float = LEAST_LIFT) -> DataFrame:
    """corpus with phrases as single tokens, their words divided by spaces, in filtered_tokens.

    Two neighbours are joined where they stand together at least `least` times, and `lift` times more
    often than by chance. A joined token counts as often as it stands after the round that first made
    it. Within a round tokens are joined from left to right. Rows without tokens stay as they are.
    """
    spark, folder = corpus.sparkSession, fresh_dir(corpus.sparkSession, "phrases")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    # Written first, as row numbers must not change when a task runs again.
    numbered = stored(corpus.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    rows = numbered.select("_row", F.col("filtered_tokens").alias("tokens"))
    counted = lambda rows: rows.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").cast("double").alias("n"))
    counts, done = stored(counted(rows), "counts-0"), 0
    total = counts.agg(F.sum("n")).first()[0] or 0.0
    while True:
        done += 1
        places = rows.select("_row", F.posexplode(_neighbours(F.col("tokens"))).alias("at", "pair")).select("_row", "at", "pair.*")
        pairs = places.groupBy("x", "y").agg(F.count("*").alias("together")).where(F.col("together") >= least)
        sized = pairs.join(counts.toDF("x", "n_x"), "x").join(counts.toDF("y", "n_y"), "y")
        good = stored(sized.where(F.col("together") * F.lit(total) >= lift * F.col("n_x") * F.col("n_y")).select("x", "y"), f"pairs-{done}")
        if good.isEmpty():
            break
        found = places.join(good, ["x", "y"]).groupBy("_row").agg(F.sort_array(F.collect_list("at")).alias("places"))
        joined = F.when(F.col("places").isNull(), F.col("tokens")).otherwise(_join_at(F.col("tokens"), F.col("places")))
        rows = stored(rows.join(found, "_row", "left").select("_row", joined.alias("tokens")), f"rows-{done}")
        made = counted(rows).where(F.contains("token", F.lit(" "))).join(counts, "token", "left_anti")
        counts = counts.union(stored(made, f"counts-{done}"))
    return numbered.drop("filtered_tokens").join(rows.withColumnRenamed("tokens", "filtered_tokens"), "_row").select(*corpus.columns)


def phrase_counts(joined: DataFrame) -> DataFrame:
    """(phrase, words, occurrences, posts) for every token of two or more words."""
    tokens = F.col("filtered_tokens")
    each = joined.select(F.inline(F.transform(tokens, lambda t, i: F.struct(t.alias("phrase"), (F.array_position(tokens, t) == i + 1).alias("first")))))
    counts = each.where(F.contains("phrase", F.lit(" "))).groupBy("phrase").agg(F.count("*").alias("occurrences"), F.count_if("first").alias("posts"))
    return counts.select("phrase", F.size(F.split("phrase", " ")).alias("words"), "occurrences", "posts")
