"""Shuffling documents into shards of equal row counts.

A two-pass external shuffle: a seeded hash scatters rows evenly into buckets small enough for
memory, and each bucket is then put into a random order. The buckets, one after the other, are a
uniform random order of all rows, which is cut into shards whose sizes differ by one row at most.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postscope.workspace import fresh_dir

ROW_BYTES = 8  # what a row counts besides its text
BUCKET_BYTES = 32 << 20


def row_size() -> Column:
    """UTF-8 bytes of the text (null: none) plus 8."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES


def shuffle_rows(docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """docs with shard and slot, in shuffled order; columns of these names are replaced.

    Slots count each shard's rows from 0. Equal rows, seed and bucket size give the same order
    however the rows are stored. Rows are scattered by doc_id and text, so copies of a text spread.
    """
    rows = docs.drop("shard", "slot")
    key = F.xxhash64(F.lit(seed), "doc_id", F.coalesce(F.crc32("text"), F.lit(-1)))
    total = docs.agg(F.coalesce(F.sum(row_size()), F.lit(0))).first()[0]
    buckets = max(1, -(-total // bucket_bytes))
    bucket = F.pmod(key, F.lit(buckets)).cast("int")
    counts = np.zeros(buckets + 1, np.int64)
    for r in docs.groupBy(bucket.alias("bucket")).count().collect():  # one row for each bucket
        counts[r["bucket"] + 1] = r["count"]
    first = np.cumsum(counts)
    each, longer = divmod(int(first[-1]), shards)
    ends = np.cumsum([each + (i < longer) for i in range(shards)])

    def shuffle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        number = table["_bucket"][0].as_py()
        table = table.take(pa.compute.sort_indices(table, [("_key", "ascending"), ("doc_id", "ascending")]))
        table = table.take(np.random.default_rng([seed, number]).permutation(len(table)))  # a Fisher-Yates shuffle
        place = first[number] + np.arange(len(table))
        shard = np.searchsorted(ends, place, "right")
        slot = place - np.concatenate([[0], ends])[shard]
        table = table.drop_columns(["_bucket", "_key"]).append_column("shard", pa.array(shard, pa.int32())).append_column("slot", pa.array(slot, pa.int64()))
        yield from table.to_batches(max_chunksize=1000)

    dealt = rows.select("*", key.alias("_key"), bucket.alias("_bucket")).repartitionById(int(buckets), F.col("_bucket"))
    return dealt.mapInArrow(shuffle, rows.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")}).schema)


def write_shards(docs: DataFrame, shards: int, seed: int = 0, path: str | None = None) -> str:
    """Writes the shuffled rows as Parquet, a folder for each shard in order of slot; returns the path."""
    path = path or fresh_dir(docs.sparkSession, "shards")
    shuffle_rows(docs, shards, seed).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return path
