"""Packing documents into as few training sequences as possible.

Documents become pieces of token ids no longer than a sequence. Best fit then puts each piece, the
longest first, into the smallest gap that holds it. Pieces of equal length and sequences with equal
gaps are interchangeable, so a sweep matches whole classes: the documents of one length, in order
of rank, take the sequences of the next larger gap, in order of rank; what is left goes on to the
following gap, and gaps are updated before the next length. There are never more classes than a
sequence has places, whatever the number of documents; ranks and places are worked out in parallel.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postscope.llm.chunks import byte_pair_ids
from postscope.workspace import fresh_dir

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
TEXTS_AT_ONCE = 500
#: Ranks are counted apart in groups of each length, so that no task ranks all of one length. There are
#: this many at least, and more where a group of the commonest length would pass RANKED_AT_ONCE pieces.
RANK_GROUPS = 64
RANKED_AT_ONCE = 100_000
#: Ids wait for their places compressed, as they take more room than the texts they stand for.
IDS_CODEC = "zstd"


def cut_into_pieces(docs: DataFrame, ranks_path: str, capacity: int, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Pieces of the documents' token ids, each document closed by end_id; null texts count as empty.

    Only a document longer than capacity is cut, and only its first piece is shorter. ids_crc32 is
    taken over the ids as little-endian unsigned 32-bit numbers; with_ids adds these as compressed
    binary, which whole_ids restores.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, end, codec = byte_pair_ids(ranks_path), end_id.to_bytes(4, "little"), pa.Codec(IDS_CODEC)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                out: list[tuple] = []
                for doc_id, chunks in zip(part["doc_id"].to_pylist(), table([t or "" for t in part["text"].to_pylist()]), strict=True):
                    ids = b"".join(chunks) + end
                    total = len(ids) // 4
                    first = (total - 1) % capacity + 1
                    for piece, stop in enumerate(range(first, total + 1, capacity)):
                        start = max(0, stop - capacity)
                        own = ids[4 * start : 4 * stop]
                        out.append((doc_id, piece, start, stop - start, zlib.crc32(own), codec.compress(own, asbytes=True) if with_ids else None))
                columns = list(zip(*out, strict=True))[: 6 if with_ids else 5]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=False)], names[: len(columns)])
        table.table.clear()  # workers live on, and the next stages need the memory
        pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE + ", ids binary" * with_ids)


def whole_ids(pieces: DataFrame) -> DataFrame:
    """pieces with the ids that cut_into_pieces compressed as little-endian unsigned 32-bit numbers."""

    def restore(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec(IDS_CODEC)
        for batch in batches:
            sizes = (4 * n for n in batch["length"].to_pylist())
            ids = pa.array([codec.decompress(own.as_buffer(), size, asbytes=True) for own, size in zip(batch["ids"], sizes, strict=True)], pa.binary())
            yield batch.set_column(batch.schema.get_field_index("ids"), "ids", ids)

    return pieces.mapInArrow(restore, pieces.schema)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where pieces of each length go: (length, first rank, number, first sequence, offset).

    counts has the number of pieces by length. The number of results depends on the lengths, not on
    how many pieces there are.
    """
    gaps: dict[int, deque[tuple[int, int]]] = {}
    sizes: list[int] = []
    placed, sequences = [], 0

    def leave(size: int, first: int, n: int) -> None:
        if size and n:
            if size not in gaps:
                insort(sizes, size)
            gaps.setdefault(size, deque()).append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            i = bisect_left(sizes, length)
            if i == len(sizes):  # no gap holds it: new sequences, each filled with as many as fit
                per = capacity // length
                full, rest = divmod(left, per)
                placed += [(length, rank + k * full, full, sequences, k * length) for k in range(per) if full]
                placed += [(length, rank + per * full + k, 1, sequences + full, k * length) for k in range(rest)]
                leave(capacity - per * length, sequences, full)
                leave(capacity - rest * length, sequences + full, int(rest > 0))
                sequences += full + (rest > 0)
                break
            size = sizes[i]
            first, n = gaps[size].popleft()
            took = min(n, left)
            if took < n:
                gaps[size].appendleft((first + took, n - took))
            elif not gaps[size]:
                del gaps[size], sizes[i]
            placed.append((length, rank, took, first, capacity - size))
            rank, left = rank + took, left - took
            leave(size - length, first, took)
    return placed


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """pieces (columns doc_id, piece, length and any others) with sequence_id and offset.

    Every piece gets a place, sequences are filled without holes from offset 0, and none exceeds
    capacity. Pieces must be no longer than that. An empty table stays empty.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    if max(counts, default=0) > capacity or min(counts, default=1) < 1:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    plan = spark.createDataFrame(best_fit(counts, capacity), "length long, first_rank long, n long, first_sequence long, offset long")
    groups = max(RANK_GROUPS, max(counts.values(), default=0) // RANKED_AT_ONCE)
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = grouped.groupBy("length", "_group").count().select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece")) - 1
    ranked = grouped.withColumn("_rank", within).join(offsets, ["length", "_group"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    inside = (F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("first_rank") + F.col("n"))
    runs = F.broadcast(plan.withColumnRenamed("length", "_length"))  # bounded by the lengths there are
    placed = ranked.join(runs, (F.col("length") == F.col("_length")) & inside)
    return placed.select(*pieces.columns, (F.col("first_sequence") + F.col("_rank") - F.col("first_rank")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """The documents' pieces with their places in sequences; pieces are written once to the shared folder."""
    path = fresh_dir(docs.sparkSession, "pieces")
    cut_into_pieces(docs, ranks_path, capacity, with_ids=with_ids).write.parquet(path)
    packed = pack(docs.sparkSession.read.parquet(path), capacity)
    return whole_ids(packed) if with_ids else packed
