"""Fingerprints of documents by content-defined chunks.

A rolling gear hash over the text's UTF-8 bytes sets chunk boundaries, so an insertion moves only
the boundaries around it. Boundaries are harder to hit before the normal chunk size and easier
after it, which keeps sizes close to it. The fingerprint is the set of chunk digests with their
lengths; shared length measures how much of one text is contained in another.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscope.llm.ranges import default_ranges, range_cuts, with_range

LEAST, NORMAL, MOST = 16, 64, 255
GEAR = np.frombuffer(b"".join(hashlib.sha256(bytes([b])).digest()[:4] for b in range(256)), np.uint32)
#: A boundary needs so many leading zero bits: before the normal size, and after it.
STRICT_BITS, LOOSE_BITS = 8, 4
ITEM = 10  # characters of a chunk in a fingerprint: 8 of its digest, 2 of its length


def chunk_ends(data: bytes) -> list[int]:
    """Ends of the chunks of data."""
    rolled = GEAR[np.frombuffer(data, np.uint8)]
    for step in (1, 2, 4, 8):  # doubles the bytes that each hash covers, up to 16
        rolled[step:] += rolled[:-step].copy() << np.uint32(step)
    loose = np.flatnonzero(rolled < np.uint32(1 << (32 - LOOSE_BITS))) + 1
    strict = loose[rolled[loose - 1] < np.uint32(1 << (32 - STRICT_BITS))].tolist()
    loose = loose.tolist()
    ends, start, n = [], 0, len(data)
    while n - start > LEAST:
        i = bisect_left(strict, start + LEAST)
        if i < len(strict) and strict[i] < start + NORMAL:
            start = strict[i]
        else:
            i = bisect_left(loose, start + NORMAL)
            start = min(loose[i] if i < len(loose) else n, start + MOST, n)
        ends.append(start)
    if start < n:
        ends.append(n)
    return ends


def fingerprint(text: str) -> str:
    """The text's distinct chunks in order of digest, each as 8 digits of digest and 2 of length."""
    data = text.encode("utf-8", "surrogatepass")
    start, items = 0, set()
    for end in chunk_ends(data):
        items.add(f"{xxhash.xxh32_intdigest(data[start:end]):08x}{end - start:02x}")
        start = end
    return "".join(sorted(items))


def likeness(one: str, other: str) -> float:
    """The share of one's length in chunks that other has too; 1 for two empty fingerprints."""
    items = [one[i : i + ITEM] for i in range(0, len(one), ITEM)]
    there = {other[i : i + ITEM] for i in range(0, len(other), ITEM)}
    total = sum(int(x[8:], 16) for x in items)
    return sum(int(x[8:], 16) for x in items if x in there) / total if total else float(one == other)


def with_next(docs: DataFrame) -> DataFrame:
    """doc_id, text and guest, dealt out so that each partition holds a range of ids in descending order.

    After its own rows, each partition holds one more as a guest: the first of the next range, or
    of all after the last. So every row is followed by its successor without a second shuffle.
    Null ids come last; repeated ids follow each other by text.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(-F.col("doc_id"), F.lit((1 << 63) - 1)).alias("place"))
    cuts = range_cuts(rows, "place", default_ranges(rows))
    firsts = with_range(rows.select("place"), "place", cuts, "part").groupBy("part").agg(F.min("place").alias("place")).collect()  # one row for each range
    order = sorted((r["part"], r["place"]) for r in firsts)
    guests = [(place, order[i - 1][0]) for i, (_, place) in enumerate(order)]
    ranged = with_range(rows, "place", cuts, "part")
    hosts = docs.sparkSession.createDataFrame(guests, "place long, host int")
    homes = F.when(F.col("host").isNull(), F.array(F.struct("part", F.lit(False).alias("guest")))).otherwise(
        F.array(F.struct("part", F.lit(False).alias("guest")), F.struct(F.col("host").alias("part"), F.lit(True).alias("guest")))
    )
    dealt = ranged.join(F.broadcast(hosts), "place", "left").select("doc_id", "text", "place", F.inline(homes))
    return dealt.repartitionById(len(cuts) + 1, F.col("part")).sortWithinPartitions("guest", "place", "text").select("doc_id", "text", "guest")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint, that of an edited text, and how like it is to it and to the next document.

    The edited text has its last half replaced by the beginning of the next document in descending
    order of doc_id. Null texts count as empty.
    """
    columns = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    names = [c.split()[0] for c in columns.split(", ")]

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for doc_id, text, guest in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["guest"].to_pylist(), strict=True):
                own = fingerprint(text)
                if last:
                    old_id, old_text, old = last
                    half = len(old_text) // 2
                    edited = old_text[: len(old_text) - half] + text[:half]
                    new = fingerprint(edited)
                    out.append((old_id, len(old_text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), old, new, likeness(old, new), likeness(old, own)))
                last = None if guest else (doc_id, text, own)
            if out:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in out], pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), *[(n, pa.string()) for n in names[2:5]], *[(n, pa.float64()) for n in names[5:]]]))

    return with_next(docs).mapInArrow(compare, columns)
