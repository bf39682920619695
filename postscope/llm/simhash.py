"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

Equal fingerprints are gathered first. Each distinct one gets a row of a pivot table: its Hamming
distances to reference fingerprints. By the triangle inequality, two fingerprints that differ in k
bits have distances to any reference that differ by k at most, so a pair with a larger difference
at any reference is discarded; what survives is verified bit by bit.

Pairs meet in buckets. A fingerprint has eight parts of eight bits, and one that differs from
another in k bits equals it outside some k parts, so every choice of k parts left out gives a key. A
bucket has at most 256**k distinct fingerprints, however many documents there are: for the default
of two bits, 65,536. Sorted by the distance to the first reference, each is compared only with
those that follow within k.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscope.operators.components import connected_components
from postscope.workspace import fresh_dir

SHINGLE_WORDS = 3
MOST_BITS = 2
PARTS, PART_BITS = 8, 8
HASH_SEED = 42
#: The reference fingerprints that distances are stored for.
PIVOTS = [int(p) for p in np.random.default_rng(17).integers(-(1 << 63), (1 << 63) - 1, 16)]
SHINGLES_AT_ONCE = 1 << 16


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text, a signed 64-bit number.

    A-Z are lower-cased, and words are runs without ASCII white space. Each run of words, joined by
    spaces, is hashed as often as it occurs; a shorter text is one run. A bit is set if it is in
    over half of the hashes. A text without words, or a null one, has the fingerprint 0.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(sizes + 1) - 1
    starts, ends = (ends - sizes).tolist(), ends[min(words, len(found)) - 1 :].tolist()
    digest, n = xxhash.xxh64_intdigest, len(ends)
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends, strict=False)), "<u8", n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        some = hashes[at : at + SHINGLES_AT_ONCE]
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint_texts(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint of each whole text."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(text.as_py(), words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, fingerprint long")


def close_pairs(bucket: np.ndarray, prints: np.ndarray, distances: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs in one bucket that differ in most_bits at most.

    Rows are sorted by bucket and then by distances[:, 0]. distances has a column for each pivot.
    """
    one, other = [], []
    first, step = np.arange(len(prints)), 0
    while len(first):
        step += 1
        first = first[first + step < len(prints)]
        second = first + step
        within = (bucket[first] == bucket[second]) & (distances[second, 0] - distances[first, 0] <= most_bits)
        first = first[within]  # later rows are farther still
        second = first + step
        near = (np.abs(distances[first] - distances[second]) <= most_bits).all(1)
        a, b = first[near], second[near]
        same = np.bitwise_count((prints[a] ^ prints[b]).view(np.uint64)) <= most_bits  # of signed numbers it would count the magnitude's
        one.append(a[same])
        other.append(b[same])
    return np.concatenate([*one, np.zeros(0, int)]), np.concatenate([*other, np.zeros(0, int)])


def link_fingerprints(table: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links a and b between the fingerprints of a pivot table that differ in 1 to most_bits bits.

    table has distinct fingerprints with their distances. A link may come several times.
    """
    part = (1 << PART_BITS) - 1
    masks = [~sum(part << (PART_BITS * i) for i in left_out) for left_out in combinations(range(PARTS), most_bits)]
    signed = [int(np.uint64(m & (1 << 64) - 1).astype(np.int64)) for m in masks]
    keys = F.array(*[F.struct(F.lit(i).cast("smallint").alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("rest")) for i, m in enumerate(signed)])
    dealt = table.select("fingerprint", "distances", F.inline(keys)).repartition("choice", "rest")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None  # the last bucket so far, which may go on in the next batch

        def links(rows: pa.Table) -> pa.RecordBatch:
            choice, rest = rows["choice"].to_numpy(), rows["rest"].to_numpy()
            bucket = np.cumsum(np.r_[False, (choice[1:] != choice[:-1]) | (rest[1:] != rest[:-1])])
            prints = rows["fingerprint"].to_numpy()
            distances = rows["distances"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
            a, b = close_pairs(bucket, prints, distances, most_bits)
            return pa.RecordBatch.from_arrays([pa.array(prints[a]), pa.array(prints[b])], ["a", "b"])

        for batch in batches:
            rows = pa.concat_tables([*([held] if held else []), pa.Table.from_batches([batch])])
            if not len(rows):
                continue
            choice, rest = rows["choice"].to_numpy(), rows["rest"].to_numpy()
            changes = np.flatnonzero((choice != choice[-1]) | (rest != rest[-1]))
            cut = int(changes[-1]) + 1 if len(changes) else 0
            if cut:
                yield links(rows.slice(0, cut))
            held = rows.slice(cut)
        if held:
            yield links(held)

    ordered = dealt.sortWithinPartitions("choice", "rest", F.col("distances")[0])
    return ordered.mapInArrow(compare, "a long, b long")


def find_components(docs: DataFrame, most_bits: int = MOST_BITS, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id, one row per document.

    Documents are linked if their fingerprints differ in most_bits bits at most. component_id is the
    smallest doc_id that links lead to, null only if none of them has an id. Null and empty texts
    have the fingerprint 0 and are linked like all others. Repeated rows each come back.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "simhash")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = stored(fingerprint_texts(docs, words), "fingerprints")
    to_pivot = [F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(p))).cast("tinyint") for p in PIVOTS]
    table = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).withColumn("distances", F.array(*to_pivot)), "pivot-table")
    links = stored(link_fingerprints(table, most_bits), "links")
    components = connected_components(links).select(F.col("node").alias("fingerprint"), F.col("component").alias("root"))
    rooted = table.select("fingerprint", "first_id").join(components, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    rooted = stored(rooted, "components")
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id")).hint("rebalance")
    known = rooted.select("fingerprint", "root").join(smallest, "root").select("fingerprint", "component_id").hint("rebalance")
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return signed.join(known, "fingerprint").select("doc_id", digits, "component_id")
