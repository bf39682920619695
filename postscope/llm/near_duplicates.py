"""Joining documents whose sets of word n-grams are alike.

Equal texts are gathered first and stand for one. MinHash signatures are cut into bands, so many
and so long that pairs at the threshold meet in at least one band with the wanted recall. Texts that
share a band are compared on their full sets of n-grams. A large bucket is split into blocks, and
each pair of blocks is compared by one task; a pair that meets in several bands is compared only in
the first. Pairs never become rows: each comparison adds up links by text and keeps a few links that
connect the same texts, from which the classes follow.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscope.operators.components import connected_components
from postscope.workspace import fresh_dir

WORDS = 5
BLOCK = 256  # texts; two blocks are compared at once
GRAMS_AT_ONCE = 1 << 14


def choose_bands(threshold: float, recall: float, most_hashes: int = 144) -> tuple[int, int]:
    """Bands and rows: the longest bands within most_hashes that reach the recall at the threshold."""
    for rows in range(16, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if bands * rows <= most_hashes or rows == 1:
            return bands, rows
    raise AssertionError


def word_grams(text: str | None, words: int = WORDS) -> np.ndarray:
    """Hashes of the text's distinct runs of words, sorted; a shorter text is one run, an empty one none."""
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in (text or "").encode("utf-8", "surrogatepass").split()), np.uint64)
    n = max(1, len(hashes) - words + 1)
    if not len(hashes):
        return hashes
    mixed = np.zeros(n, np.uint64)
    for i in range(min(words, len(hashes))):
        mixed = (mixed ^ hashes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band of the set's MinHash signature."""
    odd = np.random.default_rng(11).integers(1, 1 << 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(len(odd), ~np.uint64(0))
    for at in range(0, len(grams), GRAMS_AT_ONCE):
        np.minimum(least, (grams[at : at + GRAMS_AT_ONCE, None] * odd).min(0), out=least)
    return np.array([xxhash.xxh3_64_intdigest(row.tobytes()) for row in least.reshape(bands, rows)], np.uint64).view(np.int64)


def _groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """Runs of rows with equal keys in sorted batches."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not len(table):
            continue
        columns = np.stack([table[k].to_numpy() for k in keys])
        starts = [0, *(np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(0)) + 1).tolist(), len(table)]
        for a, b in zip(starts, starts[1:], strict=False):
            part = table.slice(a, b - a)
            key = tuple(columns[:, a].tolist())
            if held and held[0][0] != key:
                yield held[0][0], pa.concat_tables([t for _, t in held])
                held = []
            held.append((key, part))
    if held:
        yield held[0][0], pa.concat_tables([t for _, t in held])


KEYS = ["band", "bucket", "low", "high"]


def _new_pairs(key: tuple, table: pa.Table) -> np.ndarray:
    """Which pairs of a group's texts (upper half) this group has to compare.

    They lie in the group's two blocks, one in each, and have met in no earlier band.
    """
    band, _, low, high = key
    hashes = np.array(table["bands"].to_pylist(), np.int64)
    block = table["block"].to_numpy()
    new = np.triu(np.ones((len(table), len(table)), bool), 1)
    if low != high:
        new &= block[:, None] != block
    for earlier in range(band):
        new &= hashes[:, None, earlier] != hashes[:, earlier]
    return new


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common items for each pair of sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate(sets)
    order = np.argsort(items, kind="stable")
    owner, place = owner[order], np.cumsum(np.diff(items[order], prepend=items[order[:1]]) != 0)
    total = np.zeros((len(sets), len(sets)), np.float64)
    edges = np.searchsorted(place, np.arange(0, place[-1] + 1, GRAMS_AT_ONCE)).tolist() + [len(place)]
    for a, b in zip(edges, edges[1:], strict=False):
        there = np.zeros((len(sets), min(GRAMS_AT_ONCE, int(place[b - 1] - place[a]) + 1)), np.float32)
        there[owner[a:b], place[a:b] - place[a]] = 1
        total += there @ there.T
    return total


def _with_partner(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of texts that a group has to compare with another."""
    for key, table in _groups(batches, KEYS):
        new = _new_pairs(key, table)
        yield from table.filter(pa.array(new.any(0) | new.any(1))).to_batches()


def _tree(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what linked (upper half) connects: one less than texts at most."""
    label, kept = list(range(len(linked))), []

    def root(x: int) -> int:
        while label[x] != x:
            label[x] = x = label[label[x]]
        return x

    for i, j in zip(*np.nonzero(linked), strict=True):
        a, b = root(int(i)), root(int(j))
        if a != b:
            label[b] = a
            kept.append((int(i), int(j)))
    return kept


def find_classes(docs: DataFrame, threshold: float = 0.8, words: int = WORDS, recall: float = 0.999) -> DataFrame:
    """doc_id, text_id, class_id and n_links, one row per document.

    text_id is the smallest doc_id with an equal text. n_links counts the other documents whose
    sets of n-grams have a Jaccard similarity of threshold or more, equal texts included. class_id is
    the smallest doc_id that links lead to. Documents without words have no links; null texts are
    among them. Rows that share a doc_id share a class.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "near-duplicates")
    bands, rows = choose_bands(threshold, recall)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, signs = [], [], []
            for text in batch["text"]:
                text = text.as_py()
                grams = word_grams(text, words)
                keys.append(hashlib.md5((text or "").encode("utf-8", "surrogatepass")).digest())
                sizes.append(len(grams))
                signs.append(band_hashes(grams, bands, rows) if len(grams) else None)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()), pa.array(signs, pa.list_(pa.int64()))], ["doc_id", "text_key", "n_grams", "bands"])
        pa.default_memory_pool().release_unused()  # workers live on, and the next stages need the memory

    plain = docs.select(F.col("doc_id").cast("long"), "text")
    signed = stored(plain.mapInArrow(sign, "doc_id long, text_key binary, n_grams long, bands array<long>"), "signatures")
    by_text = signed.where("n_grams > 0").groupBy("text_key").agg(F.min("doc_id").alias("text_id"), F.count("*").alias("copies"), F.first("n_grams").alias("n_grams"), F.first("bands").alias("bands"))
    texts = stored(by_text, "texts")

    met = texts.select("text_id", F.posexplode("bands").alias("band", "bucket"))
    full = met.groupBy("band", "bucket").count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int"))
    block = F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int")
    dealt = met.join(full.hint("rebalance"), ["band", "bucket"]).select("text_id", "band", "bucket", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
    dealt = dealt.select("text_id", "band", "bucket", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block")
    facts = texts.select("text_id", "copies", "n_grams", "bands")
    group = [F.col(k) for k in KEYS]
    sorted_groups = dealt.join(facts, "text_id").repartition(*group).sortWithinPartitions(*KEYS, "text_id")
    pending = stored(sorted_groups.mapInArrow(_with_partner, sorted_groups.schema), "pending")

    def to_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array([word_grams(t.as_py(), words).tobytes() for t in part["text"]], pa.binary())], ["text_id", "grams"])

    wanted = stored(pending.select(F.col("text_id").alias("doc_id")).distinct(), "wanted")
    sets = plain.join(wanted, "doc_id", "left_semi").mapInArrow(to_sets, "text_id long, grams binary")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, table in _groups(batches, KEYS):
            new, ids, copies = _new_pairs(key, table), table["text_id"].to_numpy(), table["copies"].to_numpy()
            shared = _shared([np.frombuffer(g, np.uint64) for g in table["grams"].to_pylist()])
            sizes = np.diag(shared)
            linked = new & (shared >= threshold * (sizes[:, None] + sizes - shared) - 1e-9)
            if linked.any():
                either = linked | linked.T
                some = np.flatnonzero(either.any(0))
                tree = _tree(linked)
                one = np.concatenate([ids[some], ids[[i for i, _ in tree]]])
                other = np.concatenate([ids[some], ids[[j for _, j in tree]]])
                links = np.concatenate([(either @ copies)[some], np.zeros(len(tree), np.int64)])
                yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(other), pa.array(links)], ["a", "b", "links"])
        pa.default_memory_pool().release_unused()  # workers live on, and the next stages need the memory

    ready = pending.join(sets, "text_id").repartition(*group).sortWithinPartitions(*KEYS, "text_id")
    found = stored(ready.mapInArrow(compare, "a long, b long, links long"), "links")
    links = found.groupBy(F.col("a").alias("text_id")).agg(F.sum("links").alias("links"))
    classes = connected_components(found.where("a <> b")).select(F.col("node").alias("text_id"), F.col("component").alias("class_id"))
    known = texts.select("text_key", "text_id", "copies").join(links, "text_id", "left").join(classes, "text_id", "left").hint("rebalance")
    return signed.select("doc_id", "text_key", "n_grams").join(known, "text_key", "left").select(
        "doc_id",
        F.coalesce("text_id", "doc_id").alias("text_id"),
        F.coalesce("class_id", "text_id", "doc_id").alias("class_id"),
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
    )
