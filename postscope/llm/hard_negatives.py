"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Scores are inner products of whole numbers. Each row keeps its angles to a few reference directions.
The angle between two rows lies between the difference and the sum of their angles to any reference,
which bounds its cosine; times both norms, widened for rounding, that bounds the score. Only rows
whose bounds reach into a wanted window of scores are scored.

Rows are sorted by label and nearest reference and cut into even slices, anchors into packs. Bounds
of whole slices and packs decide which of them meet; each meeting is one small task. So no
task and no machine ever holds all rows or all anchors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postscope.workspace import fresh_dir

SCALE = 256
REFERENCES = 16
SAMPLE_ROWS = 2048  # the references are rows of this sample
SLICE_ROWS = 8192
PACK_ANCHORS = 1024
ANCHORS_AT_ONCE = 64
ANGLE_ERROR = 1e-5  # of stored single-precision angles
#: Squared norms stay below this, so that scores fit into a long.
MOST_SQUARED = 2.0**62


def whole_vectors(rows: DataFrame) -> DataFrame:
    """vec_id, label and vector, the components floor(256 * x), padded with zeros to the longest.

    Rows without an id, label or vector, or with a null or non-finite component, are left out, and so
    are vectors so long that scores would exceed a long (2**62 squared). Of rows that share a vec_id,
    the one with the smallest label, then vector, counts.
    """
    x = F.col("embedding")
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull()
    sound = rows.where(known & ~F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))))
    scaled = F.transform(x, lambda c: F.floor(F.lit(SCALE) * c.cast("double")))
    fits = F.aggregate(x, F.lit(0.0), lambda s, c: s + F.pow(SCALE * F.abs(c.cast("double")) + 1, F.lit(2.0))) < MOST_SQUARED
    fitting = sound.where(fits)
    longest = fitting.agg(F.max(F.size(x))).first()[0] or 1
    padding = F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size(x))
    one = F.struct(F.col("label").cast("long").alias("label"), F.concat(scaled, padding).alias("vector"))
    return fitting.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(one).alias("one")).select("vec_id", "one.*")


def choose_references(vectors: np.ndarray, n: int = REFERENCES) -> np.ndarray:
    """Unit directions of n vectors far from each other: each next one is the farthest from those before."""
    norms = np.linalg.norm(vectors, axis=1)
    units = vectors[norms > 0] / norms[norms > 0, None]
    if not len(units):
        return np.eye(1, vectors.shape[1] if vectors.size else 1)
    chosen, nearest = [0], units @ units[0]
    while len(chosen) < min(n, len(units)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _with_angles(rows: DataFrame, references: np.ndarray) -> DataFrame:
    """rows with their norm, angles to the references, and the nearest one's number and angle."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch["vector"], batch.num_rows).astype(np.float64)
            norms = np.linalg.norm(vectors, axis=1)
            angles = np.arccos(np.clip(vectors @ references.T / np.maximum(norms, 1e-9)[:, None], -1, 1)).astype(np.float32)
            flat = pa.ListArray.from_arrays(np.arange(0, angles.size + 1, angles.shape[1], np.int32), angles.ravel())
            columns = [*(batch[c] for c in ("vec_id", "label", "vector")), pa.array(norms), flat, pa.array(angles.argmin(1), pa.int32()), pa.array(angles.min(1))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "vector", "norm", "angles", "nearest", "nearest_angle"])

    return rows.mapInArrow(measure, "vec_id long, label long, vector array<long>, norm double, angles array<float>, nearest int, nearest_angle float")


def score_bounds(angles: np.ndarray, norms: np.ndarray, other_angles: np.ndarray, other_norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score that each pair can have, by the angles to each reference."""
    least = np.zeros((len(angles), len(other_angles)), np.float32)
    most = np.full_like(least, math.pi)
    for a, b in zip(angles.T[:, :, None], other_angles.T, strict=True):
        both = a + b
        np.maximum(least, np.abs(a - b), out=least)
        np.minimum(most, np.minimum(both, 2 * math.pi - both), out=most)
    size = norms[:, None] * other_norms
    slack = 1 + 1e-6 * size
    return np.cos(np.minimum(most + 2 * ANGLE_ERROR, math.pi)) * size - slack, np.cos(np.maximum(least - 2 * ANGLE_ERROR, 0)) * size + slack


def exact_scores(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers; doubles hold them exactly unless they are huge."""
    largest = np.linalg.norm(one.astype(np.float64), axis=1).max(initial=0) * np.linalg.norm(other.astype(np.float64), axis=1).max(initial=0)
    if largest < 2.0**52:
        return (one.astype(np.float64) @ other.T.astype(np.float64)).astype(np.int64)
    return (one.astype(object) @ other.T.astype(object)).astype(np.int64)


def _first(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the n highest scores, the smaller id first among equals."""
    if len(scores) > n:
        places = np.flatnonzero(scores >= np.partition(scores, -n)[-n])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:n]


Found = list[tuple[int, int, int, int, int]]


def _positives_of(anchors: dict, rows: dict, n: int) -> Found:
    """(anchor, other, score, 0, 0) for the n best rows of each anchor's label."""
    same = (anchors["label"][:, None] == rows["label"]) & (anchors["vec_id"][:, None] != rows["vec_id"])
    if not same.any():
        return []
    low, high = score_bounds(anchors["angles"], anchors["norm"], rows["angles"], rows["norm"])
    if same.shape[1] > n:  # n rows score as much as this at least
        sure = np.partition(np.where(same, low, -np.inf), -n, axis=1)[:, -n]
        same &= high >= sure[:, None]
    used = np.flatnonzero(same.any(0))
    scores, ids, out = exact_scores(anchors["vector"], rows["vector"][used]), rows["vec_id"][used], []
    for i, anchor in enumerate(anchors["vec_id"].tolist()):
        own = np.flatnonzero(same[i, used])
        own = own[_first(scores[i, own], ids[own], n)]
        out += [(anchor, other, score, 0, 0) for other, score in zip(ids[own].tolist(), scores[i, own].tolist(), strict=True)]
    return out


def _negatives_of(anchors: dict, rows: dict, n: int, least_percent: int) -> Found:
    """(anchor, positive, its score, negative, its score) for the n best rows in each positive's window."""
    other = anchors["label"][:, None] != rows["label"]
    low, high = score_bounds(anchors["angles"], anchors["norm"], rows["angles"], rows["norm"])
    reached = np.zeros_like(other)
    for i, positives in enumerate(anchors["positives"]):
        for p in positives:
            if p["score"] >= 0:
                reached[i] |= (100 * high[i] >= least_percent * p["score"]) & (low[i] <= p["score"])
    reached &= other
    used, out = np.flatnonzero(reached.any(0)), []
    if not len(used):
        return out
    scores, ids = exact_scores(anchors["vector"], rows["vector"][used]), rows["vec_id"][used]
    for i, (anchor, positives) in enumerate(zip(anchors["vec_id"].tolist(), anchors["positives"], strict=True)):
        own = np.flatnonzero(reached[i, used])
        for p in positives:
            share = scores[i, own]
            # the least score whose hundredfold reaches least_percent times the positive's
            inside = own[(share >= -(-least_percent * p["score"] // 100)) & (share <= p["score"])]
            inside = inside[_first(scores[i, inside], ids[inside], n)]
            out += [(anchor, p["id"], p["score"], x, s) for x, s in zip(ids[inside].tolist(), scores[i, inside].tolist(), strict=True)]
    return out


def _meet(pairs: DataFrame, anchors: DataFrame, rows: DataFrame, search: Callable[[dict, dict], Found]) -> DataFrame:
    """What search finds for the anchors of each pack among the rows of each slice paired with it."""

    def arrays(table: pa.Table) -> dict:
        columns = {c: table[c].to_numpy() for c in ("vec_id", "label", "norm")} | {c: _matrix(table[c], len(table)) for c in ("vector", "angles")}
        return columns | ({"positives": table["positives"].to_pylist()} if "positives" in table.column_names else {})

    def both(some: pa.Table, slice_rows: pa.Table) -> pa.Table:
        found: Found = []
        if len(some) and len(slice_rows):
            own, there = arrays(some), arrays(slice_rows)
            for at in range(0, len(some), ANCHORS_AT_ONCE):
                found += search({k: v[at : at + ANCHORS_AT_ONCE] for k, v in own.items()}, there)
        columns = zip(*found, strict=True) if found else [[]] * 5
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    met = pairs.select("pack", "slice").hint("rebalance")
    one, other = anchors.drop("slice").join(met, "pack"), rows.join(met, "slice")
    one = one.select(*[F.col(c).alias(c) for c in one.columns])  # both may come from one table
    return one.groupBy("pack", "slice").cogroup(other.groupBy("pack", "slice")).applyInArrow(both, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")


def _summary(rows: DataFrame, key: str) -> DataFrame:
    """Ranges of label, norm and angles for each slice or pack, and of the scores that its rows want."""

    def summarise(table: pa.Table) -> pa.Table:
        angles = _matrix(table["angles"], len(table))
        span = lambda x: {"lo": x.min(0), "hi": x.max(0)}
        row = {key: table[key][0].as_py(), "angles": [{"lo": lo, "hi": hi} for lo, hi in zip(angles.min(0), angles.max(0), strict=True)]}
        row |= {c: span(table[c].to_numpy()) for c in ("label", "norm")}
        row |= {"from_score": table["from_score"].to_numpy().min(), "to_score": table["to_score"].to_numpy().max()}
        return pa.Table.from_pylist([row], kinds)

    span = lambda kind: pa.struct([("lo", kind), ("hi", kind)])
    scores = [(name, pa.float64()) for name in ("from_score", "to_score")]
    kinds = pa.schema([(key, pa.int32()), ("angles", pa.list_(span(pa.float64()))), ("label", span(pa.int64())), ("norm", span(pa.float64())), *scores])
    wanted = [c if c in rows.columns else F.lit(0.0).alias(c) for c in ("from_score", "to_score")]
    ranges = "angles array<struct<lo:double,hi:double>>, label struct<lo:long,hi:long>, norm struct<lo:double,hi:double>"
    found = rows.select(key, "label", "norm", "angles", *wanted).groupBy(key).applyInArrow(summarise, f"{key} int, {ranges}, from_score double, to_score double")
    return found.select(key, *[F.col(c).alias(f"{key}_{c}") for c in ("angles", "label", "norm")], "from_score", "to_score")


def _range_bounds() -> tuple[Column, Column]:
    """The least and the greatest score between any anchor of a pack and any row of a slice."""
    apart = F.zip_with("pack_angles", "slice_angles", lambda x, y: F.greatest(x["lo"] - y["hi"], y["lo"] - x["hi"], F.lit(0.0)))
    together = F.zip_with("pack_angles", "slice_angles", lambda x, y: F.least(x["hi"] + y["hi"], 2 * math.pi - x["lo"] - y["lo"], F.lit(math.pi)))
    small, large = (F.col("pack_norm")[end] * F.col("slice_norm")[end] for end in ("lo", "hi"))
    low = F.cos(F.least(F.array_min(together) + 2 * ANGLE_ERROR, F.lit(math.pi)))
    high = F.cos(F.greatest(F.array_max(apart) - 2 * ANGLE_ERROR, F.lit(0.0)))
    slack = 1 + 1e-6 * large
    return F.when(low > 0, low * small).otherwise(low * large) - slack, F.when(high > 0, high * large).otherwise(high * small) + slack


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    rows has vec_id, embedding and label; see whole_vectors for those left out. An anchor's positives
    are its n_positives best-scoring other rows of the same label. For each positive come the
    n_negatives best rows of other labels that score no more than it, and least_percent of it or
    more; where the positive's score is below 0 there are none. Equal scores are ordered by vec_id.
    """
    spark, folder = rows.sparkSession, fresh_dir(rows.sparkSession, "hard-negatives")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    whole = stored(whole_vectors(rows), "vectors")
    sample = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()
    references = choose_references(_matrix(sample["vector"], len(sample)).astype(np.float64) if len(sample) else np.zeros((0, 1)))
    slices = max(1, math.ceil(whole.count() / SLICE_ROWS))
    dealt = _with_angles(whole, references).repartitionByRange(slices, "label", "nearest", "nearest_angle", "vec_id")
    placed = stored(dealt.withColumn("slice", F.spark_partition_id()), "slices")
    some = placed.where(is_anchor)
    last, n = placed.agg(F.max("slice")).first()[0] or 0, some.count()
    per_pack = max(1, (last + 1) * PACK_ANCHORS // max(n, 1))
    anchors = some.withColumn("pack", F.floor(F.col("slice") / per_pack).cast("int"))

    every_pack = F.explode(F.sequence(F.lit(0), F.lit(last // per_pack))).alias("pack")
    by_slice = stored(_summary(placed, "slice").drop("from_score", "to_score"), "slice-bounds").select("*", every_pack)
    same_label = (F.col("pack_label")["lo"] <= F.col("slice_label")["hi"]) & (F.col("slice_label")["lo"] <= F.col("pack_label")["hi"])
    pairs = by_slice.join(_summary(anchors, "pack"), "pack").where(same_label)
    best = _meet(pairs, anchors, placed, lambda a, b: _positives_of(a, b, n_positives))
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    best = best.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n_positives)
    positives = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    paired = stored(anchors.join(positives, "vec_id"), "anchors")

    wanted = F.filter("positives", lambda p: p["score"] >= 0)["score"]
    reach = {"from_score": F.array_min(wanted) * least_percent / 100, "to_score": F.array_max(wanted).cast("double")}
    low, high = _range_bounds()
    pairs = by_slice.join(_summary(paired.withColumns(reach).where("to_score is not null"), "pack"), "pack").where((high >= F.col("from_score")) & (low <= F.col("to_score")))
    found = _meet(pairs, paired, placed, lambda a, b: _negatives_of(a, b, n_negatives, least_percent))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n_negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
