"""Tests of hard negatives against scoring every row."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from postscope.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_search(rows):
    """Every anchor against every row, in whole numbers."""
    sound = {i: (label, [math.floor(256 * float(x)) for x in v]) for i, v, label in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    score = lambda a, b: sum(x * y for x, y in zip(a, b, strict=False))
    for anchor, (label, own) in sound.items():
        if anchor % 100:
            continue
        scored = sorted((-score(own, v), i, other) for i, (other, v) in sound.items() if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [(i, -s) for s, i, other in scored if other != label and -80 * p <= -100 * s <= -100 * p][:5]
            yield from ((anchor, positive, rank + 1, i, -p, s) for rank, (i, s) in enumerate(inside))


def made_rows(n=900, d=12):
    rng = np.random.default_rng(6)
    centres = rng.normal(0, 1, (9, d))
    vectors = centres[rng.integers(9, size=n)] * rng.choice([0.2, 1, 3], n)[:, None] + rng.normal(0, 0.2, (n, d))
    rows = [(i, v.astype(np.float32).tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, rng.integers(4, size=n), strict=True))]
    rows[100:130] = [(i, rows[100][1], i % 3) for i in range(100, 130)]
    odd = [None, [None] * d, [float("nan")] * d, [float("inf")] + [0.0] * (d - 1), [], [1.0, 2.0], [0.0] * d]
    return rows + [(n + i, v, 1) for i, v in enumerate(odd)] + [(1000, rows[3][1], None), (1100, [], 2), (1200, [0.0] * d, 3)]


@pytest.mark.parametrize("small", [False, True])
def test_made_rows(spark, monkeypatch, small):
    if small:  # many slices and packs
        monkeypatch.setattr(H, "SLICE_ROWS", 60)
        monkeypatch.setattr(H, "PACK_ANCHORS", 2)
        monkeypatch.setattr(H, "ANCHORS_AT_ONCE", 3)
    rows = made_rows()
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 slice", "2 norm", "3 vector")
    got = sorted(map(tuple, H.mine_hard_negatives(df, F.col("vec_id") % 100 == 0).collect()))
    assert got == sorted(plain_search(rows)) and len(got) > 60


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_rows(spark, data_root, folder):
    df = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").select("vec_id", "embedding", F.col("label").cast("int"))
    assert sorted(map(tuple, H.mine_hard_negatives(df, F.col("vec_id") % 100 == 0).collect())) == sorted(plain_search([tuple(r) for r in df.collect()]))


def test_empty_and_repeated(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.9, 0.0], 2), (None, [1.0, 0.0], 2), (5, [3e38, 0.0], 2)], SCHEMA)
    assert [tuple(r) for r in H.mine_hard_negatives(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 58880)]
    assert H.mine_hard_negatives(df.limit(0), F.lit(True)).count() == 0
    assert H.mine_hard_negatives(df, F.lit(False)).count() == 0


def test_bounds_hold():
    rng = np.random.default_rng(2)
    one, other = rng.integers(-300, 300, (40, 8)), rng.integers(-300, 300, (50, 8))
    references = H.choose_references(other.astype(float), 5)
    angles = lambda v: np.arccos(np.clip(v @ references.T / np.linalg.norm(v, axis=1)[:, None], -1, 1)).astype(np.float32)
    low, high = H.score_bounds(angles(one), np.linalg.norm(one, axis=1), angles(other), np.linalg.norm(other, axis=1))
    exact = H.exact_scores(one, other)
    assert (low <= exact).all() and (exact <= high).all() and (exact == H.exact_scores(one.astype(object), other)).all()
