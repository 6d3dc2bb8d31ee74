"""Hard negatives against scoring every pair of rows in plain Python."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<double>, anchor string"


def plain(rows, anchors, positives=5, negatives=5, low=80, high=100, scale=256):
    rows = [(i, label, [math.floor(scale * x) for x in v]) for i, label, v, *_ in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = set()
    for a, label, v in {(i, label, tuple(v)) for i, label, v in rows if i in anchors}:
        ranked = sorted((-score(v, w), i, other) for i, other, w in rows if i != a)
        for p, i, _ in [r for r in ranked if r[2] == label][:positives]:
            near = [(n, j) for n, j, other in ranked if other != label and low * -p <= 100 * -n <= high * -p]
            found |= {(a, i, rank, j, -p, -n) for rank, (n, j) in enumerate(near[:negatives], 1)}
    return found


def mined(spark, rows, anchors, **options):
    df = spark.createDataFrame([(*r, "own") for r in rows], SCHEMA)
    return [tuple(r) for r in H.mine_hard_negatives(df, F.col("vec_id").isin(list(anchors)), **options).collect()]


def clustered(n, dimensions, seed=1, scale=1.0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(3, dimensions))
    return [(i, i % 3, (scale * (centres[i % 2] + rng.normal(size=dimensions))).round(1).tolist()) for i in range(n)]


@pytest.mark.parametrize("dimensions,scale,block", [(11, 1.0, 4096), (8, 1e-3, 2), (3, 1e6, 4096)])
def test_equals_scoring_every_pair(spark, dimensions, scale, block):
    rows = clustered(150, dimensions, scale=scale)
    got = mined(spark, rows, range(0, 150, 30), anchor_block=block)
    assert len(got) == len(set(got)) and set(got) == plain(rows, range(0, 150, 30))
    assert got


def test_odd_rows(spark):
    """Ties, repeated rows, null and infinite values, vectors of other lengths, labels with one row."""
    rows = [(0, 1, [1.0, 1.0]), (0, 1, [1.0, 1.0]), (1, 1, [1.0, 0.5]), (2, 1, [1.0, 0.5]), (2, 1, [1.0, 0.5]),
            (3, 2, [1.0, 0.25]), (4, 2, [0.25, 1.0]), (4, 2, [0.25, 1.0]), (5, 3, [1.3]), (6, 2, [math.nan, 9.0]),
            (7, 2, [math.inf, 9.0]), (8, 2, None), (9, None, [1.0, 0.5]), (None, 2, [1.0, 0.5]), (10, 2, [None, 1.0]),
            (11, 2, []), (12, 9, [1.0, 1.0]), (13, 1, [-5.0, -5.0])]
    got = mined(spark, rows, [0, 5, 8, 12, 13])
    assert set(got) == plain(rows, [0, 5, 8, 12, 13]) and got


def test_without_anchors_or_rows(spark):
    assert mined(spark, clustered(9, 4), []) == []
    assert mined(spark, [], [1]) == []


def test_few_waiting_rows_give_the_same_best():
    rng = np.random.default_rng(2)
    low, high = np.array([[50, 10, 90]] * 4), np.array([[70, 30, 20]] * 4)
    whole, cut = H.Best(low, high, 3), H.Best(low, high, 3)
    cut.limit = 10
    for start in range(0, 2000, 50):
        anchor, score = rng.integers(0, 4, 50), rng.integers(0, 100, 50)
        for best in (whole, cut):
            best.add(anchor, score, np.arange(start, start + 50))
    assert all((a == b).all() for a, b in zip(whole.first(), cut.first(), strict=True))
    assert cut.size < 100 and (cut.floor >= whole.low.min()).all()


def test_mined_embeddings_of_a_folder(spark, small):
    table = spark.read.parquet(f"{small}/embeddings.parquet").collect()
    rows = [(r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, r.embedding) for r in table]
    got = [tuple(r) for r in H.hard_negatives(spark, small).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, range(0, 10 ** 6, 100))
