"""Hard negatives against a plain search over all pairs."""

from __future__ import annotations

import math
import os
import random

import numpy as np

from faultlens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, score int"


def search(rows, every=50, positives=5, negatives=3, scale=256):
    """Every anchor with every row, sorted by score and id."""
    valid = [(i, [math.floor(scale * x) for x in v], label) for i, v, label in rows
             if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, vector, label in valid:
        if anchor % every:
            continue
        scored = sorted((-sum(map(lambda a, b: a * b, vector, v)), i, other) for i, v, other in valid if i != anchor)
        same = [(-s, i) for s, i, other in scored if other == label][:positives]
        for score, positive in same:
            fitting = [(-s, i) for s, i, other in scored if other != label and 50 * score <= -100 * s <= 95 * score]
            found += [(anchor, positive, r, i, score, s) for r, (s, i) in enumerate(fitting[:negatives], 1)]
    return sorted(found)


def mined(spark, rows, **options):
    extra = [(*r, 1, 1) for r in rows]
    return sorted(map(tuple, hard_negatives.mine_hard_negatives(spark.createDataFrame(extra, SCHEMA), **options).collect()))


def test_scores_equal_products():
    rng = np.random.default_rng(5)
    for reach in (0, 1, 200, 2**20):
        anchors, rows = rng.integers(-reach, reach + 1, (2, 30, 24))
        sums = hard_negatives.subset_sums(anchors)
        assert (hard_negatives.table_scores(sums, hard_negatives.bit_planes(rows)) == rows @ anchors.T).all()


def test_given_embeddings(spark, odd):
    table = spark.read.parquet(os.path.join(odd, "embeddings.parquet"))
    rows = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    assert sorted(map(tuple, hard_negatives.mine_hard_negatives(table).collect())) == search(rows)


def test_ties_blocks_and_broken_vectors(spark):
    rng = random.Random(2)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.5, 1.0]) for _ in range(5)], rng.randrange(3)) for i in range(400)]
    rows += [(400, None, 1), (450, [1.0, None, 1.0, 1.0, 1.0], 1), (500, [math.nan] * 5, 1), (550, [math.inf] * 5, 0)]
    rows += [(600, [1.0] * 5, None), (None, [1.0] * 5, 1)]
    expected = search(rows, every=10)
    assert len(expected) > 100
    assert mined(spark, rows, anchor_every=10) == expected
    assert mined(spark, rows, anchor_every=10, anchor_block=7) == expected


def test_repeated_rows_short_vectors_and_huge_components(spark):
    rows = [(50, [1.0, 1.0], 0), (1, [1.0, 1.0], 0), (2, [0.9, 0.9], 1), (2, [0.9, 0.9], 1), (3, [1.0], 1)]
    assert [r[:4] for r in mined(spark, rows)] == [(50, 1, 1, 2), (50, 1, 2, 2)]
    huge = [(50, [3e38, 1.0], 0), (1, [3e38, 1.0], 0), (2, [1.0, 1.0], 1)]
    assert mined(spark, huge) == []


def test_empty_table(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(50, [], 1), (51, [], 1)]) == []
