"""Hard negatives and the tree they are searched in, against comparing all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivalry.llm.box_tree import BoxTree
from rivalry.llm.hard_negatives import hard_negatives

COLUMNS = "vec_id long, embedding array<float>, label int, row string, tree long, score double"


def brute_force(rows, is_anchor):
    rows = [(i, np.array([math.floor(256 * float(np.float32(x))) for x in v]), y) for i, v, y in rows
            if v is not None and y is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for n, (anchor, a, label) in enumerate(rows):
        if not is_anchor(anchor):
            continue
        scored = sorted((-int(a @ v), i, m, y) for m, (i, v, y) in enumerate(rows) if m != n)
        for p, positive, _, _ in [s for s in scored if s[3] == label][:5]:
            hits = [(i, -s) for s, i, _, y in scored if y != label and -50 * p <= -100 * s <= -95 * p][:3]
            out += [(anchor, positive, rank, i, -p, s) for rank, (i, s) in enumerate(hits, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors around a few centres, one of them in a third of all rows."""
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[rng.integers(12)] + 0.3 * rng.normal(size=8)).round(2).tolist(), int(rng.integers(4))) for i in range(600)]
    return rows + [(i, [0.5, 0.25] * 4, i % 3) for i in range(600, 900)]


def test_search_opens_few_boxes_and_finds_the_best(vectors):
    matrix = np.array([np.floor(256 * np.array(v)) for _, v, _ in vectors], "<i4")
    ids, labels = np.arange(900), np.array([y for *_, y in vectors])
    tree = BoxTree(ids, ids, labels, matrix, leaf_rows=16)
    low, high = np.full((2, 20, 1), np.inf)
    low[:], high[:] = 20_000, 60_000
    scores, places = tree.search(matrix[:20], labels[:20], ids[:20], low, high, 3, False)
    for i in range(20):
        every = sorted((-int(s), j) for j, s in enumerate(matrix @ matrix[i]) if labels[j] != labels[i] and 20_000 <= s <= 60_000)[:3]
        assert [(-s, tree.ids[p]) for s, p in zip(scores[i, 0], places[i, 0]) if s > -np.inf] == every


def test_negatives_equal_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr("rivalry.llm.hard_negatives.LEAST_ROWS_PER_TREE", 200)
    monkeypatch.setattr("rivalry.llm.hard_negatives.ANCHORS_PER_BLOCK", 20)
    nan, inf = float("nan"), float("inf")
    odd = [(900, None, 1), (950, [0.1] * 8, None), (1000, [nan] + [0.1] * 7, 1), (1050, [inf] * 8, 1), (1100, [None] * 8, 1)]
    rows = vectors + odd + vectors[40:45] + vectors[100:101]  # some rows twice
    df = spark.createDataFrame([(*r, "x", 1, 0.5) for r in rows], COLUMNS)
    got = hard_negatives(df, F.expr("vec_id % 50 = 0"))
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, lambda i: i % 50 == 0)


def test_small_tables(spark):
    def of(rows):
        df = spark.createDataFrame([(*r, "x", 1, 0.5) for r in rows], COLUMNS)
        return sorted(map(tuple, hard_negatives(df, F.expr("vec_id = 0")).collect()))

    assert of([]) == [] and of([(0, [1.0], 1)]) == [] and of([(0, [], 1), (1, [], 1)]) == []
    # a shorter vector is filled up with zeros
    assert of([(0, [1.0, 1.0], 1), (1, [1.0, 1.0], 1), (2, [1.0], 2), (3, [1.0, 1.0], 2)]) == [(0, 1, 1, 2, 131072, 65536)]
