"""Hard negatives against a plain search of all vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fathom.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, vector string"


def plain_negatives(rows, every):
    vectors = {}
    for i, x, label, _ in rows:
        if None not in (i, x, label) and all(v is not None and np.isfinite(v) for v in x):
            padded = np.zeros(8, np.int64)
            padded[:len(x)] = np.floor(256 * np.array(x, float))
            vectors[i] = label, padded
    out = set()
    for a, (label, x) in vectors.items():
        if a % every:
            continue
        ranked = sorted((-int(x @ y), i, other) for i, (other, y) in vectors.items() if i != a)
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [(i, -s) for s, i, other in ranked if other != label and 50 * -score <= 100 * -s <= 95 * -score][:3]
            out |= {(a, positive, rank, i, -score, s) for rank, (i, s) in enumerate(fits, 1)}
    return out


def made_up_vectors(n):
    rng = np.random.default_rng(n)
    rows = [(i, rng.choice([-0.5, -0.125, 0, 0.3, 0.75], 8).tolist(), int(rng.integers(0, 3)), "x") for i in range(n)]
    same = [(n + i, [0.5] * 8, i % 2, None) for i in range(60)]
    odd = [(None, [0.5] * 8, 1, "x"), (5000, None, 1, "x"), (5005, [0.5] * 8, None, "x"), (5010, [float("nan")] + [0.5] * 7, 1, "x"),
           (5015, [float("inf")] * 8, 1, "x"), (5020, [None] * 8, 1, "x"), (5025, [0.5] * 3, 1, "x"), (5030, [], 2, "x")]
    return rows + same + odd + rows[:20]


@pytest.mark.parametrize("tree_rows", [8192, 70])
def test_hard_negatives(spark, monkeypatch, tree_rows):
    monkeypatch.setattr(mining, "TREE_ROWS", tree_rows)
    monkeypatch.setattr(mining, "ANCHOR_BLOCK", 40 if tree_rows == 70 else 8192)
    rows = made_up_vectors(400)
    vectors = mining.clean_vectors(spark.createDataFrame(rows, SCHEMA))
    got = mining.hard_negatives(vectors, F.col("id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(plain_negatives(rows, 5))
    assert mining.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_trees_skip_boxes_without_losing_rows(monkeypatch):
    monkeypatch.setattr(mining, "LEAF_ROWS", 16)
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 300, (20, 4)).round()
    x = centres[rng.integers(0, 20, 3000)] + rng.integers(-9, 9, (3000, 4))
    tree = mining.Tree(np.arange(3000), np.zeros(3000, np.int64), x)
    every = np.full(1, np.inf)
    queries = mining.Queries(np.array([-1]), np.array([0]), x[:1], -every, every, True)
    seen, scores = [], queries.scores
    queries.scores = lambda at, ids, *rest: seen.append(len(ids)) or scores(at, ids, *rest)
    best = mining.Best(1, 5)
    tree.search(queries, best)
    expected = sorted(zip(-(tree.x @ x[0]), tree.ids, strict=True))[:5]
    assert best.ids[0].tolist() == [i for _, i in expected]
    assert sum(seen) < 1500
