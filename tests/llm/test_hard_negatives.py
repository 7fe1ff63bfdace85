"""Hard negatives against plain sorting of all scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm import hard_negatives
from staylens.llm.cover_tree import CoverTree
from staylens.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def by_sorting(rows, is_anchor):
    """All negatives, from every score of every anchor."""
    able = {}
    for i, e, y in rows:
        if i is not None and y is not None and e is not None and all(x is not None and np.isfinite(x) for x in e):
            vector = np.zeros(6, np.int64)
            vector[:len(e)] = [int(np.floor(256 * float(np.float32(x)))) for x in e]
            able[i] = min(able.get(i, (y, vector.tolist())), (y, vector.tolist()))
    out = set()
    for a, (label, vector) in able.items():
        if is_anchor(a):
            scored = sorted((-int(np.dot(vector, v)), i, y) for i, (y, v) in able.items() if i != a)
            for p, positive, _ in [s for s in scored if s[2] == label][:5]:
                fits = [(s, i) for s, i, y in scored if y != label and -30 * p <= -100 * s <= -90 * p]
                out |= {(a, positive, r, i, -p, -s) for r, (s, i) in enumerate(fits[:10], 1)}
    return out


def clustered(rng, n):
    """Vectors in tight clusters, spread out alone, and many equal ones."""
    centres = rng.normal(size=(8, 6))
    close = centres[rng.integers(0, 8, n)] + rng.normal(size=(n, 6)) * 0.02
    vectors = np.concatenate([close, rng.normal(size=(n // 4, 6)), np.repeat(centres[:1], n // 4, axis=0)])
    return [(i, v.astype(np.float32).tolist(), int(rng.integers(0, 3))) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("block_values", [hard_negatives.BLOCK_VALUES, 1200])
def test_equals_sorting(spark, monkeypatch, block_values):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", block_values)
    rows = clustered(np.random.default_rng(8), 900)
    rows += [(10, [0.5] * 6, 1), rows[20], (30, [9.0] * 6, None), (2000, None, 1), (2001, [float("nan")] * 6, 1),
             (2002, [float("inf")] + [0.0] * 5, 1), (2003, [1.0, None], 2), (None, [1.0] * 6, 1), (2010, [1.0, 2.0], 2), (2020, [], 2)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"rank": F.lit("x"), "score": F.lit(1), "block": F.lit(2)})
    found = [tuple(r) for r in mine_hard_negatives(docs, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) > 1000
    assert set(found) == by_sorting(rows, lambda i: i % 10 == 0)


def test_tree_skips_far_clusters(monkeypatch):
    rng = np.random.default_rng(4)
    vectors = np.floor(256 * (np.eye(20)[rng.integers(0, 20, 20_000)] + rng.normal(size=(20_000, 20)) * 0.01))
    tree = CoverTree(np.arange(20_000), np.zeros(20_000), vectors)
    seen = []
    verify = CoverTree._verify
    monkeypatch.setattr(CoverTree, "_verify", lambda self, node, *rest: (seen.append(node.end - node.start), verify(self, node, *rest)))
    query = vectors[:1]
    there, ids, scores = tree.best(query, np.zeros(1), np.array([-1]), np.array([[-10**9]]), np.array([[10**9]]), 5, True)
    assert scores[0, 0].tolist() == sorted((vectors @ query[0]).tolist())[:-6:-1] and there.all()
    assert sum(seen) < 2_000


def test_no_anchor_and_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
    one = spark.createDataFrame([(0, [1.0], 1), (1, [1.0], 2)], SCHEMA)
    assert mine_hard_negatives(one, F.lit(True)).count() == 0
