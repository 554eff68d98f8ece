"""The neighbour graph against comparing everything with everything."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from roomledger.llm.neighbour_graph import nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>, label string"


def plain(rows, wanted, count):
    usable = [(i, v) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    width = max(len(v) for _, v in usable)
    ids, vectors = [i for i, _ in usable], np.array([v + [0.0] * (width - len(v)) for _, v in usable])
    scores = vectors @ vectors.T
    return {i: sorted(((-s, j) for s, j in zip(scores[at].tolist(), ids, strict=True) if j != i))[:count] for at, i in enumerate(ids) if wanted(i)}


def found(spark, rows, count):
    got = {}
    for r in nearest_neighbours(spark.createDataFrame([(*r, None) for r in rows], SCHEMA), F.col("vec_id") % 20 == 0, count).collect():
        got.setdefault(r.query_id, {})[r.rank] = (-r.score, r.vec_id)
    assert all(sorted(ranks) == list(range(1, len(ranks) + 1)) for ranks in got.values())
    return {i: [ranks[k] for k in sorted(ranks)] for i, ranks in got.items()}


def test_search_over_a_descended_graph_finds_nine_in_ten(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 24))
    vectors = (centres[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 24))) * rng.uniform(0.5, 2, (3000, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    expected, got = plain(rows, lambda i: i % 20 == 0, 10), found(spark, rows, 10)
    assert got.keys() == expected.keys()
    assert np.mean([len({j for _, j in got[i]} & {j for _, j in expected[i]}) / 10 for i in got]) > 0.9


def test_odd_vectors_copies_and_ties(spark):
    odd = [None, [], [0.0, 0.0], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0]]
    rows = [(i, [3.0, 4.0]) for i in range(50)] + [(i + 60, v) for i, v in enumerate(odd)] + [(80, [1.0]), (81, [-2.0, 5.0, 1.0]), (100, [0.5, -0.25, 2.0])]
    got, expected = found(spark, rows, 5), plain(rows, lambda i: i % 20 == 0, 5)
    assert {i: [j for _, j in v] for i, v in got.items()} == {i: [j for _, j in v] for i, v in expected.items()}
    assert all(np.allclose([s for s, _ in got[i]], [s for s, _ in expected[i]]) for i in got)
    assert len(found(spark, rows[:3], 5)[0]) == 2
    assert found(spark, [(0, [1.0])], 5) == found(spark, [(0, None)], 5) == {}
