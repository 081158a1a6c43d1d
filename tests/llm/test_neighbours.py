"""Nearest neighbours against brute force: exact with factor 1, and nearly so when relaxed."""

import math

import numpy as np
import pytest

from quarry.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score int"


def by_brute_force(rows, is_query, k):
    vectors = {i: np.array(v, float) for i, v, _ in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q in filter(is_query, vectors):
        others = sorted((math.sqrt(((vectors[q] - v) ** 2).sum()), i) for i, v in vectors.items() if i != q)
        out[q] = others[:k]
    return out


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    made = [(i, (centres[i % 6] + 0.3 * rng.normal(size=8)).astype(np.float32).tolist(), 0) for i in range(1500)]
    made += [(3000 + i, [1.0] * 8, 0) for i in range(200)]  # one very common vector
    made += [(9000, None, 0), (9010, [0.0] * 8, 0), (9020, [None] * 8, 0), (9030, [math.nan] * 8, 0), (9040, [math.inf] + [0.0] * 7, 0), (None, [1.0] * 8, 0)]
    return made + made[:20]


def results(df):
    found = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert len(found[r.query_id]) == r["rank"]
    return found


def test_factor_one_is_exact(spark, rows):
    found = results(neighbours.nearest(spark.createDataFrame(rows, SCHEMA), "id % 20 = 0", k=7, factor=1.0))
    want = by_brute_force(rows, lambda i: i % 20 == 0, 7)
    assert found.keys() == want.keys()
    for q, best in want.items():
        assert [i for _, i in found[q]] == [i for _, i in best]
        assert np.allclose([s for s, _ in found[q]], [s for s, _ in best], rtol=1e-14)


def test_recall_when_relaxed(spark, rows):
    found = results(neighbours.nearest(spark.createDataFrame(rows, SCHEMA), "id % 20 = 0"))
    want = by_brute_force(rows, lambda i: i % 20 == 0, 10)
    hits = sum(len(set(found[q]) & set(best)) for q, best in want.items())
    assert hits >= 0.9 * sum(map(len, want.values()))


def test_few_and_no_vectors(spark):
    few = [(0, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [1.0], 0)]
    assert results(neighbours.nearest(spark.createDataFrame(few, SCHEMA), "id = 0")) == {0: [(0.0, 2), (math.sqrt(2), 1)]}
    assert results(neighbours.nearest(spark.createDataFrame(few[:1], SCHEMA), "id = 0")) == {}
    assert results(neighbours.nearest(spark.createDataFrame([], SCHEMA), "id = 0")) == {}


def test_only_part_of_a_clustered_shard_is_compared(rows):
    used = [(i, v) for i, v, _ in rows[:1500]]
    ids, vectors = np.array([i for i, _ in used]), np.array([v for _, v in used], float)
    done = neighbours.Search(*neighbours.grown(ids, vectors), ids[:50], vectors[:50], np.full(50, np.inf), 5, 1.0)
    assert done.compared < 0.6 * 50 * len(ids)
