"""The index search against a comparison with every vector."""

import math
import random

from quarry.llm.topk import top_k


def test_results_equal_full_comparison(spark):
    rng = random.Random(6)
    centres = [[rng.gauss(0, 0.3) for _ in range(6)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.05) for x in rng.choice(centres)], i) for i in range(400)]
    rows += [(400 + i, centres[0], 0) for i in range(30)] + [(430, centres[0], 0)] * 2
    rows += [(450, None, 0), (460, [1.0, None], 0), (470, [float("nan")] * 6, 0), (480, [float("inf")] * 6, 0), (490, [0.5, 2.0], 0), (None, centres[1], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    got = sorted(tuple(r) for r in top_k(df, "id % 10 = 0").collect())
    whole = {}
    for r in df.collect():
        if r.vec_id is not None and r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding):
            whole[r.vec_id] = [math.floor(256 * x) for x in r.embedding]
    expected = []
    for q in sorted(whole):
        if q % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            expected += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:5], 1)]
    assert got == expected


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert top_k(spark.createDataFrame([], schema), "id % 10 = 0").count() == 0
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.0, 0.0])], schema)
    assert [tuple(r) for r in top_k(df, "id = 0").orderBy("rank").collect()] == [(0, 1, 1, 128 * 256), (0, 2, 2, 0)]
