"""Neighbour counts against measuring every distance, and many points on one spot."""

import math
import random

import pytest

from quarry.operators.neighbor_counts import neighbor_counts

SCHEMA = "p long, x double, y double"


@pytest.mark.parametrize("hot_rows", [200_000, 15])
def test_against_every_distance(spark, hot_rows):
    rng = random.Random(17)
    at = [(rng.uniform(-9, 9), rng.uniform(-9, 9)) for _ in range(300)] + [(rng.gauss(0, 0.7), rng.gauss(0, 0.7)) for _ in range(300)]
    at += [(float(x), float(y)) for x in range(-3, 4) for y in range(-3, 4)] * 3  # many exactly 2 apart
    want = {i: sum(math.hypot(x - a, y - b) < 2 for a, b in at) - 1 for i, (x, y) in enumerate(at)}
    rows = [(i, *p) for i, p in enumerate(at)] + [(-1, None, 0.0), (-2, math.nan, 0.0)]
    got = neighbor_counts(spark.createDataFrame(rows, SCHEMA), ["p"], 2.0, hot_rows).collect()
    assert len(got) == len(want) and dict(map(tuple, got)) == want


def test_many_points_on_one_spot(spark):
    points = spark.range(200_000).selectExpr("id AS p", "CAST(id % 2 AS DOUBLE) / 10 AS x", "5D AS y")
    assert neighbor_counts(points, ["p"], 2.0).groupBy("neighbors").count().collect() == [(199_999, 200_000)]
