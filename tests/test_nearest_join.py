"""Nearest sites against measuring every distance."""

import math
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.nearest_join import nearest_join

POINTS, SITES = "p long, x double, y double", "site string, nr int, x double, y double"


def by_brute_force(points, sites):
    def usable(row):
        return all(v is not None and math.isfinite(v) for v in row[-2:])

    out = {}
    for p, x, y in filter(usable, points):
        best = min(((math.hypot(x - a, y - b), s, n) for s, n, a, b in filter(usable, sites)), default=None)
        if best:
            out[p] = best
    return out


def found(spark, points, sites, **options):
    df = nearest_join(spark.createDataFrame(points, POINTS), spark.createDataFrame(sites, SITES), ["p"], ["site", "nr"], **options)
    rows = df.collect()
    assert len(rows) == len({r.p for r in rows})
    return {r.p: (r.distance, r.site, r.nr) for r in rows}


@pytest.mark.parametrize("options", [{}, {"leaf_sites": 4, "broadcast_bytes": 0}])
def test_against_every_distance(spark, options):
    rng = random.Random(11)
    sites = [(f"f{i % 7}", i, rng.uniform(-50, 50), rng.uniform(-50, 50)) for i in range(150)]
    sites += [(f"f{i % 3}", i, 20 + rng.gauss(0, 1e-4), 20 + rng.gauss(0, 1e-4)) for i in range(150, 500)]  # one dense cell
    sites += [("g", i, float(i % 5) * 10, -200.0) for i in range(40)]  # several sites on one spot
    sites += [("h", 1, None, 0.0), ("h", 2, math.nan, 0.0), ("h", 3, math.inf, 0.0)]
    points = [(i, rng.uniform(-60, 60), rng.uniform(-60, 60)) for i in range(200)]
    points += [(1000 + i, 20 + rng.gauss(0, 2e-4), 20 + rng.gauss(0, 2e-4)) for i in range(100)]
    points += [(2000, 1e6, -1e6), (2001, 5.0, -200.0), (2002, -1e300, 1e300), (2003, None, 1.0), (2004, math.nan, 1.0)]
    got, want = found(spark, points, sites, **options), by_brute_force(points, sites)
    assert {p: b[1:] for p, b in got.items()} == {p: b[1:] for p, b in want.items()}
    assert all(math.isclose(b[0], want[p][0], rel_tol=1e-15) for p, b in got.items())


def test_ties_go_to_the_lowest_key(spark):
    sites = [("b", 1, 0.0, 1.0), ("a", 2, 1.0, 0.0), ("a", 10, 0.0, -1.0), ("c", 0, -1.0, 0.0)]
    assert found(spark, [(1, 0.0, 0.0)], sites) == {1: (1.0, "a", 2)}
    assert found(spark, [(1, 0.0, 0.0)], sites, leaf_sites=1) == {1: (1.0, "a", 2)}


def test_no_sites_and_no_points(spark):
    assert found(spark, [(1, 0.0, 0.0)], []) == {}
    assert found(spark, [], [("a", 1, 0.0, 0.0)]) == {}


def test_points_meet_few_sites(spark):
    grid = spark.range(40_000).select("id", (F.col("id") % 200).cast("double").alias("x"), F.floor(F.col("id") / 200).cast("double").alias("y"))
    points = grid.select(F.col("id").alias("p"), (F.col("x") + 0.2).alias("x"), (F.col("y") - 0.1).alias("y"))
    df = nearest_join(points, grid.withColumnRenamed("id", "s"), ["p"], ["s"])
    assert df.where("p = s").count() == 40_000
    assert "NestedLoop" not in df._jdf.queryExecution().executedPlan().toString()


def test_points_are_not_copied_for_cells_too_far_away(spark):
    rng = random.Random(12)
    sites = [("s", i, rng.uniform(0, 100), rng.uniform(0, 100)) for i in range(600)]
    points = spark.range(400).select(F.col("id").alias("p"), (F.rand(3) * 100).alias("x"), (F.rand(4) * 100).alias("y"))
    df = nearest_join(points, spark.createDataFrame(sites, SITES), ["p"], ["site", "nr"], leaf_sites=8)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert df.count() == 400
    assert "Window" not in plan  # comparing a point's copies with each other needs all of them shuffled
