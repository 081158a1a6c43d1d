"""Overlapping polygons against covering a fine lattice of positions."""

import random

from quarry.operators.overlap_join import overlapping_pairs

SCHEMA = "id long, rings array<array<struct<x: double, y: double>>>"


def ring(*corners):
    return [(float(x), float(y)) for x, y in [*corners, corners[0]]]


def box(x0, y0, x1, y1):
    return ring((x0, y0), (x0, y1), (x1, y1), (x1, y0))


def pairs(spark, zones, **options):
    return {tuple(r) for r in overlapping_pairs(spark.createDataFrame(zones, SCHEMA), "id", **options).collect()}


def test_against_a_lattice(spark):
    """Boxes on whole numbers have a position in common exactly if they share one on the lattice of halves."""
    rng, zones, covered = random.Random(12), [], {}
    for i in range(70):
        x, y, w, h = rng.randrange(40), rng.randrange(40), rng.choice([1, 2, 5, 20]), rng.choice([1, 3, 8])
        parts = [(x, y, x + w, y + h)]
        hole = (x + 1, y + 1, x + w - 1, y + h - 1) if w > 3 and h > 3 else None
        if i % 5 == 0:  # a second member that doesn't touch the first
            parts.append((x + w + 2, y, x + w + 3, y + 1))
        zones.append((i, [box(*p) for p in parts] + ([box(*hole)] if hole else [])))
        lattice = {(a, b) for p in parts for a in range(2 * p[0], 2 * p[2] + 1) for b in range(2 * p[1], 2 * p[3] + 1)}
        if hole:
            lattice -= {(a, b) for a in range(2 * hole[0] + 1, 2 * hole[2]) for b in range(2 * hole[1] + 1, 2 * hole[3])}
        covered[i] = lattice
    want = {(a, b) for a in covered for b in covered if a < b and covered[a] & covered[b]}
    assert pairs(spark, zones) == want
    assert pairs(spark, zones, hot_rows=20) == want


def test_slanted_nested_and_touching(spark):
    zones = [
        (1, [box(0, 0, 10, 10)]), (2, [box(10, 10, 12, 12)]), (3, [box(4, 4, 5, 5)]), (4, [box(11, 0, 12, 1)]),
        (5, [ring((20, 0), (30, 10), (40, 0))]), (6, [ring((20, 1), (20, 10), (29, 10))]),  # slopes one apart
        (7, [ring((25, 5), (25, 9), (26, 9))]),  # a corner on a slope, inside zone 6
        (8, [[(29.0, 1.0)]]), (9, [[(25.0, 5.0)]]), (10, [[(29.0, 1.0)]]), (11, [[(0.0, 5.0)]]), (12, [[(90.0, 90.0)]]),
        (13, [box(100, 100, 200, 200), box(110, 110, 190, 190)]), (14, [box(120, 120, 130, 130)]), (15, [box(100, 100, 200, 200)]),
    ]
    assert pairs(spark, zones) == {
        (1, 2), (1, 3), (1, 11), (5, 7), (6, 7), (5, 8), (5, 9), (7, 9), (5, 10), (8, 10), (13, 15), (14, 15),
    }
    assert pairs(spark, []) == set()
