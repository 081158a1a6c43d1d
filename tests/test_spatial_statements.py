"""Spatial SQL functions, and statements over named views."""

import pytest

from quarry.functions import sql_geometry
from quarry.plans import spatial, spatial_statements

SQUARE = "POLYGON ((0 0, 0 10, 10 10, 10 0, 0 0), (4 4, 6 4, 6 6, 4 6, 4 4))"


@pytest.fixture(scope="module")
def sql(spark):
    sql_geometry.register(spark)
    return lambda text: spark.sql(f"SELECT {text}").first()[0]


def test_containment_is_strict(sql):
    def inside(x, y):
        return sql(f"st_contains(st_geom_from_wkt('{SQUARE}'), st_point({x}, {y}))")

    assert inside(1, 1) and inside(3.9, 5)
    assert not any(inside(*p) for p in [(5, 5), (4, 5), (0, 5), (10, 10), (11, 5), (-1, 0)])


@pytest.mark.parametrize("text", [
    SQUARE, " point(1 2)\n", "POINT (1 2, 3 4)", "MULTIPOLYGON (((0 0, 0 1, 1 1, 0 0)), ((5 5, 5 6, 6 6, 5 5), (5 5, 6 6, 5 6, 5 5)))", "POLYGON EMPTY",
    "POLY GON ((0 0, 0 1, 1 1, 0 0))", "POLYGON ((0 0, 0 1, 1 1))", "POLYGON ((0 0, 0 x1, 1 1, 0 0))", "POLYGON ((0 0, 0 1, 1 1, 0 0)", "", "POINT ((1 2))",
    "polygon((0   0,0 1.5 , -1.5\t1,+0 0))",
])
def test_wkt_as_in_the_zone_parser(spark, sql, text):
    parsed = spatial.parse_zones(spark.createDataFrame([(1, "", text)], "zone_id long, zone_name string, wkt string")).first()
    escaped = text.replace("'", "\\'")
    assert sql(f"st_geom_from_wkt('{escaped}')") == parsed["rings"]


def test_distance_envelope_and_cells(sql):
    assert sql("st_geom_distance(st_point(0, 0), st_point(3, 4))") == 5
    assert [tuple(p) for p in sql("st_envelope(0, 1, 2, 3)")[0]] == [(0, 1), (0, 3), (2, 3), (2, 1), (0, 1)]
    assert [tuple(c) for c in sql("st_cells(st_envelope(-1, 0, 3, 1), 2)")] == [(-1, 0), (0, 0), (1, 0)]
    assert len(sql("st_cells_around(st_point(0, 0), 2)")) == 9


def test_a_piece_decides_as_the_whole_area(spark, sql):
    apart = "MULTIPOLYGON (((0 0, 0 10, 10 10, 10 0, 0 0), (4 4, 6 4, 6 6, 4 6, 4 4)), ((0 31, 5 39, 10 31, 0 31)))"
    pieces = f"(SELECT inline(p) AS (cell, edges) FROM (SELECT st_pieces(st_geom_from_wkt('{apart}'), 3) AS p))"
    points = "(SELECT st_point(x / 2, y / 2) AS p FROM (SELECT explode(sequence(-2, 22)) AS x), (SELECT explode(sequence(-2, 80)) AS y))"
    whole = spark.sql(f"SELECT p FROM {points} WHERE st_contains(st_geom_from_wkt('{apart}'), p)")
    by_piece = spark.sql(f"SELECT p FROM {pieces} JOIN {points} ON cell = st_cells(p, 3)[0] WHERE st_contains(edges, p)")
    assert sorted(map(str, by_piece.collect())) == sorted(map(str, whole.collect())) and whole.count() > 300


def test_pieces_of_a_large_area_have_few_edges(sql):
    ring = "transform(sequence(0, 2000), k -> named_struct('x', 1000 * cos(k % 2000 * pi() / 1000), 'y', 1000 * sin(k % 2000 * pi() / 1000)))"
    assert sql(f"array_max(transform(st_pieces(array({ring}), 50), p -> size(p.edges)))") < 250


def test_counts_equal_the_jobs(spark, sf0001):
    counts = dict(map(tuple, spatial_statements.spatial_sql_statements(spark, sf0001).collect()))
    assert counts == {
        "contains": spatial.shapefile_zone_point_join(spark, sf0001).count(),
        "distance": spatial.point_csv_distance_join(spark, sf0001).count(), "envelope": 1,
    }
    for text in spatial_statements.STATEMENTS.values():
        plan = spark.sql(text)._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_own_statements_without_points(spark, sf0001):
    files = spark.read.parquet(f"{sf0001}/shape_files.parquet")
    spatial_statements.register_views(spark.createDataFrame([], "file_name string, line_no bigint, line string"), files.limit(0))
    asked = {"envelope": spatial_statements.ENVELOPE, "mine": "SELECT * FROM points", "contains": spatial_statements.CONTAINS}
    assert dict(map(tuple, spatial_statements.row_counts(spark, asked).collect())) == {"envelope": 1, "mine": 0, "contains": 0}
