"""Planar spatial jobs: points from CSV text, zones from WKT, geometry from shapefiles.

Joins are grid equi-joins (see ``quarry.operators.grid_join``); predicates and
parsing are built-in column expressions (``quarry.functions.geometry``); only
the shapefile byte decoding runs Python, inside Spark tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.geometry import (
    bbox, envelope_ring, polygon_count, rings_valid, to_wkt, vertex_count, wkt_keyword_ok, wkt_kind, wkt_rings,
    wkt_structure,
)
from quarry.functions.once import computed_once
from quarry.operators.grid_join import contains_join, distance_join
from quarry.operators.nearest_join import nearest_join
from quarry.operators.neighbor_counts import neighbor_counts
from quarry.operators.overlap_join import overlapping_pairs
from quarry.session import materialized, read_table, run_dir
from quarry.sources import shapefile
from quarry.sources.points import decimal_points, located_points, scan_lines

RADIUS = 2.0


# --------------------------------------------------------------------------- building blocks


def parse_zones(zones: DataFrame) -> DataFrame:
    """zone_id, zone_name, kind, rings, polygons, vertices; all four NULL for invalid WKT."""
    keep = ["zone_id", "zone_name"]
    staged = computed_once(zones, [*keep, "wkt"], {"__st": wkt_structure(F.col("wkt"))})
    kind = F.when(wkt_keyword_ok(F.col("wkt")), wkt_kind(F.col("__st")))
    staged = computed_once(staged, [*keep, "wkt", "__st"], {"__kind": kind})
    staged = computed_once(
        staged, [*keep, "__st", "__kind"], {"__rings": F.when(F.col("__kind").isNotNull(), wkt_rings(F.col("wkt")))}
    )
    ok = F.col("__kind").isNotNull() & F.coalesce(rings_valid(F.col("__kind"), F.col("__rings")), F.lit(False))
    staged = computed_once(staged, [*keep, "__st", "__kind", "__rings"], {"__ok": ok})
    return staged.select(
        *keep,
        F.when(F.col("__ok"), F.col("__kind")).alias("kind"),
        F.when(F.col("__ok"), F.col("__rings")).alias("rings"),
        F.when(F.col("__ok"), polygon_count(F.col("__kind"), F.col("__st"))).alias("polygons"),
        F.when(F.col("__ok"), vertex_count(F.col("__rings"))).alias("vertices"),
    )


def zone_polygons(parsed: DataFrame) -> DataFrame:
    """Zones whose geometry can contain points (polygons and multipolygons)."""
    return parsed.where(F.col("kind").isin("POLYGON", "MULTIPOLYGON")).select("zone_id", "rings")


def points_of(lines: DataFrame) -> DataFrame:
    return located_points(decimal_points(scan_lines(lines)))


def envelope_of(points: DataFrame) -> DataFrame:
    """One row: min/max of x and y and the closed envelope ring; all NULL without points."""
    agg = points.agg(F.min("x").alias("min_x"), F.min("y").alias("min_y"), F.max("x").alias("max_x"), F.max("y").alias("max_y"))
    return agg.select(
        "min_x", "min_y", "max_x", "max_y",
        envelope_ring(F.col("min_x"), F.col("min_y"), F.col("max_x"), F.col("max_y")).alias("envelope"),
    )


def point_pairs(points: DataFrame, radius: float = RADIUS) -> DataFrame:
    pairs = distance_join(points, points, ["file_name", "line_no"], ["file_name", "line_no"], radius)
    return pairs.select(
        F.col("l_file_name").alias("left_file"), F.col("l_line_no").alias("left_line"),
        F.col("r_file_name").alias("right_file"), F.col("r_line_no").alias("right_line"), "distance",
    )


def zone_containment(zones: DataFrame, points: DataFrame, cell_size: float | None = None) -> DataFrame:
    joined = contains_join(zone_polygons(parse_zones(zones)), points, ["zone_id"], ["file_name", "line_no"], cell_size)
    return joined.select("zone_id", "file_name", "line_no", "x", "y")


def shape_records(files: DataFrame) -> DataFrame:
    return shapefile.records(shapefile.decode(files))


def shape_polygons(records: DataFrame) -> DataFrame:
    return records.where((F.col("folder") == "polygons") & (F.col("kind") == "POLYGON")).select(
        F.col("file_name").alias("polygon_file"), F.col("record_number").alias("polygon_record"), "rings"
    )


def shape_points(records: DataFrame) -> DataFrame:
    pt = F.get(F.get(F.col("rings"), 0), 0)
    return records.where((F.col("folder") == "points") & (F.col("kind") == "POINT")).select(
        "file_name", "record_number", pt["x"].alias("x"), pt["y"].alias("y")
    )


# --------------------------------------------------------------------------- jobs with outputs


def run_distance_join(lines: DataFrame, radius: float, out_dir: str) -> int:
    """Read point lines as positional strings, cast through Decimal(24,20), write every
    close ordered pair under ``out_dir``/pairs and return the pair count."""
    pairs = point_pairs(materialized(lines.sparkSession, points_of(lines), "points"), radius)
    path = os.path.join(out_dir, "pairs")
    pairs.write.mode("overwrite").parquet(path)
    return lines.sparkSession.read.parquet(path).count()


def run_envelope(lines: DataFrame, out_dir: str) -> DataFrame:
    env = envelope_of(points_of(lines))
    path = os.path.join(out_dir, "envelope")
    env.write.mode("overwrite").parquet(path)
    return lines.sparkSession.read.parquet(path)


def run_shapefile_decode(files: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Decode all files once into ``out_dir``/decoded; return (records, problem reports)."""
    path = os.path.join(out_dir, "decoded")
    shapefile.decode(files).write.mode("overwrite").parquet(path)
    stored = files.sparkSession.read.parquet(path)
    problems = os.path.join(out_dir, "problems")
    shapefile.problems(stored).write.mode("overwrite").parquet(problems)
    return shapefile.records(stored), files.sparkSession.read.parquet(problems)


def run_shapefile_join(files: DataFrame, out_dir: str) -> int:
    """Decode both folders, join every point to each polygon strictly containing it,
    write the pairs under ``out_dir``/pairs and return their count."""
    records, _ = run_shapefile_decode(files, out_dir)
    pairs = shapefile_containment(records)
    path = os.path.join(out_dir, "pairs")
    pairs.write.mode("overwrite").parquet(path)
    return files.sparkSession.read.parquet(path).count()


def shapefile_containment(records: DataFrame) -> DataFrame:
    pts = shape_points(records).select(
        F.col("file_name").alias("point_file"), F.col("record_number").alias("point_record"), "x", "y"
    )
    joined = contains_join(shape_polygons(records), pts, ["polygon_file", "polygon_record"], ["point_file", "point_record"])
    return joined.select("polygon_file", "polygon_record", "point_file", "point_record", "x", "y")


# --------------------------------------------------------------------------- table-level jobs


def _lines(spark, tables_dir):
    return read_table(spark, tables_dir, "point_lines")


def _points(spark, tables_dir):
    return points_of(_lines(spark, tables_dir))


def _points_once(spark, tables_dir):
    """Parsed points written once, for jobs that read them several times (both sides
    of a self-join plus the hot-cell count)."""
    return materialized(spark, _points(spark, tables_dir), "points")


def scan_point_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_lines(_lines(spark, tables_dir))


def point_decimal_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decimal_points(scan_lines(_lines(spark, tables_dir)))


def point_csv_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_envelope(_lines(spark, tables_dir), run_dir(spark, "point_csv_envelope"))


def point_csv_distance_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "point_csv_distance_join")
    run_distance_join(_lines(spark, tables_dir), RADIUS, out)
    return spark.read.parquet(os.path.join(out, "pairs"))


def point_neighbor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neighbor_counts(_points_once(spark, tables_dir), ["file_name", "line_no"], RADIUS)


def parse_zone_wkt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_zones(read_table(spark, tables_dir, "zone_wkt"))


def zone_point_containment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_containment(read_table(spark, tables_dir, "zone_wkt"), _points_once(spark, tables_dir))


def zone_point_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points strictly inside each zone that has a geometry, 0 when there are none.

    Pairs are counted per zone before the join back to the zone list.
    """
    zones = read_table(spark, tables_dir, "zone_wkt")
    counts = zone_containment(zones, _points_once(spark, tables_dir)).groupBy("zone_id").agg(F.count(F.lit(1)).alias("points"))
    named = parse_zones(zones).where(F.col("kind").isNotNull()).select("zone_id", "zone_name")
    return named.join(counts, "zone_id", "left").select(
        "zone_id", "zone_name", F.coalesce(F.col("points"), F.lit(0)).cast("long").alias("points")
    )


def points_outside_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = _points_once(spark, tables_dir)
    inside = zone_containment(read_table(spark, tables_dir, "zone_wkt"), points).select("file_name", "line_no")
    return points.join(inside, ["file_name", "line_no"], "left_anti")


def zone_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounding rectangle of every zone that has a geometry."""
    parsed = parse_zones(read_table(spark, tables_dir, "zone_wkt"))
    minx, miny, maxx, maxy = bbox(F.col("rings"))
    boxed = computed_once(parsed, ["zone_id"], {"min_x": minx, "min_y": miny, "max_x": maxx, "max_y": maxy})
    return boxed.where(F.col("min_x").isNotNull())


def decode_shapefiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each record of all shapefiles; damaged files are reported apart."""
    return run_shapefile_decode(read_table(spark, tables_dir, "shape_files"), run_dir(spark, "decode_shapefiles"))[0]


def shapefile_to_wkt(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = shape_records(read_table(spark, tables_dir, "shape_files"))
    return recs.select("file_name", "folder", "record_number", "kind", to_wkt(F.col("kind"), F.col("rings")).alias("wkt"))


def shapefile_zone_point_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "shapefile_zone_point_join")
    run_shapefile_join(read_table(spark, tables_dir, "shape_files"), out)
    return spark.read.parquet(os.path.join(out, "pairs"))


def shapefile_point_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return envelope_of(shape_points(shape_records(read_table(spark, tables_dir, "shape_files"))))


def csv_points_near_sites(spark: SparkSession, tables_dir: str, radius: float = RADIUS) -> DataFrame:
    sites = shape_points(shape_records(read_table(spark, tables_dir, "shape_files")))
    pairs = distance_join(_points_once(spark, tables_dir), sites, ["file_name", "line_no"], ["file_name", "record_number"], radius)
    return pairs.select(
        F.col("l_file_name").alias("file_name"), F.col("l_line_no").alias("line_no"),
        F.col("r_file_name").alias("site_file"), F.col("r_record_number").alias("site_record"), "distance",
    )


def nearest_site_per_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest shapefile site of every CSV point, however far away."""
    sites = shape_points(shape_records(read_table(spark, tables_dir, "shape_files"))).select(
        F.col("file_name").alias("site_file"), F.col("record_number").alias("site_record"), "x", "y"
    )
    return nearest_join(_points_once(spark, tables_dir), sites, ["file_name", "line_no"], ["site_file", "site_record"])


def overlapping_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pairs of zones that overlap or touch, so that points counted in several zones can be explained."""
    zones = parse_zones(read_table(spark, tables_dir, "zone_wkt")).where("kind IS NOT NULL")
    return overlapping_pairs(zones, "zone_id").select(F.col("a").alias("zone_a"), F.col("b").alias("zone_b"))


SPATIAL_SQL_FUNCTIONS = [
    "CREATE OR REPLACE TEMPORARY FUNCTION st_distance(ax DOUBLE, ay DOUBLE, bx DOUBLE, by DOUBLE) "
    "RETURNS DOUBLE RETURN hypot(ax - bx, ay - by)",
    "CREATE OR REPLACE TEMPORARY FUNCTION st_within_box(x DOUBLE, y DOUBLE, min_x DOUBLE, min_y DOUBLE, "
    "max_x DOUBLE, max_y DOUBLE) RETURNS BOOLEAN RETURN x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y",
]

DEFAULT_VIEW_QUERY = """
SELECT z.zone_id, z.zone_name, z.kind, z.vertices, COUNT(c.line_no) AS points_inside
FROM zones z LEFT JOIN zone_points c ON c.zone_id = z.zone_id
GROUP BY z.zone_id, z.zone_name, z.kind, z.vertices
"""


def register_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Name the parsed tables and spatial results as temporary views and register
    the spatial SQL functions, so callers can write plain SQL over them.

    Views: zones (parsed WKT), points (CSV points as doubles), shape_records
    (decoded shapefiles), zone_points (zone x point containment pairs) and
    shape_polygon_points (shapefile containment pairs).
    """
    for stmt in SPATIAL_SQL_FUNCTIONS:
        spark.sql(stmt)
    points = _points(spark, tables_dir)
    zones = read_table(spark, tables_dir, "zone_wkt")
    records = shape_records(read_table(spark, tables_dir, "shape_files"))
    views = {
        "zones": parse_zones(zones),
        "points": points,
        "shape_records": records,
        "zone_points": zone_containment(zones, points),
        "shape_polygon_points": shapefile_containment(records),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def sql_over_named_views(spark: SparkSession, tables_dir: str, query: str = DEFAULT_VIEW_QUERY) -> DataFrame:
    """Answer caller-written SQL over the registered spatial views."""
    register_views(spark, tables_dir)
    return spark.sql(query)
