"""Callers' own SQL statements over points and shapefile geometry, with their row counts.

Views: ``points`` (CSV points: file_name, line_no, x, y) and ``shapes`` (decoded shapefile
records: file_name, folder, record_number, kind, wkt). ``quarry.functions.sql_geometry``
lists the functions that statements can call.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import sql_geometry
from quarry.functions.geometry import to_wkt
from quarry.plans.spatial import points_of, shape_records
from quarry.session import materialized, read_table

#: Shapefile points strictly inside shapefile polygons. A point is tested against the piece of a polygon in its grid cell of side 50.
#: The rows are few bytes but much work, so their number of partitions is given: by size, Spark would leave them to a few tasks.
CONTAINS = """
WITH areas AS (
  SELECT file_name, record_number, st_geom_from_wkt(wkt) AS area FROM shapes WHERE folder = 'polygons' AND kind = 'POLYGON'
), sites AS (
  SELECT file_name, record_number, st_geom_from_wkt(wkt) AS site FROM shapes WHERE folder = 'points' AND kind = 'POINT'
), all_pieces AS (SELECT file_name, record_number, inline_outer(pieces) AS (cell, edges) FROM (SELECT *, st_pieces(area, 50) AS pieces FROM areas)),
all_cells AS (SELECT *, explode_outer(cells) AS cell FROM (SELECT *, st_cells(site, 50) AS cells FROM sites)),
area_pieces AS (SELECT /*+ REPARTITION(256, cell) */ * FROM all_pieces WHERE cell IS NOT NULL),
site_cells AS (SELECT /*+ REPARTITION(256, cell) */ * FROM all_cells WHERE cell IS NOT NULL)
SELECT a.file_name AS polygon_file, a.record_number AS polygon_record, s.file_name AS point_file, s.record_number AS point_record
FROM area_pieces a JOIN site_cells s ON a.cell = s.cell
WHERE st_contains(a.edges, s.site)
"""
#: CSV points less than 2 apart, each with itself and in both orders. One side is copied to the cells around it.
#: The outer form of explode keeps Spark from computing all cells a second time, to filter out rows without any.
DISTANCE = """
WITH located AS (SELECT file_name, line_no, st_point(x, y) AS p FROM points),
own AS (SELECT *, explode_outer(cells) AS cell FROM (SELECT *, st_cells(p, 2) AS cells FROM located)),
around AS (SELECT *, explode_outer(cells) AS cell FROM (SELECT *, st_cells_around(p, 2) AS cells FROM located))
SELECT a.file_name AS left_file, a.line_no AS left_line, b.file_name AS right_file, b.line_no AS right_line
FROM own a JOIN around b ON a.cell = b.cell
WHERE st_geom_distance(a.p, b.p) < 2
"""
#: The bounding rectangle of all CSV points.
ENVELOPE = """
WITH located AS (SELECT st_point(x, y) AS p FROM points)
SELECT st_envelope(min(st_min_x(p)), min(st_min_y(p)), max(st_max_x(p)), max(st_max_y(p))) AS envelope FROM located
"""
STATEMENTS = {"contains": CONTAINS, "distance": DISTANCE, "envelope": ENVELOPE}


def register_views(lines: DataFrame, files: DataFrame) -> None:
    """Register the functions and the two views; a view registered before under the same name is replaced."""
    spark = lines.sparkSession
    sql_geometry.register(spark)
    # One record can be much larger than others, and few files hold them all: writing and parsing their texts is spread by record.
    records = shape_records(files).repartition(4 * spark.sparkContext.defaultParallelism, "file_name", "record_number")
    shapes = records.select("file_name", "folder", "record_number", "kind", to_wkt(F.col("kind"), F.col("rings")).alias("wkt"))
    materialized(spark, points_of(lines), "points").createOrReplaceTempView("points")
    materialized(spark, shapes, "shapes").createOrReplaceTempView("shapes")


def row_counts(spark: SparkSession, statements: Mapping[str, str]) -> DataFrame:
    """``(statement, rows)``: how many rows each named SQL statement returns."""
    counts = [spark.sql(text).agg(F.count("*").alias("rows")).select(F.lit(name).alias("statement"), "rows") for name, text in statements.items()]
    out = counts[0]
    for count in counts[1:]:
        out = out.unionByName(count)
    return out


def spatial_sql_statements(spark: SparkSession, tables_dir: str, statements: Mapping[str, str] = STATEMENTS) -> DataFrame:
    """Row counts of the caller's ``statements`` over the tables' points and shapefiles."""
    register_views(read_table(spark, tables_dir, "point_lines"), read_table(spark, tables_dir, "shape_files"))
    return row_counts(spark, statements)
