"""Streaming assignment of points to zones.

Point lines arrive as Parquet files of (file_name, line_no, line) rows; the
zones are parsed once and fixed for the run. Each micro-batch is scanned and
cast like the batch jobs, joined to the zones with the grid containment join,
and written to ``assigned/batch=<id>``; lines that give no point go to
``rejected/batch=<id>``. Batch folders are overwritten, and the stream
checkpoint records the files read, so a restart assigns no line twice.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.grid_join import contains_join, default_cell_size, polygon_index
from quarry.plans.spatial import parse_zones, zone_polygons
from quarry.session import read_table, run_dir
from quarry.sources.points import decimal_points, located_points, scan_lines
from quarry.streaming.arrivals import arrival_files, batch_limit

LINE_SCHEMA = "file_name string, line_no bigint, line string"
ASSIGNED_SCHEMA = "zone_id bigint, file_name string, line_no bigint, x double, y double"


def stream_zone_assignment(
    spark: SparkSession, zones: DataFrame, source: str, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Assign the points of all files in ``source`` not read yet, and return every assignment under ``out_dir``.

    Each micro-batch is matched against all zones, which travel to the executors anew. So it takes
    256 MB of files, or ``files_per_batch`` files if that is given.
    """
    assigned = os.path.join(out_dir, "assigned")
    rejected = os.path.join(out_dir, "rejected")
    polygons = zone_polygons(parse_zones(zones))
    polygons.write.mode("overwrite").parquet(os.path.join(out_dir, "zones"))
    polygons = spark.read.parquet(os.path.join(out_dir, "zones"))
    cell = default_cell_size(polygon_index(polygons, ["zone_id"]))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        cast = decimal_points(scan_lines(batch))
        points = located_points(cast)
        rows = contains_join(polygons, points, ["zone_id"], ["file_name", "line_no"], cell, materialize=False)
        rows.select("zone_id", "file_name", "line_no", "x", "y").write.mode("overwrite").parquet(
            os.path.join(assigned, f"batch={batch_id}")
        )
        no_point = batch.join(points.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
        no_point.select("file_name", "line_no", "line").write.mode("overwrite").parquet(
            os.path.join(rejected, f"batch={batch_id}")
        )

    stream = spark.readStream.schema(LINE_SCHEMA).option(*batch_limit(files_per_batch)).parquet(source)
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    try:
        return spark.read.parquet(assigned).select("zone_id", "file_name", "line_no", "x", "y")
    except AnalysisException:
        return spark.createDataFrame([], ASSIGNED_SCHEMA)


def zone_assignment_from_stream(spark: SparkSession, tables_dir: str, lines_at_once: int = 1_000_000) -> DataFrame:
    """The zones around the table's points, whose lines stream in ``lines_at_once`` by ``lines_at_once`` of each file."""
    out = run_dir(spark, "stream_zone_assignment")
    arrival = F.concat_ws("-", "file_name", F.floor(F.col("line_no") / lines_at_once))
    source = arrival_files(read_table(spark, tables_dir, "point_lines"), arrival, os.path.join(out, "source"))
    return stream_zone_assignment(spark, read_table(spark, tables_dir, "zone_wkt"), source, os.path.join(out, "job"))
