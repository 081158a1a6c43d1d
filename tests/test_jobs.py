"""Jobs that keep tables: versions, upserts and restarts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from quarry.plans import passengers, videos
from quarry.sources.versioned import VersionedTable

T = dt.datetime


def test_versioned_table_ignores_incomplete_versions(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "t"))
    assert table.current() is None
    table.commit(spark.range(3))
    os.makedirs(os.path.join(scratch, "t", "v=00002"))  # a version whose writer stopped: no _SUCCESS
    assert table.versions() == [1]
    table.commit(spark.range(5))
    assert table.versions() == [1, 2] and table.current().count() == 5


def test_view_report_ingest_is_repeatable(spark, sf0001, scratch):
    path = f"{sf0001}/view_reports.parquet"
    first = sorted(tuple(r) for r in videos.run_view_report_ingest(spark, path, scratch).collect())
    second = sorted(tuple(r) for r in videos.run_view_report_ingest(spark, path, scratch).collect())
    assert first == second
    assert len(first) == videos.daily_views(spark.read.parquet(path)).count()


def test_manifest_ingest_skips_ingested_files(spark, sf0001, scratch):
    lines = spark.read.parquet(f"{sf0001}/manifest_lines.parquet")
    once = passengers.run_manifest_ingest(lines, scratch).count()
    assert once == passengers.parse_manifest(lines).count()
    extra = lines.where(F.col("file_name") == F.col("file_name")).withColumn("file_name", F.lit("manifest/late-file.csv"))
    again = passengers.run_manifest_ingest(lines.unionByName(extra), scratch).count()
    assert again == 2 * once


def test_spatial_jobs_write_and_count(spark, sf0001, scratch):
    from quarry.plans import spatial

    lines = spark.read.parquet(f"{sf0001}/point_lines.parquet")
    n = spatial.run_distance_join(lines, 2.0, os.path.join(scratch, "pairs"))
    assert n == spatial.point_pairs(spatial.points_of(lines)).count()
    env = spatial.run_envelope(lines, os.path.join(scratch, "env")).first()
    assert env["min_x"] <= env["max_x"]
    files = spark.read.parquet(f"{sf0001}/shape_files.parquet")
    records, problems = spatial.run_shapefile_decode(files, os.path.join(scratch, "shapes"))
    assert records.count() > 0 and problems.where(F.col("file_name").isNull()).count() == 0
    joined = spatial.run_shapefile_join(files, os.path.join(scratch, "join"))
    assert joined == spatial.shapefile_containment(spatial.shape_records(files)).count()
