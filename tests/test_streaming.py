"""Streaming jobs: restarts neither lose nor double-count input."""

import datetime as dt
import os

from pyspark.sql import functions as F

from quarry.plans import videos
from quarry.plans.incremental import on_time
from quarry.streaming.manifest import stream_manifest
from quarry.streaming.view_reports import REPORT_SCHEMA, stream_daily_views

D = dt.date
T = dt.datetime


def _write(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)


def test_stream_restart_counts_every_report_once(spark, scratch):
    source = os.path.join(scratch, "source")
    out = os.path.join(scratch, "out")
    first = [
        (1, 10, D(2026, 3, 1), "a", 5, T(2026, 3, 2, 1)),
        (2, 10, D(2026, 3, 1), "a", 7, T(2026, 3, 2, 2)),
        (3, 11, D(2026, 3, 1), "b", None, T(2026, 3, 2, 2)),
    ]
    second = [
        (2, 10, D(2026, 3, 1), "a", 7, T(2026, 3, 2, 2)),  # copy arriving in a later file
        (4, 10, D(2026, 3, 1), "a", 9, T(2026, 3, 8, 0)),  # too late: side output
        (5, 11, D(2026, 3, 2), "b", 1, T(2026, 3, 3, 0)),
    ]
    _write(spark, first, REPORT_SCHEMA, os.path.join(source, "part-00000"))
    got1 = {(r["video_id"], r["view_date"]): (r["views"], r["reports"]) for r in stream_daily_views(spark, os.path.join(source, "part-*"), out).collect()}
    assert got1 == {(10, D(2026, 3, 1)): (12, 2)}
    _write(spark, second, REPORT_SCHEMA, os.path.join(source, "part-00001"))
    got2 = {(r["video_id"], r["view_date"]): (r["views"], r["reports"]) for r in stream_daily_views(spark, os.path.join(source, "part-*"), out).collect()}
    assert got2 == {(10, D(2026, 3, 1)): (12, 2), (11, D(2026, 3, 2)): (1, 1)}
    # a third start with no new file changes nothing
    got3 = {(r["video_id"], r["view_date"]): (r["views"], r["reports"]) for r in stream_daily_views(spark, os.path.join(source, "part-*"), out).collect()}
    assert got3 == got2
    late = [r["report_id"] for r in spark.read.parquet(os.path.join(out, "store", "late")).collect()]
    assert late == [4]


def test_stream_equals_on_time_batch_ingest(spark, sf0001, scratch):
    reports = spark.read.parquet(f"{sf0001}/view_reports.parquet")
    source = os.path.join(scratch, "source")
    days = [r[0] for r in reports.select(F.to_date("received_at")).distinct().orderBy(1).collect()]
    for i, day in enumerate(days[:6]):
        reports.where(F.to_date("received_at") == F.lit(day)).coalesce(1).write.parquet(os.path.join(source, f"part-{i:05d}"))
    rest = reports.where(F.to_date("received_at") > F.lit(days[5]))
    rest.coalesce(1).write.parquet(os.path.join(source, "part-00006"))
    got = stream_daily_views(spark, os.path.join(source, "part-*"), os.path.join(scratch, "out"), files_per_batch=2)
    expected = videos.daily_views(reports.where(on_time()))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())


def test_manifest_stream_ingests_each_file_once(spark, scratch):
    # Passenger lines below are made up for the test.
    header = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
    schema = "file_name string, line_no bigint, line string"
    source = os.path.join(scratch, "source")
    out = os.path.join(scratch, "out")
    _write(spark, [("a.csv", 1, header), ("a.csv", 2, '1,1,1,"A, B",male,22,0,0,T,7.25,,S'), ("a.csv", 3, "bad")],
           schema, os.path.join(source, "part-00000"))
    assert stream_manifest(spark, os.path.join(source, "part-*"), out).count() == 1
    _write(spark, [("b.csv", 1, header), ("b.csv", 2, '2,0,3,"C, D",female,30,1,0,T,8.05,,Q')],
           schema, os.path.join(source, "part-00001"))
    got = sorted(r["PassengerId"] for r in stream_manifest(spark, os.path.join(source, "part-*"), out).collect())
    assert got == [1, 2]
    assert [r["line"] for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()] == ["bad"]


def test_zone_assignment_stream_restart_assigns_each_line_once(spark, scratch):
    from quarry.streaming.points import stream_zone_assignment

    zones = spark.createDataFrame(
        [(1, "square", "POLYGON ((0 0, 0 10, 10 10, 10 0, 0 0))"), (2, "right", "POLYGON ((5 0, 5 10, 20 10, 20 0, 5 0))")],
        "zone_id bigint, zone_name string, wkt string",
    )
    schema = "file_name string, line_no bigint, line string"
    source = os.path.join(scratch, "source")
    out = os.path.join(scratch, "out")
    _write(spark, [("p.csv", 1, "1,1"), ("p.csv", 2, "6,5"), ("p.csv", 3, "bad")], schema, os.path.join(source, "part-00000"))
    first = sorted(tuple(r) for r in stream_zone_assignment(spark, zones, os.path.join(source, "part-*"), out).collect())
    assert first == [(1, "p.csv", 1, 1.0, 1.0), (1, "p.csv", 2, 6.0, 5.0), (2, "p.csv", 2, 6.0, 5.0)]
    _write(spark, [("p.csv", 4, "15,5"), ("p.csv", 5, "5,5")], schema, os.path.join(source, "part-00001"))
    second = sorted(tuple(r) for r in stream_zone_assignment(spark, zones, os.path.join(source, "part-*"), out).collect())
    assert second == sorted(first + [(1, "p.csv", 5, 5.0, 5.0), (2, "p.csv", 4, 15.0, 5.0)])
    rejected = [r["line"] for r in spark.read.parquet(os.path.join(out, "rejected")).collect()]
    assert rejected == ["bad"]


def test_small_point_files_share_one_match_against_the_zones(spark, scratch):
    from quarry.streaming.points import stream_zone_assignment

    zones = spark.createDataFrame([(1, "z", "POLYGON ((0 0, 0 9, 9 9, 9 0, 0 0))")], "zone_id long, zone_name string, wkt string")
    lines = spark.range(1, 21).selectExpr("concat('f', id) AS file_name", "id AS line_no", "'3,4' AS line")
    lines.repartition(20, "file_name").write.option("maxRecordsPerFile", 1).parquet(os.path.join(scratch, "source"))
    rows = stream_zone_assignment(spark, zones, os.path.join(scratch, "source"), os.path.join(scratch, "out"))
    assert rows.count() == 20
    assert len([d for d in os.listdir(os.path.join(scratch, "out", "assigned")) if d.startswith("batch=")]) == 1
