"""Batch-by-batch upserts of view reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.plans import incremental, videos
from quarry.plans.incremental import DailyViewsStore, merge_in_arrival_order

D = dt.date
T = dt.datetime
REPORTS = "report_id bigint, video_id bigint, view_date date, collector string, views bigint, received_at timestamp_ntz"


def test_upserts_are_idempotent_and_count_copies_once(spark, scratch):
    store = DailyViewsStore(spark, scratch)
    first = spark.createDataFrame([(1, 10, D(2026, 3, 1), "a", 5, T(2026, 3, 2)), (2, 10, D(2026, 3, 1), "a", -1, T(2026, 3, 2))], REPORTS)
    second = spark.createDataFrame(
        [(1, 10, D(2026, 3, 1), "a", 5, T(2026, 3, 2)),  # copy of report 1, arriving in a later batch
         (3, 10, D(2026, 3, 1), "b", 7, T(2026, 3, 8)),  # late report for an earlier day
         (4, 11, D(2026, 3, 2), "b", 1, T(2026, 3, 3))],
        REPORTS,
    )
    assert store.apply("b1", first)
    assert store.apply("b2", second)
    assert not store.apply("b2", second)
    got = sorted((r["video_id"], r["view_date"], r["views"], r["reports"]) for r in store.daily_views().collect())
    assert got == [(10, D(2026, 3, 1), 12, 2), (11, D(2026, 3, 2), 1, 1)]
    last = {r["video_id"]: r["last_received_at"] for r in store.daily_views().collect()}
    assert last[10] == T(2026, 3, 8)


def test_on_time_rule_sends_late_reports_aside(spark, scratch):
    store = DailyViewsStore(spark, scratch)
    batch = spark.createDataFrame(
        [(1, 10, D(2026, 3, 1), "a", 5, T(2026, 3, 4, 0, 0, 0)),  # exactly 72 hours: on time
         (2, 10, D(2026, 3, 1), "a", 6, T(2026, 3, 4, 0, 0, 1))],  # one second later: late
        REPORTS,
    )
    store.apply("0", batch, on_time_only=True)
    assert [r["views"] for r in store.daily_views().collect()] == [5]
    assert [r["report_id"] for r in spark.read.parquet(store.late).collect()] == [2]


def test_merge_in_arrival_order_equals_batch_ingest(spark, sf0001, scratch):
    reports = spark.read.parquet(f"{sf0001}/view_reports.parquet")
    merged = merge_in_arrival_order(reports, scratch).select("video_id", "view_date", "views", "reports")
    expected = sorted(tuple(r) for r in videos.daily_views(reports).collect())
    assert sorted(tuple(r) for r in merged.collect()) == expected
    again = merge_in_arrival_order(reports, scratch)
    assert again.count() == len(expected)
    assert again.where(F.col("last_received_at").isNull()).count() == 0


def test_late_reports_do_not_shuffle_the_days_they_belong_to(spark, scratch):
    store = DailyViewsStore(spark, scratch)
    day, arrival = F.lit(D(2026, 3, 1)), F.lit(T(2026, 3, 2)).cast("timestamp_ntz")
    reports = spark.range(3000).select(
        F.col("id").alias("report_id"), (F.col("id") % 7).alias("video_id"), day.alias("view_date"), F.lit("a").alias("collector"),
        F.lit(1).cast("long").alias("views"), arrival.alias("received_at"),
    )
    store.apply("b1", reports)
    late = reports.where("report_id < 3").unionByName(reports.where("report_id < 2").withColumn("report_id", F.col("report_id") + 5000))
    counted = spark.read.parquet(store.counted)
    plan = store._repeated(counted, late, {D(2026, 3, 1): 5})._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    store.apply("b2", late)
    assert spark.read.parquet(store.subtotals).count() == 9  # seven videos, then two of them again
    assert sum(r["reports"] for r in store.daily_views().collect()) == 3002


def test_large_and_small_days_of_a_batch_find_their_copies(spark, scratch, monkeypatch):
    monkeypatch.setattr(incremental, "FEW_REPORTS", 1)
    store = DailyViewsStore(spark, scratch)
    rows = [(k, 10, D(2026, 3, 1 + (k > 3)), "a", 2, T(2026, 3, 4)) for k in range(5)]
    store.apply("b1", spark.createDataFrame([rows[0], rows[4]], REPORTS))
    store.apply("b2", spark.createDataFrame(rows, REPORTS))
    assert sorted((r["view_date"].day, r["views"], r["reports"]) for r in store.daily_views().collect()) == [(1, 8, 4), (2, 2, 1)]


def test_an_interrupted_batch_is_completed_by_its_next_run(spark, scratch, monkeypatch):
    first = spark.createDataFrame([(1, 10, D(2026, 3, 1), "a", 5, T(2026, 3, 2))], REPORTS)
    second = spark.createDataFrame([(2, 10, D(2026, 3, 1), "a", 7, T(2026, 3, 3)), (1, 10, D(2026, 3, 1), "a", 5, T(2026, 3, 2))], REPORTS)
    store = DailyViewsStore(spark, scratch)
    store.apply("b1", first)

    def stop(self, dates):
        raise InterruptedError

    with monkeypatch.context() as broken:
        broken.setattr(DailyViewsStore, "_refresh_daily", stop)
        with pytest.raises(InterruptedError):
            store.apply("b2", second)
    assert DailyViewsStore(spark, scratch).apply("b2", second)
    assert [(r["views"], r["reports"]) for r in store.daily_views().collect()] == [(12, 2)]
