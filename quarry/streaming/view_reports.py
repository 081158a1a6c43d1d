"""Streaming daily views and trend ratings from view report files.

Reports are read with Structured Streaming from a folder of Parquet files
(the declared schema, oldest files first). Each micro-batch goes through a
``foreachBatch`` upsert into a :class:`~quarry.plans.incremental.DailyViewsStore`
keyed by the micro-batch id: reports that arrive more than 72 hours after the
start of their day go to the ``late`` side output and are never counted,
invalid ones to ``quarantine``, and a report id is counted once even when its
copies come in different micro-batches. The stream's checkpoint records which
files were read, and the store records which batches were applied, so a
restart neither loses nor double-counts a report.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.incremental import DailyViewsStore
from quarry.plans.videos import trend_buckets
from quarry.session import read_table, run_dir
from quarry.streaming.arrivals import arrival_files

REPORT_SCHEMA = (
    "report_id bigint, video_id bigint, view_date date, collector string, views bigint, received_at timestamp_ntz"
)


def _run(spark: SparkSession, source: str, out_dir: str, on_batch, files_per_batch: int = 8) -> None:
    stream = spark.readStream.schema(REPORT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_daily_views(
    spark: SparkSession, source: str, out_dir: str, late_hours: int = 72, files_per_batch: int = 8
) -> DataFrame:
    """Run the stream over every file now in ``source`` (``files_per_batch`` files per
    micro-batch, oldest first); return the daily totals table."""
    store = DailyViewsStore(spark, os.path.join(out_dir, "store"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        store.apply(str(batch_id), batch, on_time_only=True, hours=late_hours)

    _run(spark, source, out_dir, on_batch, files_per_batch)
    return store.daily_views().select("video_id", "view_date", "views", "reports")


def stream_trend_buckets(
    spark: SparkSession, source: str, out_dir: str, late_hours: int = 72, files_per_batch: int = 8
) -> DataFrame:
    """As :func:`stream_daily_views`, and after every micro-batch the ratings table
    (``out_dir``/ratings) is rewritten from the current daily totals."""
    store = DailyViewsStore(spark, os.path.join(out_dir, "store"))
    ratings = os.path.join(out_dir, "ratings")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        store.apply(str(batch_id), batch, on_time_only=True, hours=late_hours)
        daily = store.daily_views()
        buckets = trend_buckets(daily).select("video_id", "mean_views", "count_start", "count_end", "i_trend", "rating")
        buckets.withColumn("as_of_batch", F.lit(batch_id)).write.mode("overwrite").parquet(ratings)

    _run(spark, source, out_dir, on_batch, files_per_batch)
    return spark.read.parquet(ratings).drop("as_of_batch")


def _by_arrival(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """The raw reports as files by the day on which they arrived."""
    return arrival_files(read_table(spark, tables_dir, "view_reports"), F.to_date("received_at"), os.path.join(out_dir, "source"))


def daily_views_from_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily views of the on-time reports, kept up to date while the table's reports stream in."""
    out = run_dir(spark, "stream_daily_views")
    return stream_daily_views(spark, _by_arrival(spark, tables_dir, out), os.path.join(out, "job"))


def trend_buckets_from_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend ratings, kept up to date while the table's reports stream in."""
    out = run_dir(spark, "stream_trend_buckets")
    return stream_trend_buckets(spark, _by_arrival(spark, tables_dir, out), os.path.join(out, "job"))
