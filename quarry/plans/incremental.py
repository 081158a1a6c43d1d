"""Incremental maintenance of the daily views table.

Reports are applied batch by batch as upserts. The store keeps four tables
under its folder, all Parquet:

    counted/   every counted report (report_id, video_id, view_date, views,
               received_at, batch), partitioned by view_date
    subtotals/ what each batch adds to a video's day, partitioned by batch and view_date
    daily/     video_id, view_date, views, reports, last_received_at,
               partitioned by view_date
    applied/   the ids of applied batches

Applying a batch: drop invalid reports, drop report ids already counted (their
copies share the view_date, so only those partitions are read), append the
rest to ``counted`` tagged with the batch id, write their subtotals, add up
the subtotals of the view dates that the batch touched into their ``daily``
partitions (dynamic partition overwrite), then record the batch id. A re-run of an
applied batch is skipped; a batch interrupted half way is completed by its
re-run, which finds the same reports to count and replaces the batch's subtotals.

Late reports touch many days with few rows each. Their ids go to all tasks, so
the ids counted before on those days are read but never shuffled.
"""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.videos import quarantined_reports, valid_report
from quarry.session import read_table, run_dir

PART_ROWS = 500_000
FEW_REPORTS = 1_000_000  # so many report ids of a batch are sent to every task


def on_time(received_col: str = "received_at", date_col: str = "view_date", hours: int = 72):
    """A report is on time when it arrives at most ``hours`` after the start of its day."""
    start = F.col(date_col).cast("timestamp_ntz")
    return F.col(received_col).cast("timestamp_ntz") <= F.timestamp_add("HOUR", F.lit(hours), start)


def by_day(rows: DataFrame, key: str, day_rows: float) -> DataFrame:
    """Rows spread by day and ``part``, so that a day of ``day_rows`` rows is written as few files but not by one task."""
    part = F.pmod(F.xxhash64(key), F.lit(math.ceil(day_rows / PART_ROWS) or 1))
    return rows.withColumn("part", part).repartition("view_date", "part")


class DailyViewsStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.counted = os.path.join(root, "counted")
        self.subtotals = os.path.join(root, "subtotals")
        self.daily = os.path.join(root, "daily")
        self.applied = os.path.join(root, "applied")
        self.quarantine = os.path.join(root, "quarantine")
        self.late = os.path.join(root, "late")
        self._applied: set[str] | None = None

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:
            return None

    def applied_batches(self) -> set[str]:
        if self._applied is None:
            log = self._read(self.applied)
            self._applied = set() if log is None else {r["batch"] for r in log.select("batch").distinct().collect()}
        return self._applied

    def apply(self, batch: str, reports: DataFrame, on_time_only: bool = False, hours: int = 72) -> bool:
        """Upsert one batch of raw reports; returns False when it was applied before."""
        if batch in self.applied_batches():
            return False
        self._apply(batch, reports, on_time_only, hours)
        self.spark.createDataFrame([(batch,)], "batch string").coalesce(1).write.mode("append").parquet(self.applied)
        self._applied.add(batch)
        return True

    def _apply(self, batch: str, reports: DataFrame, on_time_only: bool, hours: int) -> None:
        batch_path = f"batch={batch}"
        quarantined_reports(reports).write.mode("overwrite").parquet(os.path.join(self.quarantine, batch_path))
        candidates = reports.where(valid_report())
        if on_time_only:
            late = reports.where(~on_time(hours=hours)).select("report_id", "video_id", "view_date", "views", "received_at")
            late.write.mode("overwrite").parquet(os.path.join(self.late, batch_path))
            candidates = candidates.where(on_time(hours=hours))
        candidates = candidates.select("report_id", "video_id", "view_date", "views", "received_at").dropDuplicates(["report_id"])
        candidates = candidates.persist()
        try:
            self._count(batch, candidates)
        finally:
            candidates.unpersist()

    def _count(self, batch: str, candidates: DataFrame) -> None:
        # A re-run of a batch sees the same input, hence the same dates.
        sizes = {r["view_date"]: r["count"] for r in candidates.groupBy("view_date").count().collect()}
        if not sizes:
            return
        counted = self._read(self.counted)
        if counted is not None:
            candidates = candidates.join(self._repeated(counted.where(F.col("batch") != batch), candidates, sizes), "report_id", "left_anti")
        largest = max(sizes.values())
        by_day(candidates.withColumn("batch", F.lit(batch)), "report_id", largest).drop("part").write.mode("append").partitionBy("view_date").parquet(self.counted)
        added = candidates.groupBy("video_id", "view_date").agg(
            F.sum("views").cast("long").alias("views"), F.count(F.lit(1)).alias("reports"), F.max("received_at").alias("last_received_at")
        )
        by_day(added, "video_id", largest).drop("part").write.mode("overwrite").partitionBy("view_date").parquet(os.path.join(self.subtotals, f"batch={batch}"))
        self._refresh_daily(list(sizes))

    def _repeated(self, counted: DataFrame, candidates: DataFrame, sizes: dict[dt.date, int]) -> DataFrame:
        """Ids of ``candidates`` that are among the ``counted`` reports of the same days."""
        few, total = [], 0
        for date in sorted(sizes, key=sizes.get):
            total += sizes[date]
            if total <= FEW_REPORTS:
                few.append(date)
        many = [date for date in sizes if date not in few]
        late = F.broadcast(candidates.where(F.col("view_date").isin(few)).select("report_id"))
        found = counted.where(F.col("view_date").isin(few)).select("report_id").join(late, "report_id", "left_semi")
        if many:
            found = found.unionByName(counted.where(F.col("view_date").isin(many)).select("report_id"))
        return found

    def _refresh_daily(self, dates) -> None:
        rows = self.spark.read.parquet(self.subtotals).where(F.col("view_date").isin(dates))
        spread = by_day(rows, "video_id", rows.count() / len(dates))
        daily = spread.groupBy("view_date", "part", "video_id").agg(
            F.sum("views").cast("long").alias("views"),
            F.sum("reports").alias("reports"),
            F.max("last_received_at").alias("last_received_at"),
        )
        (
            daily.drop("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("view_date").parquet(self.daily)
        )

    def daily_views(self) -> DataFrame:
        daily = self._read(self.daily)
        if daily is None:
            return self.spark.createDataFrame(
                [], "video_id bigint, view_date date, views bigint, reports bigint, last_received_at timestamp_ntz"
            )
        return daily.select("video_id", F.col("view_date").cast("date").alias("view_date"), "views", "reports", "last_received_at")


def merge_in_arrival_order(reports: DataFrame, root: str) -> DataFrame:
    """Apply reports batch by batch, one batch per calendar day of received_at, ascending.

    Batches already recorded under ``root`` are skipped, so a stopped run
    resumes at the first unapplied batch.
    """
    spark = reports.sparkSession
    store = DailyViewsStore(spark, root)
    # Written by day of arrival once, so that no batch reads the other batches' reports.
    arrived = run_dir(spark, "arrived_reports")
    dated = reports.withColumn("arrival_day", F.to_date("received_at"))
    dated.hint("rebalance", "arrival_day").write.partitionBy("arrival_day").parquet(arrived)
    batches = spark.read.schema(dated.schema).parquet(arrived)
    for row in batches.select("arrival_day").distinct().orderBy("arrival_day").collect():
        day = row["arrival_day"]
        store.apply(day.isoformat(), batches.where(F.col("arrival_day") == day).drop("arrival_day"))
    return store.daily_views()


def merge_late_view_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily views maintained by upserting arrival-day batches in order."""
    reports = read_table(spark, tables_dir, "view_reports")
    return merge_in_arrival_order(reports, run_dir(spark, "merge_late_view_reports"))
