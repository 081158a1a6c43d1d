"""Video views: ingest, profiling and trend buckets.

Raw inputs are ``view_reports`` (partial daily counts from edge collectors,
re-sent and late reports included) and ``video_catalog`` (versions of each
video's descriptive record). The jobs turn them into a validated daily views
table and a current catalog, profile both, and rate every video 3 (hot), 2
(stable and popular) or 1 (everything else) from its trend:

    lo, hi      = first and last day of the daily views table
    mean_views  = bround(mean of the video's daily views)
    count_start = bround(mean over lo .. lo + 2)
    count_end   = bround(mean over hi - 2 .. hi)
    i_trend     = count_start / count_end        (NULL when count_end is 0)
    median      = lower median of daily views over all video-days
    rating      = 3 if i_trend < 0.5 and mean_views > median
                  2 if 0.5 <= i_trend < 1.25 and mean_views > median
                  1 otherwise (a NULL i_trend included)

A missing day is skipped, not counted as zero.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.order_stats import approx_quantiles, exact_order_statistics, prefix_lower_medians
from quarry.operators.stats import describe, filled_counts, null_counts
from quarry.session import materialized, read_table, run_dir

LANGUAGES = ["English", "Chinese", "Spanish", "French", "Other"]  # canonical video languages
QUALITIES = ["240p", "360p", "480p", "720p", "1080p"]  # accepted video qualities

HOT = 3
STABLE = 2
OTHER = 1
MOST_REPORTED_VIDEO = 999999937


def _strip(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


# --------------------------------------------------------------------------- ingest


def valid_report(views_col="views"):
    """A report counts when its views are known and not negative."""
    return F.col(views_col).isNotNull() & (F.col(views_col) >= 0)


def daily_views(reports: DataFrame) -> DataFrame:
    """One row per (video_id, view_date) with at least one valid report.

    Re-sent copies share a report_id and are whole-row copies, so a report is
    kept once by de-duplicating on report_id (a shuffle on a uniform key, with
    map-side de-duplication); the daily sums then aggregate partially before
    their own shuffle, so a video with very many reports never lands whole in
    one task.
    """
    distinct_valid = (
        reports.where(valid_report())
        .select("report_id", "video_id", "view_date", "views")
        .dropDuplicates(["report_id"])
    )
    return distinct_valid.groupBy("video_id", "view_date").agg(
        F.sum("views").cast("long").alias("views"),
        F.count(F.lit(1)).alias("reports"),
    )


def quarantined_reports(reports: DataFrame) -> DataFrame:
    """Invalid reports, once per report_id, with the reason they were left out."""
    return (
        reports.where(~valid_report())
        .select("report_id", "video_id", "view_date", "collector", "views", "received_at")
        .dropDuplicates(["report_id"])
        .withColumn(
            "reason",
            F.when(F.col("views").isNull(), F.lit("null views")).otherwise(F.lit("negative views")),
        )
    )


def canonical_language(c):
    """English, Chinese, Spanish, French or Other, ignoring case and surrounding space."""
    key = F.lower(_strip(c))
    expr = F.lit(None).cast("string")
    for name in reversed(LANGUAGES):
        expr = F.when(key == name.lower(), F.lit(name)).otherwise(expr)
    return expr


def canonical_quality(c):
    """One of 240p .. 1080p after trimming and lower-casing, else NULL."""
    key = F.lower(_strip(c))
    return F.when(key.isin(*QUALITIES), key)


def latest_versions(catalog: DataFrame) -> DataFrame:
    """The version with the greatest updated_at per video_id (equal rows are copies)."""
    cols = [c for c in catalog.columns if c not in ("video_id", "updated_at")]
    latest = catalog.groupBy("video_id").agg(
        F.max_by(F.struct(*cols, "updated_at"), "updated_at").alias("v")
    )
    return latest.select("video_id", *[F.col(f"v.{c}").alias(c) for c in cols], F.col("v.updated_at").alias("updated_at"))


def current_catalog(catalog: DataFrame) -> DataFrame:
    """The current video dimension: latest version per video, canonical values."""
    latest = latest_versions(catalog)
    return latest.select(
        "video_id",
        "title",
        F.when(F.col("video_length") > 0, F.col("video_length")).cast("int").alias("video_length"),
        canonical_language(F.col("video_language")).alias("video_language"),
        F.col("video_upload_date").cast("date").alias("video_upload_date"),
        canonical_quality(F.col("video_quality")).alias("video_quality"),
        "updated_at",
    )


def quarantined_catalog_values(catalog: DataFrame) -> DataFrame:
    """Current rows whose non-NULL language or quality was not recognised, with the raw value."""
    latest = latest_versions(catalog)
    bad_lang = latest.where(F.col("video_language").isNotNull() & canonical_language(F.col("video_language")).isNull())
    bad_q = latest.where(F.col("video_quality").isNotNull() & canonical_quality(F.col("video_quality")).isNull())
    return bad_lang.select(
        "video_id", F.lit("video_language").alias("column_name"), F.col("video_language").alias("raw_value"), "updated_at"
    ).unionByName(
        bad_q.select("video_id", F.lit("video_quality").alias("column_name"), F.col("video_quality").alias("raw_value"), "updated_at")
    )


def with_features(daily: DataFrame, catalog_now: DataFrame) -> DataFrame:
    """Daily views plus the constant global user and current features (NULL without a catalog row).

    The catalog has one row per video, so the left join never adds rows.
    """
    feats = catalog_now.select("video_id", "video_length", "video_language", "video_upload_date", "video_quality")
    return daily.join(feats, "video_id", "left").select(
        "video_id",
        "view_date",
        "views",
        F.lit(1).cast("int").alias("user_id"),
        "video_length",
        "video_language",
        "video_upload_date",
        "video_quality",
    )


REPORT_SCHEMA = (
    "report_id bigint, video_id bigint, view_date date, collector string, views bigint, received_at timestamp_ntz"
)
CATALOG_SCHEMA = (
    "video_id bigint, title string, video_length int, video_language string, video_upload_date date, "
    "video_quality string, updated_at timestamp_ntz"
)


def run_view_report_ingest(spark: SparkSession, reports_path: str, out_dir: str) -> DataFrame:
    """Read reports with their declared schema, write the quarantine and the daily views
    table partitioned by view_date as new versions under ``out_dir``.

    Every run recomputes from the reports and commits a complete new version, so a
    run that stops half way leaves the previous version current and its re-run
    counts each report exactly once.
    """
    from quarry.sources.versioned import VersionedTable

    reports = spark.read.schema(REPORT_SCHEMA).parquet(reports_path)
    VersionedTable(spark, f"{out_dir}/quarantine").commit(quarantined_reports(reports))
    return VersionedTable(spark, f"{out_dir}/daily_views").commit(daily_views(reports), ["view_date"])


def run_catalog_upsert(spark: SparkSession, new_versions: DataFrame, out_dir: str) -> DataFrame:
    """Merge new raw catalog rows into the kept raw-latest table (latest updated_at per
    video wins), then write the current canonical catalog and its quarantine.
    Returns the current catalog."""
    from quarry.sources.versioned import VersionedTable

    raw = VersionedTable(spark, f"{out_dir}/catalog_latest_raw")
    kept = raw.current()
    merged = latest_versions(new_versions if kept is None else kept.unionByName(new_versions))
    stored = raw.commit(merged)
    VersionedTable(spark, f"{out_dir}/catalog_quarantine").commit(quarantined_catalog_values(stored))
    return VersionedTable(spark, f"{out_dir}/catalog").commit(current_catalog(stored))


# --------------------------------------------------------------------------- trend buckets


def date_bounds(daily: DataFrame, date_col: str = "view_date") -> tuple[dt.date | None, dt.date | None]:
    """First and last day of the table (one small global aggregate)."""
    row = daily.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).first()
    return row["lo"], row["hi"]


def lower_median(daily: DataFrame, value_col: str = "views"):
    """Exact lower median: the value at ascending position ceil(n / 2)."""
    return exact_order_statistics(daily, value_col, [0.5]).first()["q0"]


def _indicator_aggs(lo, hi, span: int, date_col: str, value_col: str):
    """Unrounded means over all days, the first ``span`` days and the last ``span`` days."""
    d, v = F.col(date_col), F.col(value_col)
    if lo is None:
        start = end = F.lit(False)
    else:
        start = d.between(F.lit(lo), F.lit(lo + dt.timedelta(days=span - 1)))
        end = d.between(F.lit(hi - dt.timedelta(days=span - 1)), F.lit(hi))
    return F.avg(v), F.avg(F.when(start, v)), F.avg(F.when(end, v))


def _round(c):
    return F.bround(c, 0).cast("double")


def rating_rule(i_trend, mean_views, median, hot: float = 0.5, stable: float = 1.25):
    popular = F.coalesce(mean_views > (median if isinstance(median, Column) else F.lit(median)), F.lit(False))
    return (
        F.when((i_trend < hot) & popular, F.lit(HOT))
        .when((i_trend >= hot) & (i_trend < stable) & popular, F.lit(STABLE))
        .otherwise(F.lit(OTHER))
        .cast("int")
    )


def trend_indicators(
    daily: DataFrame, key: str = "video_id", date_col: str = "view_date", value_col: str = "views", span: int = 3,
    bounds=None,
) -> DataFrame:
    """Per key: rounded mean overall, over the first and last ``span`` days, and their ratio.

    All three means come from one conditional aggregate (no filter-and-join).
    """
    lo, hi = bounds if bounds is not None else date_bounds(daily, date_col)
    overall, first, last = _indicator_aggs(lo, hi, span, date_col, value_col)
    out = daily.groupBy(key).agg(
        _round(overall).alias("mean_views"), _round(first).alias("count_start"), _round(last).alias("count_end")
    )
    return out.withColumn("i_trend", F.try_divide(F.col("count_start"), F.col("count_end")))


def trend_buckets(
    daily: DataFrame, key: str = "video_id", date_col: str = "view_date", value_col: str = "views",
    span: int = 3, hot: float = 0.5, stable: float = 1.25,
) -> DataFrame:
    """Rate each key 3, 2 or 1 by the module's rule."""
    bounds = date_bounds(daily, date_col)
    median = lower_median(daily, value_col)
    ind = trend_indicators(daily, key, date_col, value_col, span, bounds)
    return ind.withColumn("rating", rating_rule(F.col("i_trend"), F.col("mean_views"), median, hot, stable))


def trend_changes(daily: DataFrame, span: int = 3) -> DataFrame:
    """``as_of_date``, ``video_id``, ``previous_rating`` and ``rating``: every change of a video's trend rating.

    For each date of ``daily`` all videos seen so far are rated as by :func:`trend_buckets` on the rows up to that date.
    One pass serves all dates: a video's row stands until its next one, and running sums over its dates give all
    means. A video's first rating counts as a change.
    """
    spark = daily.sparkSession
    bounds = date_bounds(daily)
    if bounds[0] is None:
        return spark.createDataFrame([], "as_of_date date, video_id bigint, previous_rating int, rating int")
    dates = daily.select(F.col("view_date").alias("as_of_date")).distinct()
    by_video = Window.partitionBy("video_id").orderBy("view_date")
    until = F.coalesce(F.date_sub(F.lead("view_date").over(by_video), 1), F.lit(bounds[1]))
    stands = daily.select("video_id", "view_date", "views", until.alias("until"))
    stands = stands.select("video_id", "view_date", "views", F.explode(F.sequence("view_date", "until")).alias("as_of_date"))
    steps = stands.join(F.broadcast(dates), "as_of_date").withColumn("day", F.datediff("as_of_date", F.lit(bounds[0])))
    new = F.when(F.col("view_date") == F.col("as_of_date"), F.col("views"))
    steps = steps.withColumn("new", new).withColumn("early", F.when(F.col("day") < span, F.col("new")))
    so_far = Window.partitionBy("video_id").orderBy("day")
    last = so_far.rangeBetween(1 - span, 0)
    start, end = _round(F.avg("early").over(so_far)), _round(F.avg("new").over(last))
    medians = F.broadcast(prefix_lower_medians(daily, "view_date", "views").withColumnRenamed("view_date", "as_of_date"))
    rated = steps.select("as_of_date", "video_id", _round(F.avg("new").over(so_far)).alias("mean_views"), F.try_divide(start, end).alias("i_trend"))
    rated = rated.join(medians, "as_of_date").withColumn("rating", rating_rule(F.col("i_trend"), F.col("mean_views"), F.col("median")))
    before = F.lag("rating").over(Window.partitionBy("video_id").orderBy("as_of_date"))
    changes = rated.withColumn("previous_rating", before).where("previous_rating IS NULL OR previous_rating != rating")
    return changes.select("as_of_date", "video_id", "previous_rating", "rating")


def master_table(daily: DataFrame, catalog_now: DataFrame, span: int = 3, hot: float = 0.5, stable: float = 1.25) -> DataFrame:
    """One row per video and day: features, trend rating, days from upload to the last observed day.

    Per-video statistics are window aggregates over the video's partition, so
    the daily rows shuffle once by video_id and are never joined back.
    """
    bounds = date_bounds(daily)
    median = lower_median(daily)
    overall, first, last = _indicator_aggs(*bounds, span, "view_date", "views")
    w = Window.partitionBy("video_id")
    base = with_features(daily, catalog_now)
    i_trend = F.try_divide(_round(first.over(w)), _round(last.over(w)))
    return base.select(
        "video_id",
        "view_date",
        "views",
        "user_id",
        "video_length",
        "video_language",
        "video_upload_date",
        "video_quality",
        rating_rule(i_trend, _round(overall.over(w)), median, hot, stable).alias("rating"),
        F.datediff(F.max("view_date").over(w), F.col("video_upload_date")).alias("days_from_upload_to_last_view"),
    )


def segment_shares(master: DataFrame, by: str, rating: int = HOT) -> DataFrame:
    """Rows of one rating per value of ``by`` and their share of that rating's rows.

    The total is a global scalar, so the shares need neither a join nor a window
    that gathers every group in one task.
    """
    rows = master.where(F.col("rating") == rating)
    seg = rows.groupBy(by).agg(F.count(F.lit(1)).alias("rows"))
    total = seg.agg(F.sum("rows")).first()[0] or 0
    return seg.select(by, "rows", (F.col("rows") / F.lit(total).cast("double")).alias("share"))


def video_totals(daily: DataFrame) -> DataFrame:
    return daily.groupBy("video_id").agg(
        F.sum("views").cast("long").alias("total_views"), F.count(F.lit(1)).alias("days"),
        (F.sum("views").cast("double") / F.count(F.lit(1))).alias("mean_views"),
    )


def top_by_total(daily: DataFrame, k: int = 20) -> DataFrame:
    """The k most viewed videos; ties by video_id. The limit follows the sort, so Spark
    plans a distributed top-k (TakeOrderedAndProject) instead of a full sort."""
    totals = video_totals(daily).orderBy(F.col("total_views").desc(), F.col("video_id").asc()).limit(k)
    w = Window.orderBy(F.col("total_views").desc(), F.col("video_id").asc())
    return totals.select(F.row_number().over(w).cast("int").alias("rank"), "video_id", "total_views")


# --------------------------------------------------------------------------- table-level jobs


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_views(read_table(spark, tables_dir, "view_reports"))


def _daily_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily views table written once, for jobs that read it several times."""
    return materialized(spark, _daily(spark, tables_dir), "daily_views")


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_catalog(read_table(spark, tables_dir, "video_catalog"))


def ingest_view_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated daily views: one row per video and day, re-sent reports counted once."""
    reports = os.path.join(tables_dir, "view_reports.parquet")
    daily = run_view_report_ingest(spark, reports, run_dir(spark, "ingest_view_reports"))
    return daily.select("video_id", F.col("view_date").cast("date").alias("view_date"), "views", "reports")


def ingest_video_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current catalog: latest version per video with canonical language and quality."""
    return run_catalog_upsert(spark, read_table(spark, tables_dir, "video_catalog"), run_dir(spark, "ingest_video_catalog"))


def daily_views_with_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_features(_daily(spark, tables_dir), _catalog(spark, tables_dir))


def null_counts_view_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_counts(read_table(spark, tables_dir, "view_reports"))


def null_counts_video_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_counts(read_table(spark, tables_dir, "video_catalog"))


def describe_daily_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe(_daily(spark, tables_dir), ["video_id", "views"], ["view_date"])


def describe_video_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe(read_table(spark, tables_dir, "video_catalog"), ["video_id", "video_length"], ["video_upload_date"])


def orphan_view_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos with daily views and no catalog row at all, with their days and views.

    Daily rows are first reduced per video, so the anti-join sees one row per video.
    """
    catalog_ids = read_table(spark, tables_dir, "video_catalog").select("video_id").distinct()
    totals = video_totals(_daily(spark, tables_dir))
    return totals.join(catalog_ids, "video_id", "left_anti").select("video_id", "days", "total_views")


def upload_date_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        _catalog(spark, tables_dir)
        .groupBy("video_upload_date")
        .agg(F.count(F.lit(1)).alias("videos"))
        .orderBy(F.col("video_upload_date").desc())
    )


def profile_views_catalog_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled and NULL counts per column of daily views left-joined to the current catalog."""
    joined = _daily(spark, tables_dir).join(_catalog(spark, tables_dir), "video_id", "left")
    cols = ["video_id", "view_date", "views", "reports", "title", "video_length", "video_language",
            "video_upload_date", "video_quality", "updated_at"]
    return filled_counts(joined, cols)


def video_view_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total views and number of reported days per video over the whole span."""
    return video_totals(_daily(spark, tables_dir))


def video_totals_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct videos and statistics of their total views (one row)."""
    t = video_totals(_daily(spark, tables_dir))
    return t.agg(
        F.count(F.lit(1)).alias("videos"),
        F.avg(F.col("total_views").cast("double")).alias("mean"),
        F.stddev_samp(F.col("total_views").cast("double")).alias("stddev"),
        F.min("total_views").alias("min_total"),
        F.max("total_views").alias("max_total"),
    )


def rows_per_view_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        _daily(spark, tables_dir)
        .groupBy("view_date")
        .agg(F.count(F.lit(1)).alias("videos"), F.sum("views").cast("long").alias("views"))
        .orderBy(F.col("view_date").desc())
    )


def view_date_bounds(spark: SparkSession, tables_dir: str, span: int = 3) -> DataFrame:
    """First and last day, the end of the first ``span`` days and the start of the last, which the trend compares."""
    daily = _daily(spark, tables_dir)
    lo, hi = F.min("view_date"), F.max("view_date")
    return daily.agg(lo.alias("first_date"), hi.alias("last_date")).select(
        "first_date",
        F.date_add("first_date", span - 1).alias("start_span_end"),
        F.date_add("last_date", -(span - 1)).alias("end_span_start"),
        "last_date",
    )


def median_daily_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    stats = exact_order_statistics(_daily_once(spark, tables_dir), "views", [0.5])
    return stats.select(F.col("q0").cast("long").alias("median"), "rows")


def approx_median_daily_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """percentile_approx with accuracy 10000: rank error below n / 10000."""
    stats = approx_quantiles(_daily(spark, tables_dir), "views", [0.5])
    return stats.select(F.col("q0").cast("long").alias("median_approx"), F.col("rows").cast("long").alias("rows"))


def approx_distinct_videos_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ distinct videos per day (1 % relative standard deviation) from raw reports."""
    return (
        read_table(spark, tables_dir, "view_reports")
        .groupBy("view_date")
        .agg(
            F.approx_count_distinct("video_id", rsd=0.01).cast("long").alias("videos_approx"),
            F.count(F.lit(1)).alias("reports"),
        )
    )


def video_trend_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend_indicators(_daily_once(spark, tables_dir)).select(
        "video_id", "mean_views", "count_start", "count_end", "i_trend"
    )


def video_trend_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend_buckets(_daily_once(spark, tables_dir)).select(
        "video_id", "mean_views", "count_start", "count_end", "i_trend", "rating"
    )


def bucket_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend_buckets(_daily_once(spark, tables_dir)).groupBy("rating").agg(F.count(F.lit(1)).alias("videos"))


def _master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return master_table(_daily_once(spark, tables_dir), _catalog(spark, tables_dir))


def run_master_table(daily: DataFrame, catalog: DataFrame, out_dir: str) -> DataFrame:
    """Write the master table under ``out_dir``, partitioned by rating, so readers of one rating skip the others."""
    master = master_table(daily, catalog)
    master.write.mode("overwrite").partitionBy("rating").parquet(out_dir)
    return daily.sparkSession.read.schema(master.schema).parquet(out_dir).select(*master.columns)


def video_master_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The working table, written by rating: a row for each video and day with features, rating and age."""
    return run_master_table(_daily_once(spark, tables_dir), _catalog(spark, tables_dir), run_dir(spark, "video_master_table"))


def bucket_drilldown(spark: SparkSession, tables_dir: str, rating: int = HOT) -> DataFrame:
    return _master(spark, tables_dir).where(F.col("rating") == rating)


def video_daily_series(spark: SparkSession, tables_dir: str, video_id: int = MOST_REPORTED_VIDEO) -> DataFrame:
    """One video's daily views in date order."""
    reports = read_table(spark, tables_dir, "view_reports").where(F.col("video_id") == video_id)
    return daily_views(reports).select("view_date", "views").orderBy("view_date")


def hot_segment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    hot = _master(spark, tables_dir).where(F.col("rating") == HOT)
    return describe(hot, ["views", "video_length", "days_from_upload_to_last_view"], with_dates=False)


def hot_language_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_shares(_master(spark, tables_dir), "video_language")


def hot_quality_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_shares(_master(spark, tables_dir), "video_quality")


def rating_age_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        _master(spark, tables_dir)
        .groupBy("rating", "days_from_upload_to_last_view")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rating").asc(), F.col("days_from_upload_to_last_view").asc_nulls_first())
    )


def top_videos_by_total_views(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return top_by_total(_daily(spark, tables_dir), k)


def daily_views_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        daily_views_with_features(spark, tables_dir)
        .groupBy("view_date", "video_language")
        .agg(F.count(F.lit(1)).alias("videos"), F.sum("views").cast("long").alias("views"))
    )


def approx_view_quantiles_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    probs = [0.25, 0.5, 0.75, 0.9]
    q = F.percentile_approx("views", probs, 10000)
    return (
        _master(spark, tables_dir)
        .groupBy("rating")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select(
            "rating", "rows",
            *[F.col("q")[i].cast("long").alias(name) for i, name in enumerate(["q25", "q50", "q75", "q90"])],
        )
    )


# --------------------------------------------------------------------------- report quality


def collector_quality(reports: DataFrame, late_hours: int = 72) -> DataFrame:
    """Per edge collector (NULL is its own group): rows received, distinct reports,
    re-sent copies, reports with NULL or negative views, and reports that arrived more
    than ``late_hours`` after the start of their day, with the late share.

    Copies are whole rows, so a report belongs to one collector: rows first reduce
    to one per (collector, report_id) with their copy count, then to one per collector;
    both aggregates combine map-side, so a dominant collector is spread over tasks.
    """
    start = F.col("view_date").cast("timestamp_ntz")
    late = F.col("received_at").cast("timestamp_ntz") > F.timestamp_add("HOUR", F.lit(late_hours), start)
    per_report = reports.groupBy("collector", "report_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first(F.col("views").isNull()).alias("null_views"),
        F.first(F.col("views") < 0).alias("negative_views"),
        F.first(late).alias("late"),
    )
    out = per_report.groupBy("collector").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("reports"),
        (F.sum("copies") - F.count(F.lit(1))).alias("resent_copies"),
        F.sum(F.col("null_views").cast("long")).alias("null_views"),
        F.sum(F.coalesce(F.col("negative_views"), F.lit(False)).cast("long")).alias("negative_views"),
        F.sum(F.col("late").cast("long")).alias("late_reports"),
    )
    return out.withColumn("late_share", F.col("late_reports") / F.col("reports"))


def delay_histogram(reports: DataFrame) -> DataFrame:
    """Distinct valid reports by whole days between their day and the day they arrived,
    with views and the cumulative share of reports up to each delay. The histogram
    has one row per delay in days, so its running share is a window over a small table."""
    distinct_valid = (
        reports.where(valid_report()).select("report_id", "view_date", "views", "received_at").dropDuplicates(["report_id"])
    )
    delay = F.datediff(F.to_date("received_at"), F.col("view_date"))
    hist = distinct_valid.groupBy(delay.cast("int").alias("delay_days")).agg(
        F.count(F.lit(1)).alias("reports"), F.sum("views").cast("long").alias("views")
    )
    running = Window.orderBy("delay_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hist.select(
        "delay_days", "reports", "views",
        (F.sum("reports").over(running) / F.sum("reports").over(Window.partitionBy())).alias("cumulative_share"),
    )


def collector_report_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data quality of each edge collector's reports."""
    return collector_quality(read_table(spark, tables_dir, "view_reports"))


def report_delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days after their day valid reports arrive (one row per delay, a small table)."""
    return delay_histogram(read_table(spark, tables_dir, "view_reports")).orderBy("delay_days")


def trend_rating_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which videos changed their trend rating on which day."""
    return trend_changes(_daily_once(spark, tables_dir))
