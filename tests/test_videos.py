"""Video jobs on small hand-built rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.order_stats import approx_quantiles, exact_order_statistics
from quarry.operators.stats import describe, null_counts
from quarry.plans import videos

D = dt.date
T = dt.datetime
REPORTS = "report_id bigint, video_id bigint, view_date date, collector string, views bigint, received_at timestamp_ntz"


def test_daily_views_counts_each_valid_report_once(spark):
    rows = [
        (1, 10, D(2026, 3, 1), "edge-a", 5, T(2026, 3, 2, 1)),
        (1, 10, D(2026, 3, 1), "edge-a", 5, T(2026, 3, 2, 1)),  # re-sent copy
        (2, 10, D(2026, 3, 1), None, 7, T(2026, 3, 9, 1)),  # late, still counted
        (3, 10, D(2026, 3, 1), "edge-b", None, T(2026, 3, 2, 2)),  # NULL views
        (4, 10, D(2026, 3, 2), "edge-b", -1, T(2026, 3, 3, 2)),  # failed counter
        (5, 11, D(2026, 3, 2), "edge-c", 0, T(2026, 3, 3, 2)),
    ]
    df = spark.createDataFrame(rows, REPORTS)
    got = sorted(tuple(r) for r in videos.daily_views(df).collect())
    assert got == [(10, D(2026, 3, 1), 12, 2), (11, D(2026, 3, 2), 0, 1)]
    q = {r["report_id"]: r["reason"] for r in videos.quarantined_reports(df).collect()}
    assert q == {3: "null views", 4: "negative views"}


@pytest.mark.parametrize(
    "start,end,mean,expected",
    [
        (49, 100, 101, 3),  # just under 0.5
        (50, 100, 101, 2),  # exactly 0.5
        (124, 100, 101, 2),  # just under 1.25
        (125, 100, 101, 1),  # exactly 1.25
        (10, 100, 100, 1),  # mean equal to the median
        (0, 100, 101, 3),  # zero start
        (100, 0, 101, 1),  # zero end: NULL trend
        (None, 100, 101, 1),  # no rows in the first span
    ],
)
def test_rating_rule(spark, start, end, mean, expected):
    as_float = [None if v is None else float(v) for v in (start, end, mean)]
    df = spark.createDataFrame([tuple(as_float)], "s double, e double, m double")
    rule = videos.rating_rule(F.try_divide(F.col("s"), F.col("e")), F.col("m"), 100)
    assert df.select(rule.alias("r")).first()["r"] == expected


def test_trend_buckets_use_table_wide_spans_and_skip_missing_days(spark):
    # Video 1 grows from 10 to 1000; video 2 is flat; video 3 has no day in the last span.
    rows = []
    for day in range(1, 7):
        rows.append((1, D(2026, 3, day), 10 if day <= 3 else 1000))
        rows.append((2, D(2026, 3, day), 500))
        if day <= 3:
            rows.append((3, D(2026, 3, day), 900))
    daily = spark.createDataFrame(rows, "video_id bigint, view_date date, views bigint")
    got = {r["video_id"]: r for r in videos.trend_buckets(daily).collect()}
    assert got[1]["count_start"] == 10 and got[1]["count_end"] == 1000 and got[1]["rating"] == 3
    assert got[2]["i_trend"] == 1.0 and got[2]["rating"] == 1  # mean 500 is the lower median, not above it
    assert got[3]["count_end"] is None and got[3]["i_trend"] is None and got[3]["rating"] == 1


def test_bround_is_half_even(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (3.5,)], "x double")
    assert [r[0] for r in df.select(F.bround("x", 0)).collect()] == [0.0, 2.0, 2.0, 4.0]


def test_exact_median_is_an_element(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4]], "v long")
    assert exact_order_statistics(df, "v", [0.5]).first()["q0"] == 2


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_order_statistics_match_sorting(spark, seed):
    rnd = random.Random(seed)
    values = [rnd.choice([rnd.randint(0, 50), rnd.randint(0, 10**6)]) for _ in range(3000)] + [None, None]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    probs = [0.01, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = exact_order_statistics(df, "v", probs).first()
    ordered = sorted(v for v in values if v is not None)
    n = len(ordered)
    import math

    assert got["rows"] == n
    for i, p in enumerate(probs):
        assert got[f"q{i}"] == ordered[max(1, math.ceil(p * n)) - 1]


def test_exact_order_statistics_on_no_rows(spark):
    df = spark.createDataFrame([], "v long")
    row = exact_order_statistics(df, "v", [0.5]).first()
    assert row["rows"] == 0 and row["q0"] is None


def test_approx_quantile_rank_error_within_one_percent(spark):
    rnd = random.Random(7)
    values = [rnd.randint(0, 10**7) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    q = approx_quantiles(df, "v", [0.5]).first()["q0"]
    ordered = sorted(values)
    lo = sum(1 for v in ordered if v < q) + 1
    hi = sum(1 for v in ordered if v <= q)
    target = (len(values) + 1) // 2
    assert q in set(values)
    assert lo - 0.01 * len(values) <= target <= hi + 0.01 * len(values)


def test_describe_is_typed_and_null_safe(spark):
    df = spark.createDataFrame([(1, D(2026, 3, 1)), (None, D(2026, 3, 4))], "a int, d date")
    rows = {r["column_name"]: r for r in describe(df, ["a"], ["d"]).collect()}
    assert rows["a"]["n"] == 1 and rows["a"]["stddev"] is None and rows["a"]["max"] == 1.0
    assert rows["d"]["min_date"] == D(2026, 3, 1) and rows["d"]["max_date"] == D(2026, 3, 4) and rows["d"]["mean"] is None


def test_null_counts_treat_blank_and_nan_as_values(spark):
    df = spark.createDataFrame([("", float("nan")), (None, None), (" ", 1.0)], "s string, x double")
    got = {r["column_name"]: (r["null_count"], r["rows"]) for r in null_counts(df).collect()}
    assert got == {"s": (1, 3), "x": (1, 3)}


def test_current_catalog_normalises_and_keeps_latest(spark):
    rows = [
        (1, "a", 100, " english ", D(2026, 2, 1), "720P ", T(2026, 2, 1)),
        (1, "a", 0, "CHINESE", D(2026, 2, 1), "2160p", T(2026, 2, 5)),  # later correction
        (1, "a", 0, "CHINESE", D(2026, 2, 1), "2160p", T(2026, 2, 5)),  # identical re-export
        (2, None, None, "Klingon", D(2026, 2, 2), None, T(2026, 2, 1)),
    ]
    cat = spark.createDataFrame(
        rows,
        "video_id bigint, title string, video_length int, video_language string, video_upload_date date, "
        "video_quality string, updated_at timestamp_ntz",
    )
    got = {r["video_id"]: r for r in videos.current_catalog(cat).collect()}
    assert got[1]["video_language"] == "Chinese" and got[1]["video_quality"] is None and got[1]["video_length"] is None
    assert got[2]["video_language"] is None
    bad = sorted((r["video_id"], r["column_name"], r["raw_value"]) for r in videos.quarantined_catalog_values(cat).collect())
    assert bad == [(1, "video_quality", "2160p"), (2, "video_language", "Klingon")]


def test_master_table_rating_matches_buckets(spark, sf0001):
    daily = videos._daily(spark, sf0001)
    master = videos.master_table(daily, videos._catalog(spark, sf0001))
    buckets = videos.trend_buckets(daily).select("video_id", F.col("rating").alias("bucket_rating"))
    mismatched = master.join(buckets, "video_id").where(F.col("rating") != F.col("bucket_rating")).count()
    assert mismatched == 0
    assert master.count() == daily.count()


def test_collector_quality_counts_copies_and_late_reports(spark):
    rows = [
        (1, 10, D(2026, 3, 1), "a", 5, T(2026, 3, 2, 1)),
        (1, 10, D(2026, 3, 1), "a", 5, T(2026, 3, 2, 1)),  # re-sent copy
        (2, 10, D(2026, 3, 1), "a", None, T(2026, 3, 9, 1)),  # NULL views, late
        (3, 11, D(2026, 3, 1), None, -1, T(2026, 3, 2, 1)),
    ]
    got = {r["collector"]: r for r in videos.collector_quality(spark.createDataFrame(rows, REPORTS)).collect()}
    a = got["a"]
    assert (a["rows"], a["reports"], a["resent_copies"], a["null_views"], a["late_reports"]) == (3, 2, 1, 1, 1)
    assert a["late_share"] == 0.5
    assert (got[None]["reports"], got[None]["negative_views"]) == (1, 1)


def test_delay_histogram_is_cumulative(spark):
    rows = [
        (1, 10, D(2026, 3, 1), "a", 5, T(2026, 3, 2, 1)),
        (2, 10, D(2026, 3, 1), "a", 7, T(2026, 3, 2, 3)),
        (3, 10, D(2026, 3, 1), "a", 1, T(2026, 3, 5, 1)),
        (4, 10, D(2026, 3, 1), "a", None, T(2026, 3, 9, 1)),  # invalid: left out
    ]
    got = [tuple(r) for r in videos.delay_histogram(spark.createDataFrame(rows, REPORTS)).orderBy("delay_days").collect()]
    assert got == [(1, 2, 12, 2 / 3), (4, 1, 1, 1.0)]


def test_approximate_queries_are_within_their_bounds(spark, sf001, duck001):
    import bisect
    import math

    row = videos.approx_median_daily_views(spark, sf001).first()
    from quarry.plans.videos_sql import DAILY_VIEWS_SQL

    values = sorted(r[2] for r in duck001.execute(DAILY_VIEWS_SQL).fetchall())
    n = len(values)
    assert row["rows"] == n
    first = bisect.bisect_left(values, row["median_approx"]) + 1
    last = bisect.bisect_right(values, row["median_approx"])
    assert first <= last and first - 0.01 * n <= math.ceil(n / 2) <= last + 0.01 * n
    exact = dict(
        (d, (v, c)) for d, v, c in duck001.execute(
            "SELECT view_date, COUNT(DISTINCT video_id), COUNT(*) FROM view_reports GROUP BY view_date"
        ).fetchall()
    )
    for r in videos.approx_distinct_videos_per_day(spark, sf001).collect():
        v, c = exact[r["view_date"]]
        assert abs(r["videos_approx"] - v) <= 0.05 * v and r["reports"] == c
