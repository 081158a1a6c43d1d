"""Rating changes against rating every day on its own, and medians of prefixes against sorting."""

import datetime as dt
import random

from pyspark.sql import functions as F

from quarry.operators.order_stats import prefix_lower_medians
from quarry.plans import videos

DAILY = "video_id bigint, view_date date, views bigint"


def rows(seed, n_videos=60, days=(0, 1, 2, 4, 5, 9)):
    rng = random.Random(seed)
    level = {v: rng.choice([1, 10, 100]) for v in range(n_videos)}
    return [
        (v, dt.date(2026, 3, 1) + dt.timedelta(d), round(level[v] * rng.choice([0.2, 1, 1, 5])))
        for v in range(n_videos) for d in days if rng.random() < 0.6
    ]


def test_prefix_medians(spark):
    data = rows(14)
    for ranges in (256, 4):
        got = dict(map(tuple, prefix_lower_medians(spark.createDataFrame(data, DAILY), "view_date", "views", ranges).collect()))
        assert got.keys() == {d for _, d, _ in data}
        for day, median in got.items():
            values = sorted(v for _, d, v in data if d <= day)
            assert median == values[(len(values) - 1) // 2]


def test_changes_equal_rating_each_day(spark):
    daily = spark.createDataFrame(rows(15), DAILY).cache()
    want, rating = set(), {}
    for (day,) in sorted(daily.select("view_date").distinct().collect()):
        for r in videos.trend_buckets(daily.where(F.col("view_date") <= day)).collect():
            if rating.get(r.video_id) != r.rating:
                want.add((day, r.video_id, rating.get(r.video_id), r.rating))
                rating[r.video_id] = r.rating
    got = videos.trend_changes(daily).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert len(want) > len(rating)  # some ratings change later on


def test_no_daily_views(spark):
    assert videos.trend_changes(spark.createDataFrame([], DAILY)).count() == 0
