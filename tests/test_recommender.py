"""The global trend recommender: ranking and labels follow its rules."""

import os

from quarry.plans import recommender, videos


def test_ranking_is_sorted_labelled_and_complete(spark, sf001):
    rows = recommender.video_trend_recommender(spark, sf001).collect()
    assert rows
    preds = [r["mean_prediction"] for r in rows]
    assert preds == sorted(preds, reverse=True)
    for r in rows:
        assert all(r[c] is not None for c in ("video_length", "video_language", "video_upload_date", "video_quality", "mean_views"))
        rounded = round(r["mean_prediction"])
        want = {3: "Hot", 2: "Stable and popular"}.get(rounded, "Everything  else")
        if abs(r["mean_prediction"] - int(r["mean_prediction"]) - 0.5) > 1e-9:
            assert r["bucket"] == want
    ratings = {r["video_id"]: r["rating"] for r in videos.video_trend_buckets(spark, sf001).collect()}
    agree = sum(1 for r in rows if round(r["mean_prediction"]) == ratings[r["video_id"]])
    assert agree / len(rows) > 0.95


def test_job_writes_every_table(spark, sf0001, scratch):
    reports, catalog = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("view_reports", "video_catalog"))
    out = recommender.run_trend_recommender(reports, catalog, scratch)
    for name, table in out.items():
        assert spark.read.parquet(f"{scratch}/{name}").count() == table.count() > 0, name
    assert {p for p in os.listdir(f"{scratch}/master") if p.startswith("rating=")} <= {"rating=1", "rating=2", "rating=3"}
    ratings = {r["video_id"]: r["rating"] for r in videos.video_trend_buckets(spark, sf0001).collect()}
    assert {r["video_id"]: r["rating"] for r in out["buckets"].collect()} == ratings


def test_global_evaluation_echoes_the_ratings(spark, sf001):
    row = recommender.als_global_evaluation(spark, sf001).first()
    assert row["rows"] > 0 and row["rmse"] < 0.1
    assert row["min_abs_error"] <= row["mean_abs_error"] <= row["max_abs_error"]
