"""The global video recommender: trend ratings learned back by ALS and ranked.

Every video-day of the master table becomes a rating row of one global user
(user_id 1) with the video's trend rating. Rows are split 70/30 by the MD5
bucket of '42:<video_id>:<view_date>' (a video-only key would put every test
video out of training), ALS is fit on the training rows with the classic
settings (rank 10, five iterations, regularisation 0.01), and the held-out
predictions are averaged per video. Videos are ranked by that average and
labelled Hot (rounded 3), Stable and popular (rounded 2) or Everything else.
Videos without a scored test row or with any missing feature drop out.

``run_trend_recommender`` is the whole job. It writes every table it makes under
one output folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.als import build_als, dense_ids
from quarry.operators.splits import hash_bucket
from quarry.plans.videos import current_catalog, daily_views, master_table
from quarry.session import materialized, read_table, run_dir

FEATURES = ["video_length", "video_language", "video_upload_date", "video_quality"]
EVERYTHING_ELSE = "Everything  else"  # with two spaces, as readers of the ranking expect it


class TrendRecommender:
    def __init__(self, master: DataFrame, daily: DataFrame, catalog_now: DataFrame, out_dir: str):
        spark = master.sparkSession
        rows = master.select("user_id", "video_id", "view_date", "rating").withColumn(
            "bucket", hash_bucket(["video_id", "view_date"])
        )
        videos = dense_ids(rows.where(F.col("bucket") < 70), "video_id", "video_idx")
        indexed = rows.join(videos, "video_id", "left")
        indexed.write.mode("overwrite").parquet(os.path.join(out_dir, "rows"))
        stored = spark.read.parquet(os.path.join(out_dir, "rows"))
        self.train = stored.where(F.col("bucket") < 70)
        self.test = stored.where(F.col("bucket") >= 70)
        als = build_als("user_id", "video_idx", "rating")
        self.model = als.fit(self.train.withColumn("rating", F.col("rating").cast("float")))
        self.daily = daily
        self.catalog_now = catalog_now

    def scored_test(self) -> DataFrame:
        """Test video-days of videos seen in training, with the learned prediction."""
        out = self.model.transform(
            self.test.where(F.col("video_idx").isNotNull()).withColumn("rating", F.col("rating").cast("float"))
        )
        return out.select("user_id", "video_id", "view_date", F.col("rating").cast("int").alias("rating"), "prediction")

    def ranking(self, scored: DataFrame) -> DataFrame:
        """Videos by mean held-out prediction (a distributed sort), ties by video_id."""
        pred = scored.groupBy("video_id").agg(F.avg("prediction").alias("mean_prediction"))
        views = self.daily.groupBy("video_id").agg(F.avg(F.col("views").cast("double")).alias("mean_views"))
        feats = self.catalog_now.select("video_id", *FEATURES)
        joined = feats.join(pred, "video_id").join(views, "video_id")
        complete = joined.na.drop()
        rounded = F.bround(F.col("mean_prediction"), 0)
        labelled = complete.withColumn(
            "bucket",
            F.when(rounded == 3, F.lit("Hot")).when(rounded == 2, F.lit("Stable and popular")).otherwise(F.lit(EVERYTHING_ELSE)),
        )
        return labelled.select("video_id", *FEATURES, "mean_prediction", "mean_views", "bucket").orderBy(
            F.col("mean_prediction").desc(), F.col("video_id").asc()
        )


def error_metrics(scored: DataFrame) -> DataFrame:
    """One row: number of predictions, RMSE and a summary of absolute errors."""
    d = F.col("prediction").cast("double") - F.col("rating").cast("double")
    e = F.abs(d)
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(d * d)).alias("rmse"),
        F.avg(e).alias("mean_abs_error"),
        F.when(F.count(e) >= 2, F.stddev_samp(e)).alias("stddev_abs_error"),
        F.min(e).alias("min_abs_error"),
        F.max(e).alias("max_abs_error"),
    )


def run_trend_recommender(
    reports: DataFrame, catalog: DataFrame, out_dir: str, span: int = 3, hot: float = 0.5, stable: float = 1.25
) -> dict[str, DataFrame]:
    """Rate, fit, evaluate and rank from raw reports and catalog rows.

    Writes ``daily``, ``catalog``, ``master`` (partitioned by rating), ``buckets``,
    ``predictions``, ``metrics`` and ``ranking`` under ``out_dir`` and returns them as read
    back. Each is computed once; later steps read the written table.
    """
    spark = reports.sparkSession

    def stored(df: DataFrame, name: str, *by: str) -> DataFrame:
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").partitionBy(*by).parquet(path)
        return spark.read.schema(df.schema).parquet(path).select(*df.columns)

    out = {"daily": stored(daily_views(reports), "daily"), "catalog": stored(current_catalog(catalog), "catalog")}
    out["master"] = stored(master_table(out["daily"], out["catalog"], span, hot, stable), "master", "rating")
    out["buckets"] = stored(out["master"].select("video_id", "rating").distinct(), "buckets")
    fitted = TrendRecommender(out["master"], out["daily"], out["catalog"], out_dir)
    out["predictions"] = stored(fitted.scored_test(), "predictions")
    out["metrics"] = stored(error_metrics(out["predictions"]), "metrics")
    ranking = fitted.ranking(out["predictions"])
    out["ranking"] = stored(ranking, "ranking").orderBy(F.col("mean_prediction").desc(), "video_id")
    return out


def _run(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    reports, catalog = (read_table(spark, tables_dir, name) for name in ("view_reports", "video_catalog"))
    return run_trend_recommender(reports, catalog, run_dir(spark, "video_trend_recommender"))


def video_trend_recommender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked, labelled videos from the global single-user factorisation."""
    return _run(spark, tables_dir)["ranking"]


def als_global_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE and absolute-residual summary of the global factorisation on held-out video-days."""
    return _run(spark, tables_dir)["metrics"]


def bucket_user_ratings(current_ratings: DataFrame, buckets: DataFrame) -> DataFrame:
    """Viewers' current star ratings per trend rating: rated videos, ratings, mean and
    sample stddev of stars. Ratings of videos without daily views form the NULL group.

    Ratings are first reduced per video (map-side), so the join sees one row per
    video; a video rated by a very active account is no heavier than any other.
    """
    per_video = current_ratings.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("double")).alias("s"),
        F.sum(F.col("rating").cast("double") * F.col("rating").cast("double")).alias("ss"),
    )
    joined = per_video.join(buckets.select("video_id", "rating"), "video_id", "left")
    agg = joined.groupBy(F.col("rating").alias("trend_rating")).agg(
        F.count(F.lit(1)).alias("videos"), F.sum("n").alias("ratings"), F.sum("s").alias("s"), F.sum("ss").alias("ss")
    )
    n = F.col("ratings").cast("double")
    var = (F.col("ss") - F.col("s") * F.col("s") / n) / (n - 1)
    return agg.select(
        "trend_rating", "videos", "ratings", (F.col("s") / n).alias("mean_stars"),
        F.when(F.col("ratings") >= 2, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("stddev_stars"),
    )


def trend_bucket_user_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do viewers rate hot videos differently? Star ratings summarised per trend rating."""
    from quarry.plans.ratings import latest_ratings
    from quarry.plans.videos import trend_buckets

    current = latest_ratings(read_table(spark, tables_dir, "user_ratings"))
    return bucket_user_ratings(current, trend_buckets(materialized(spark, daily_views(read_table(spark, tables_dir, "view_reports")), "daily_views")))
