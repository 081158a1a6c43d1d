"""Reference SQL (DuckDB dialect) for the ratings jobs, over tables registered as views
under their own names."""

LATEST_CTE = """
latest AS (
  SELECT user_id, video_id, rating, rated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, video_id ORDER BY rated_at DESC) AS rn
    FROM user_ratings WHERE rating IS NOT NULL
  ) WHERE rn = 1
)"""

SPLIT_CTE = """
latest AS (
  SELECT user_id, video_id, rating, rated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, video_id ORDER BY rated_at DESC) AS rn
    FROM user_ratings WHERE rating IS NOT NULL
  ) WHERE rn = 1
),
split AS (
  SELECT user_id, video_id, rating,
         CAST(('0x' || substr(md5(concat('42:', user_id, ':', video_id)), 1, 8))::BIGINT % 100 AS INTEGER) AS bucket
  FROM latest
),
labelled AS (
  SELECT *, CASE WHEN bucket < 70 THEN 'train' ELSE 'test' END AS split FROM split
),
warm AS (
  SELECT t.* FROM labelled t
  WHERE t.split = 'test'
    AND t.user_id IN (SELECT user_id FROM labelled WHERE split = 'train')
    AND t.video_id IN (SELECT video_id FROM labelled WHERE split = 'train')
),
train_mean AS (SELECT AVG(rating::DOUBLE) AS train_mean FROM labelled WHERE split = 'train')"""

LATEST_USER_RATINGS_SQL = f"WITH {SPLIT_CTE} SELECT user_id, video_id, rating, rated_at FROM latest"

RATINGS_TRAIN_TEST_SPLIT_SQL = f"WITH {SPLIT_CTE} SELECT user_id, video_id, rating, bucket, split FROM labelled"

RMSE_CONSTANT_BASELINE_SQL = f"""WITH {SPLIT_CTE}
SELECT COUNT(*) AS rows, ANY_VALUE(m.train_mean) AS train_mean,
       sqrt(AVG((m.train_mean - w.rating) * (m.train_mean - w.rating))) AS rmse
FROM warm w CROSS JOIN train_mean m"""

RESIDUAL_SUMMARY_SQL = f"""WITH {SPLIT_CTE}, e AS (SELECT abs(m.train_mean - w.rating) AS abs_error FROM warm w CROSS JOIN train_mean m)
SELECT COUNT(abs_error) AS n, AVG(abs_error) AS mean,
       CASE WHEN COUNT(abs_error) >= 2 THEN STDDEV_SAMP(abs_error) END AS stddev,
       MIN(abs_error) AS min, MAX(abs_error) AS max FROM e"""

TREND_BUCKET_USER_RATINGS_SQL_TEMPLATE = """WITH {trend_cte}, {latest_cte}
SELECT r.rating AS trend_rating, COUNT(DISTINCT l.video_id) AS videos, COUNT(*) AS ratings,
       AVG(l.rating::DOUBLE) AS mean_stars,
       CASE WHEN COUNT(*) >= 2 THEN STDDEV_SAMP(l.rating::DOUBLE) END AS stddev_stars
FROM latest l LEFT JOIN rated r USING (video_id)
GROUP BY r.rating"""


def _trend_bucket_user_ratings_sql() -> str:
    from quarry.plans.videos_sql import TREND_BUCKETS_CTE

    return TREND_BUCKET_USER_RATINGS_SQL_TEMPLATE.format(trend_cte=TREND_BUCKETS_CTE, latest_cte=LATEST_CTE)


TREND_BUCKET_USER_RATINGS_SQL = _trend_bucket_user_ratings_sql()
