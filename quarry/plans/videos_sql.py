"""Reference SQL (DuckDB dialect) for the video jobs, over tables registered as views
under their own names. Tests run each statement and compare it with the job."""

DAILY_VIEWS_CTE = """
daily AS (
  SELECT video_id, view_date, CAST(SUM(views) AS BIGINT) AS views, COUNT(*) AS reports
  FROM (SELECT DISTINCT report_id, video_id, view_date, views FROM view_reports
        WHERE views IS NOT NULL AND views >= 0)
  GROUP BY video_id, view_date
)"""

CURRENT_CATALOG_CTE = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY updated_at DESC) AS rn FROM video_catalog
  ) WHERE rn = 1
),
catalog_now AS (
  SELECT video_id, title,
         CASE WHEN video_length > 0 THEN video_length END AS video_length,
         CASE lower(regexp_replace(video_language, '^\\s+|\\s+$', '', 'g'))
              WHEN 'english' THEN 'English' WHEN 'chinese' THEN 'Chinese' WHEN 'spanish' THEN 'Spanish'
              WHEN 'french' THEN 'French' WHEN 'other' THEN 'Other' END AS video_language,
         video_upload_date,
         CASE WHEN lower(regexp_replace(video_quality, '^\\s+|\\s+$', '', 'g'))
                   IN ('240p', '360p', '480p', '720p', '1080p')
              THEN lower(regexp_replace(video_quality, '^\\s+|\\s+$', '', 'g')) END AS video_quality,
         updated_at
  FROM latest
)"""

DAILY_VIEWS_SQL = f"WITH {DAILY_VIEWS_CTE} SELECT * FROM daily"

CURRENT_CATALOG_SQL = f"WITH {CURRENT_CATALOG_CTE} SELECT * FROM catalog_now"

DAILY_VIEWS_WITH_FEATURES_SQL = f"""WITH {DAILY_VIEWS_CTE}, {CURRENT_CATALOG_CTE}
SELECT d.video_id, d.view_date, d.views, CAST(1 AS INTEGER) AS user_id, c.video_length, c.video_language,
       c.video_upload_date, c.video_quality
FROM daily d LEFT JOIN catalog_now c USING (video_id)"""

NULL_COUNTS_VIEW_REPORTS_SQL = """
SELECT column_name, null_count, rows FROM (
  SELECT 'report_id' AS column_name, COUNT(*) - COUNT(report_id) AS null_count, COUNT(*) AS rows FROM view_reports
  UNION ALL SELECT 'video_id', COUNT(*) - COUNT(video_id), COUNT(*) FROM view_reports
  UNION ALL SELECT 'view_date', COUNT(*) - COUNT(view_date), COUNT(*) FROM view_reports
  UNION ALL SELECT 'collector', COUNT(*) - COUNT(collector), COUNT(*) FROM view_reports
  UNION ALL SELECT 'views', COUNT(*) - COUNT(views), COUNT(*) FROM view_reports
  UNION ALL SELECT 'received_at', COUNT(*) - COUNT(received_at), COUNT(*) FROM view_reports)"""

NULL_COUNTS_VIDEO_CATALOG_SQL = """
SELECT column_name, null_count, rows FROM (
  SELECT 'video_id' AS column_name, COUNT(*) - COUNT(video_id) AS null_count, COUNT(*) AS rows FROM video_catalog
  UNION ALL SELECT 'title', COUNT(*) - COUNT(title), COUNT(*) FROM video_catalog
  UNION ALL SELECT 'video_length', COUNT(*) - COUNT(video_length), COUNT(*) FROM video_catalog
  UNION ALL SELECT 'video_language', COUNT(*) - COUNT(video_language), COUNT(*) FROM video_catalog
  UNION ALL SELECT 'video_upload_date', COUNT(*) - COUNT(video_upload_date), COUNT(*) FROM video_catalog
  UNION ALL SELECT 'video_quality', COUNT(*) - COUNT(video_quality), COUNT(*) FROM video_catalog
  UNION ALL SELECT 'updated_at', COUNT(*) - COUNT(updated_at), COUNT(*) FROM video_catalog)"""

DESCRIBE_DAILY_VIEWS_SQL = f"""WITH {DAILY_VIEWS_CTE}
SELECT 'video_id' AS column_name, COUNT(video_id) AS n, AVG(video_id::DOUBLE) AS mean,
       CASE WHEN COUNT(video_id) >= 2 THEN STDDEV_SAMP(video_id::DOUBLE) END AS stddev,
       MIN(video_id)::DOUBLE AS min, MAX(video_id)::DOUBLE AS max, NULL::DATE AS min_date, NULL::DATE AS max_date FROM daily
UNION ALL
SELECT 'views', COUNT(views), AVG(views::DOUBLE), CASE WHEN COUNT(views) >= 2 THEN STDDEV_SAMP(views::DOUBLE) END,
       MIN(views)::DOUBLE, MAX(views)::DOUBLE, NULL, NULL FROM daily
UNION ALL
SELECT 'view_date', COUNT(view_date), NULL, NULL, NULL, NULL, MIN(view_date), MAX(view_date) FROM daily"""

DESCRIBE_VIDEO_CATALOG_SQL = """
SELECT 'video_id' AS column_name, COUNT(video_id) AS n, AVG(video_id::DOUBLE) AS mean,
       CASE WHEN COUNT(video_id) >= 2 THEN STDDEV_SAMP(video_id::DOUBLE) END AS stddev,
       MIN(video_id)::DOUBLE AS min, MAX(video_id)::DOUBLE AS max, NULL::DATE AS min_date, NULL::DATE AS max_date
FROM video_catalog
UNION ALL
SELECT 'video_length', COUNT(video_length), AVG(video_length::DOUBLE),
       CASE WHEN COUNT(video_length) >= 2 THEN STDDEV_SAMP(video_length::DOUBLE) END,
       MIN(video_length)::DOUBLE, MAX(video_length)::DOUBLE, NULL, NULL FROM video_catalog
UNION ALL
SELECT 'video_upload_date', COUNT(video_upload_date), NULL, NULL, NULL, NULL, MIN(video_upload_date),
       MAX(video_upload_date) FROM video_catalog"""

ORPHAN_VIEW_VIDEOS_SQL = f"""WITH {DAILY_VIEWS_CTE}
SELECT video_id, COUNT(*) AS days, CAST(SUM(views) AS BIGINT) AS total_views FROM daily
WHERE video_id NOT IN (SELECT video_id FROM video_catalog WHERE video_id IS NOT NULL)
GROUP BY video_id"""

UPLOAD_DATE_FREQUENCY_SQL = f"""WITH {CURRENT_CATALOG_CTE}
SELECT video_upload_date, COUNT(*) AS videos FROM catalog_now GROUP BY video_upload_date
ORDER BY video_upload_date DESC"""

PROFILE_VIEWS_CATALOG_JOIN_SQL = f"""WITH {DAILY_VIEWS_CTE}, {CURRENT_CATALOG_CTE},
j AS (SELECT * FROM daily d LEFT JOIN catalog_now c USING (video_id))
SELECT 'video_id' AS column_name, COUNT(video_id) AS non_null, COUNT(*) - COUNT(video_id) AS null_count FROM j
UNION ALL SELECT 'view_date', COUNT(view_date), COUNT(*) - COUNT(view_date) FROM j
UNION ALL SELECT 'views', COUNT(views), COUNT(*) - COUNT(views) FROM j
UNION ALL SELECT 'reports', COUNT(reports), COUNT(*) - COUNT(reports) FROM j
UNION ALL SELECT 'title', COUNT(title), COUNT(*) - COUNT(title) FROM j
UNION ALL SELECT 'video_length', COUNT(video_length), COUNT(*) - COUNT(video_length) FROM j
UNION ALL SELECT 'video_language', COUNT(video_language), COUNT(*) - COUNT(video_language) FROM j
UNION ALL SELECT 'video_upload_date', COUNT(video_upload_date), COUNT(*) - COUNT(video_upload_date) FROM j
UNION ALL SELECT 'video_quality', COUNT(video_quality), COUNT(*) - COUNT(video_quality) FROM j
UNION ALL SELECT 'updated_at', COUNT(updated_at), COUNT(*) - COUNT(updated_at) FROM j"""

VIDEO_VIEW_TOTALS_SQL = f"""WITH {DAILY_VIEWS_CTE}
SELECT video_id, CAST(SUM(views) AS BIGINT) AS total_views, COUNT(*) AS days, SUM(views)::DOUBLE / COUNT(*) AS mean_views
FROM daily GROUP BY video_id"""

VIDEO_TOTALS_SUMMARY_SQL = f"""WITH {DAILY_VIEWS_CTE},
t AS (SELECT video_id, CAST(SUM(views) AS BIGINT) AS total_views FROM daily GROUP BY video_id)
SELECT COUNT(*) AS videos, AVG(total_views::DOUBLE) AS mean,
       STDDEV_SAMP(total_views::DOUBLE) AS stddev, MIN(total_views) AS min_total,
       MAX(total_views) AS max_total FROM t"""

ROWS_PER_VIEW_DATE_SQL = f"""WITH {DAILY_VIEWS_CTE}
SELECT view_date, COUNT(*) AS videos, CAST(SUM(views) AS BIGINT) AS views FROM daily GROUP BY view_date
ORDER BY view_date DESC"""

VIEW_DATE_BOUNDS_SQL = f"""WITH {DAILY_VIEWS_CTE}
SELECT MIN(view_date) AS first_date, CAST(MIN(view_date) + 2 AS DATE) AS start_span_end,
       CAST(MAX(view_date) - 2 AS DATE) AS end_span_start, MAX(view_date) AS last_date FROM daily"""

MEDIAN_DAILY_VIEWS_SQL = f"""WITH {DAILY_VIEWS_CTE}
SELECT CAST(percentile_disc(0.5) WITHIN GROUP (ORDER BY views) AS BIGINT) AS median, COUNT(*) AS rows FROM daily"""

TREND_BUCKETS_CTE = f"""{DAILY_VIEWS_CTE},
bounds AS (SELECT MIN(view_date) AS lo, MAX(view_date) AS hi,
                  percentile_disc(0.5) WITHIN GROUP (ORDER BY views) AS median FROM daily),
ind AS (
  SELECT d.video_id,
         round_even(AVG(d.views), 0)::DOUBLE AS mean_views,
         round_even(AVG(CASE WHEN d.view_date BETWEEN b.lo AND b.lo + 2 THEN d.views END), 0)::DOUBLE AS count_start,
         round_even(AVG(CASE WHEN d.view_date BETWEEN b.hi - 2 AND b.hi THEN d.views END), 0)::DOUBLE AS count_end,
         ANY_VALUE(b.median) AS median
  FROM daily d CROSS JOIN bounds b GROUP BY d.video_id
),
buckets AS (
  SELECT video_id, mean_views, count_start, count_end, count_start / NULLIF(count_end, 0) AS i_trend, median
  FROM ind
),
rated AS (
  SELECT video_id, mean_views, count_start, count_end, i_trend,
         CAST(CASE WHEN i_trend < 0.5 AND mean_views > median THEN 3
                   WHEN i_trend >= 0.5 AND i_trend < 1.25 AND mean_views > median THEN 2
                   ELSE 1 END AS INTEGER) AS rating
  FROM buckets
)"""

VIDEO_TREND_INDICATORS_SQL = f"""WITH {TREND_BUCKETS_CTE}
SELECT video_id, mean_views, count_start, count_end, i_trend FROM rated"""

VIDEO_TREND_BUCKETS_SQL = f"""WITH {TREND_BUCKETS_CTE}
SELECT video_id, mean_views, count_start, count_end, i_trend, rating FROM rated"""

BUCKET_FREQUENCY_SQL = f"""WITH {TREND_BUCKETS_CTE}
SELECT rating, COUNT(*) AS videos FROM rated GROUP BY rating"""

MASTER_CTE = f"""{TREND_BUCKETS_CTE}, {CURRENT_CATALOG_CTE},
last_day AS (SELECT video_id, MAX(view_date) AS last_date FROM daily GROUP BY video_id),
master AS (
  SELECT d.video_id, d.view_date, d.views, CAST(1 AS INTEGER) AS user_id, c.video_length, c.video_language,
         c.video_upload_date, c.video_quality, r.rating,
         CAST(date_diff('day', c.video_upload_date, l.last_date) AS INTEGER) AS days_from_upload_to_last_view
  FROM daily d LEFT JOIN catalog_now c USING (video_id) JOIN rated r USING (video_id)
       JOIN last_day l USING (video_id)
)"""

VIDEO_MASTER_TABLE_SQL = f"WITH {MASTER_CTE} SELECT * FROM master"

BUCKET_DRILLDOWN_SQL = f"WITH {MASTER_CTE} SELECT * FROM master WHERE rating = 3"

HOT_LANGUAGE_SHARES_SQL = f"""WITH {MASTER_CTE}
SELECT video_language, COUNT(*) AS rows, COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM master WHERE rating = 3 GROUP BY video_language"""

HOT_QUALITY_SHARES_SQL = f"""WITH {MASTER_CTE}
SELECT video_quality, COUNT(*) AS rows, COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM master WHERE rating = 3 GROUP BY video_quality"""

RATING_AGE_DISTRIBUTION_SQL = f"""WITH {MASTER_CTE}
SELECT rating, days_from_upload_to_last_view, COUNT(*) AS rows FROM master
GROUP BY rating, days_from_upload_to_last_view ORDER BY rating, days_from_upload_to_last_view NULLS FIRST"""

HOT_SEGMENT_PROFILE_SQL = f"""WITH {MASTER_CTE}, hot AS (SELECT * FROM master WHERE rating = 3)
SELECT 'views' AS column_name, COUNT(views) AS n, AVG(views::DOUBLE) AS mean,
       CASE WHEN COUNT(views) >= 2 THEN STDDEV_SAMP(views::DOUBLE) END AS stddev,
       MIN(views)::DOUBLE AS min, MAX(views)::DOUBLE AS max FROM hot
UNION ALL SELECT 'video_length', COUNT(video_length), AVG(video_length::DOUBLE),
       CASE WHEN COUNT(video_length) >= 2 THEN STDDEV_SAMP(video_length::DOUBLE) END,
       MIN(video_length)::DOUBLE, MAX(video_length)::DOUBLE FROM hot
UNION ALL SELECT 'days_from_upload_to_last_view', COUNT(days_from_upload_to_last_view),
       AVG(days_from_upload_to_last_view::DOUBLE),
       CASE WHEN COUNT(days_from_upload_to_last_view) >= 2 THEN STDDEV_SAMP(days_from_upload_to_last_view::DOUBLE) END,
       MIN(days_from_upload_to_last_view)::DOUBLE, MAX(days_from_upload_to_last_view)::DOUBLE FROM hot"""

TOP_VIDEOS_BY_TOTAL_VIEWS_SQL = f"""WITH {DAILY_VIEWS_CTE},
t AS (SELECT video_id, CAST(SUM(views) AS BIGINT) AS total_views FROM daily GROUP BY video_id)
SELECT CAST(row_number() OVER (ORDER BY total_views DESC, video_id) AS INTEGER) AS rank, video_id, total_views
FROM t QUALIFY rank <= 20"""

DAILY_VIEWS_BY_LANGUAGE_SQL = f"""WITH {DAILY_VIEWS_CTE}, {CURRENT_CATALOG_CTE}
SELECT d.view_date, c.video_language, COUNT(*) AS videos, CAST(SUM(d.views) AS BIGINT) AS views
FROM daily d LEFT JOIN catalog_now c USING (video_id) GROUP BY d.view_date, c.video_language"""

MERGE_LATE_VIEW_REPORTS_SQL = """
SELECT video_id, view_date, CAST(SUM(views) AS BIGINT) AS views, COUNT(*) AS reports,
       MAX(received_at) AS last_received_at
FROM (SELECT DISTINCT report_id, video_id, view_date, views, received_at FROM view_reports
      WHERE views IS NOT NULL AND views >= 0)
GROUP BY video_id, view_date"""

ON_TIME_DAILY_VIEWS_CTE = """
daily AS (
  SELECT video_id, view_date, CAST(SUM(views) AS BIGINT) AS views, COUNT(*) AS reports
  FROM (SELECT DISTINCT report_id, video_id, view_date, views FROM view_reports
        WHERE views IS NOT NULL AND views >= 0
          AND received_at <= CAST(view_date AS TIMESTAMP) + INTERVAL 72 HOUR)
  GROUP BY video_id, view_date
)"""

STREAM_DAILY_VIEWS_SQL = f"WITH {ON_TIME_DAILY_VIEWS_CTE} SELECT * FROM daily"

STREAM_VIDEO_TREND_BUCKETS_SQL = (
    "WITH " + TREND_BUCKETS_CTE.replace(DAILY_VIEWS_CTE, ON_TIME_DAILY_VIEWS_CTE)
    + " SELECT video_id, mean_views, count_start, count_end, i_trend, rating FROM rated"
)

COLLECTOR_REPORT_QUALITY_SQL = """
WITH per_report AS (
  SELECT collector, report_id, COUNT(*) AS copies,
         bool_or(views IS NULL) AS null_views, bool_or(views < 0) AS negative_views,
         bool_or(received_at > CAST(view_date AS TIMESTAMP) + INTERVAL 72 HOUR) AS late
  FROM view_reports GROUP BY collector, report_id
)
SELECT collector, SUM(copies)::BIGINT AS rows, COUNT(*) AS reports, (SUM(copies) - COUNT(*))::BIGINT AS resent_copies,
       SUM(CASE WHEN null_views THEN 1 ELSE 0 END)::BIGINT AS null_views,
       SUM(CASE WHEN negative_views THEN 1 ELSE 0 END)::BIGINT AS negative_views,
       SUM(CASE WHEN late THEN 1 ELSE 0 END)::BIGINT AS late_reports,
       SUM(CASE WHEN late THEN 1 ELSE 0 END) / COUNT(*) AS late_share
FROM per_report GROUP BY collector"""

REPORT_DELAY_HISTOGRAM_SQL = """
WITH r AS (
  SELECT DISTINCT report_id, view_date, views, received_at FROM view_reports WHERE views IS NOT NULL AND views >= 0
),
h AS (
  SELECT CAST(date_diff('day', view_date, CAST(received_at AS DATE)) AS INTEGER) AS delay_days,
         COUNT(*) AS reports, CAST(SUM(views) AS BIGINT) AS views
  FROM r GROUP BY 1
)
SELECT delay_days, reports, views,
       SUM(reports) OVER (ORDER BY delay_days ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / SUM(reports) OVER ()
         AS cumulative_share
FROM h ORDER BY delay_days"""
