"""Reference SQL (DuckDB dialect) for the point jobs, over tables registered as views
under their own names. Pairs are found by brute force (every pair tested), which
is only practical on small tables and is what makes it a useful reference."""

SCANNED_POINTS_CTE = r"""
scanned AS (
  SELECT file_name, line_no,
         regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,"]*)', 1) AS f
  FROM point_lines WHERE length(line) > 0
),
fields AS (
  SELECT file_name, line_no,
         CASE WHEN f[1] LIKE '"%' THEN replace(f[1][2:length(f[1]) - 1], '""', '"') ELSE f[1] END AS t0,
         CASE WHEN f[2] LIKE '"%' THEN replace(f[2][2:length(f[2]) - 1], '""', '"') ELSE f[2] END AS t1
  FROM scanned
),
pos_fields AS (
  SELECT file_name, line_no, CASE WHEN length(t0) > 0 THEN t0 END AS _c0, CASE WHEN length(t1) > 0 THEN t1 END AS _c1
  FROM fields
),
decimal_points AS (
  SELECT file_name, line_no,
         CASE WHEN regexp_full_match(regexp_replace(_c0, '^\s+|\s+$', '', 'g'), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(regexp_replace(_c0, '^\s+|\s+$', '', 'g') AS DECIMAL(24,20)) END AS x,
         CASE WHEN regexp_full_match(regexp_replace(_c1, '^\s+|\s+$', '', 'g'), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(regexp_replace(_c1, '^\s+|\s+$', '', 'g') AS DECIMAL(24,20)) END AS y
  FROM pos_fields
),
pts AS (
  SELECT file_name, line_no, x::DOUBLE AS x, y::DOUBLE AS y FROM decimal_points WHERE x IS NOT NULL AND y IS NOT NULL
),
pairs AS (
  SELECT a.file_name AS left_file, a.line_no AS left_line, b.file_name AS right_file, b.line_no AS right_line,
         sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
  FROM pts a JOIN pts b ON abs(a.x - b.x) < 2 AND abs(a.y - b.y) < 2
  WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) < 2
)"""

SCAN_POINT_LINES_SQL = f"WITH {SCANNED_POINTS_CTE} SELECT file_name, line_no, _c0, _c1 FROM pos_fields"

POINT_DECIMAL_CAST_SQL = f"WITH {SCANNED_POINTS_CTE} SELECT file_name, line_no, x, y FROM decimal_points"

POINT_CSV_ENVELOPE_SQL = f"""WITH {SCANNED_POINTS_CTE}
SELECT min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y,
       CASE WHEN min(x) IS NOT NULL THEN [{{'x': min(x), 'y': min(y)}}, {{'x': min(x), 'y': max(y)}},
            {{'x': max(x), 'y': max(y)}}, {{'x': max(x), 'y': min(y)}}, {{'x': min(x), 'y': min(y)}}] END AS envelope
FROM pts"""

POINT_CSV_DISTANCE_JOIN_SQL = f"WITH {SCANNED_POINTS_CTE} SELECT * FROM pairs"

POINT_NEIGHBOR_COUNTS_SQL = f"""WITH {SCANNED_POINTS_CTE}
SELECT left_file AS file_name, left_line AS line_no, COUNT(*) - 1 AS neighbors FROM pairs GROUP BY 1, 2"""
