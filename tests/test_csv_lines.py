"""Field splitting on made-up lines that real manifests rarely hold."""

from pyspark.sql import functions as F
from quarry.plans import videos
from quarry.sources.csv_lines import record_pattern, split_fields, unquote


def test_empty_first_fields_and_long_quoted_fields(spark):
    long = "x," * 25_000
    lines = {",5": [None, "5"], ",,": [None, None, None], "": [None], f'1,"{long}",b': ["1", long, "b"], '"a ""b""",': ['a "b"', None]}
    df = spark.createDataFrame([(k,) for k in lines], "line string")
    got = df.select("line", F.transform(split_fields(F.col("line")), unquote).alias("fields")).collect()
    assert {r["line"]: r["fields"] for r in got} == lines
    assert df.where(F.col("line").rlike(record_pattern(["int", "string", "string"]))).count() == 2


def test_view_totals_by_hand(spark, tmp_path):
    day = "DATE'2026-03-0"
    rows = [(1, 7, 1, 10), (2, 7, 1, 5), (2, 7, 1, 5), (3, 7, 2, 2), (4, 8, 5, 3), (5, 8, 5, -1)]
    values = ", ".join(f"({r}L, {v}L, {day}{d}', 'c', {n}L, TIMESTAMP_NTZ'2026-03-09 00:00:00')" for r, v, d, n in rows)
    spark.sql(f"SELECT * FROM VALUES {values} t(report_id, video_id, view_date, collector, views, received_at)").write.parquet(f"{tmp_path}/view_reports.parquet")
    tables = str(tmp_path)
    assert sorted(map(tuple, videos.video_view_totals(spark, tables).collect())) == [(7, 17, 2, 8.5), (8, 3, 1, 3.0)]
    summary = videos.video_totals_summary(spark, tables)
    assert summary.columns == ["videos", "mean", "stddev", "min_total", "max_total"]
    assert (summary.first()["videos"], summary.first()["mean"], summary.first()["max_total"]) == (2, 10.0, 17)
    assert [str(d) for d in videos.view_date_bounds(spark, tables).first()] == ["2026-03-01", "2026-03-03", "2026-03-03", "2026-03-05"]
    assert [(str(d), n) for d, n in videos.video_daily_series(spark, tables, 7).collect()] == [("2026-03-01", 15), ("2026-03-02", 2)]
