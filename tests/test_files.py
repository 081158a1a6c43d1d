"""Round trips: tables written out as raw files and read back with the file readers."""

import os

from quarry.plans import passengers, spatial
from quarry.sources.files import read_lines


def _write_text_files(lines_df, root):
    by_file = {}
    for r in lines_df.collect():
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    for name, rows in by_file.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="\n") as fh:
            fh.write("\n".join(line for _, line in sorted(rows)) + "\n")


def test_csv_files_read_back_as_the_line_table(spark, sf0001, scratch):
    lines = spark.read.parquet(f"{sf0001}/manifest_lines.parquet")
    _write_text_files(lines, scratch)
    back = read_lines(spark, os.path.join(scratch, "manifest"), base=scratch)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in lines.collect())
    want = sorted(tuple(r) for r in passengers.parse_manifest(lines).collect())
    assert sorted(tuple(r) for r in passengers.parse_manifest(back).collect()) == want


def test_point_files_give_the_same_points(spark, sf0001, scratch):
    lines = spark.read.parquet(f"{sf0001}/point_lines.parquet")
    _write_text_files(lines, scratch)
    back = read_lines(spark, os.path.join(scratch, "points"), base=scratch)
    assert sorted(tuple(r) for r in spatial.points_of(back).collect()) == sorted(tuple(r) for r in spatial.points_of(lines).collect())


def test_line_numbers_of_a_file_read_in_many_splits(spark, scratch):
    for name, n in (("a.csv", 3000), ("b.csv", 1700)):
        with open(f"{scratch}/{name}", "w") as file:
            file.writelines(f"{k}{'x' * (k % 13)}\n" for k in range(1, n + 1))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000b")
    try:
        got = read_lines(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == 4700
    assert all(int(r["line"].rstrip("x")) == r["line_no"] for r in got)
