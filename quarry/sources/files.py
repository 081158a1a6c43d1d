"""Readers for raw files on disk, producing the table shapes the jobs take.

* :func:`read_lines` turns CSV (or any text) files into ``(file_name, line_no,
  line)`` rows, the shape of ``manifest_lines`` and ``point_lines``.
* :func:`read_shapefiles` turns folders of ``.shp`` files into ``(file_name,
  folder, content)`` rows, the shape of ``shape_files``.

Large files are read in splits. Lines are counted by split, and a line's number is
its place in its split plus the lines of the splits before it, so no task has to
see a whole file.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, base: str | None = None) -> DataFrame:
    """Every physical line of the text files under ``path`` (a file, folder or glob).

    ``file_name`` is the path relative to ``base`` when given, else the full path.
    Line breaks are removed; empty lines are kept (the parsers skip them).
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("__path"), F.col("_metadata.file_block_start").alias("__split"),
        F.monotonically_increasing_id().alias("__pos"), F.col("value").alias("line"),
    )
    earlier = Window.partitionBy("__path").orderBy("__split").rowsBetween(Window.unboundedPreceding, -1)
    splits = raw.groupBy("__path", "__split").agg(F.min("__pos").alias("__first"), F.count("*").alias("__lines"))
    splits = splits.withColumn("__before", F.coalesce(F.sum("__lines").over(earlier), F.lit(0)))
    name = F.col("__path")
    if base:
        prefix = base.rstrip("/") + "/"
        name = F.regexp_replace(F.regexp_replace(name, "^file:", ""), "^" + _regex_literal(prefix), "")
    line_no = F.col("__before") + F.col("__pos") - F.col("__first") + 1
    return raw.join(splits, ["__path", "__split"]).select(name.alias("file_name"), line_no.alias("line_no"), "line")


def read_shapefiles(spark: SparkSession, path: str, base: str | None = None) -> DataFrame:
    """``.shp`` files under ``path`` as (file_name, folder, content); folder is the
    name of the directory holding the file (e.g. ``polygons`` or ``points``)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.shp").option("recursiveFileLookup", "true").load(path)
    name = F.regexp_replace(F.col("path"), "^file:", "")
    if base:
        name = F.regexp_replace(name, "^" + _regex_literal(base.rstrip("/") + "/"), "")
    folder = F.element_at(F.split(F.regexp_replace(F.col("path"), "/[^/]*$", ""), "/"), -1)
    return files.select(name.alias("file_name"), folder.alias("folder"), F.col("content"))


def _regex_literal(text: str) -> str:
    return "".join("\\" + c if c in r"\.^$|?*+()[]{}" else c for c in text)
