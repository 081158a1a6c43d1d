"""Headerless point CSV delivered as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.once import computed_once
from quarry.sources.csv_lines import split_fields, unquote

DECIMAL_TEXT = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"
COORDINATE_TYPE = "decimal(24,20)"  # four digits before the point, twenty after


def scan_lines(lines: DataFrame) -> DataFrame:
    """Positional string fields ``_c0``, ``_c1`` of every non-empty line.

    Fields are split at commas (double quotes protect commas); text is kept as
    is, an empty or missing field is NULL and fields after the second are ignored.
    """
    staged = computed_once(lines.where(F.length("line") > 0), ["file_name", "line_no"], {"__f": split_fields(F.col("line"))})
    return computed_once(
        staged, ["file_name", "line_no"],
        {"_c0": unquote(F.get(F.col("__f"), 0)), "_c1": unquote(F.get(F.col("__f"), 1))},
    )


def decimal_coordinate(text) -> F.Column:
    """Text to Decimal(24,20): surrounding space ignored; NULL for text that is no
    decimal number or whose absolute value is 10000 or more."""
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(COORDINATE_TYPE))


def decimal_points(scanned: DataFrame) -> DataFrame:
    return computed_once(
        scanned, ["file_name", "line_no"], {"x": decimal_coordinate(F.col("_c0")), "y": decimal_coordinate(F.col("_c1"))}
    )


def located_points(decimal: DataFrame) -> DataFrame:
    """Rows with both coordinates, as doubles: the points that joins and envelopes use."""
    return decimal.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select(
        "file_name", "line_no", F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y")
    )
