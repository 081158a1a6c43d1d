"""Typed summary statistics and NULL counts, each computed in one aggregate pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _stack(df_one_row: DataFrame, rows: list[list[Column]], names: list[str]) -> DataFrame:
    """Turn one wide row into one row per entry of ``rows`` (an unpivot via inline)."""
    structs = [F.struct(*[c.alias(n) for c, n in zip(r, names)]) for r in rows]
    return df_one_row.select(F.inline(F.array(*structs)))


def describe(
    df: DataFrame,
    numeric: Sequence[str],
    dates: Sequence[str] = (),
    with_dates: bool = True,
) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column.

    One aggregate computes every statistic; the result has one row per column
    with typed values (doubles, dates), unlike ``DataFrame.describe`` which
    returns strings and skips date columns. ``stddev`` is NULL below two values.
    Date columns get ``n``, ``min_date`` and ``max_date`` only.
    """
    aggs = []
    for c in numeric:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__sd"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    for c in dates:
        d = F.col(c).cast("date")
        aggs += [F.count(d).alias(f"{c}__n"), F.min(d).alias(f"{c}__min"), F.max(d).alias(f"{c}__max")]
    one = df.agg(*aggs)
    null_d = F.lit(None).cast("double")
    null_date = F.lit(None).cast("date")
    rows = []
    for c in numeric:
        n = F.col(f"{c}__n")
        row = [
            F.lit(c),
            n,
            F.col(f"{c}__mean"),
            F.when(n >= 2, F.col(f"{c}__sd")),
            F.col(f"{c}__min"),
            F.col(f"{c}__max"),
        ]
        if with_dates:
            row += [null_date, null_date]
        rows.append(row)
    for c in dates:
        rows.append(
            [F.lit(c), F.col(f"{c}__n"), null_d, null_d, null_d, null_d,
             F.col(f"{c}__min"), F.col(f"{c}__max")]
        )
    names = ["column_name", "n", "mean", "stddev", "min", "max"]
    if with_dates:
        names += ["min_date", "max_date"]
    return _stack(one, rows, names)


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NULLs per column and the total row count, in one pass.

    NaN is a value, not a NULL, and so is an empty string.
    """
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.sum(F.col(c).isNull().cast("long")).alias(f"{i}__nulls") for i, c in enumerate(columns)]
    one = df.agg(*aggs)
    rows = [
        [F.lit(c), F.coalesce(F.col(f"{i}__nulls"), F.lit(0).cast("long")), F.col("__rows")]
        for i, c in enumerate(columns)
    ]
    return _stack(one, rows, ["column_name", "null_count", "rows"])


def filled_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Non-NULL and NULL counts per column, in one pass."""
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count(F.col(c)).alias(f"{i}__filled") for i, c in enumerate(columns)]
    one = df.agg(*aggs)
    rows = [
        [F.lit(c), F.col(f"{i}__filled"), F.col("__rows") - F.col(f"{i}__filled")]
        for i, c in enumerate(columns)
    ]
    return _stack(one, rows, ["column_name", "non_null", "null_count"])
