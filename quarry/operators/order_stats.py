"""Exact and approximate order statistics without gathering a column in one task.

Spark's ``percentile_disc`` merges a count for every distinct value in a single
final buffer. Here distinct values are counted in parallel, split into ranges
by approximate quantiles, and running totals are formed per range plus an
offset per range; only the per-range totals (a few hundred rows) are global.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import materialized

DEFAULT_RANGES = 256


def range_count(df: DataFrame) -> int:
    """Value ranges to use: at least 256, and four per core of the cluster, so the
    per-range windows keep every core busy however large the cluster is."""
    return max(DEFAULT_RANGES, 4 * df.sparkSession.sparkContext.defaultParallelism)


def _split_probabilities(ranges: int) -> list[float]:
    return [i / ranges for i in range(1, ranges)]


def _splits_from(quantiles) -> list[float]:
    inner = sorted({float(v) for v in (quantiles or []) if v is not None and not math.isnan(v)})
    return [-math.inf, *inner, math.inf]


def _range_splits(df: DataFrame, col: str, ranges: int) -> list[float]:
    """Strictly increasing split points that cut ``col`` into about ``ranges`` ranges."""
    probs = _split_probabilities(ranges)
    row = df.agg(F.percentile_approx(F.col(col).cast("double"), probs, 10000).alias("q")).first()
    return _splits_from(row["q"])


def with_range_bucket(df: DataFrame, col: str, ranges: int = DEFAULT_RANGES, splits: list[float] | None = None) -> DataFrame:
    """Add ``__range``, the index of the value range that holds ``col``."""
    splits = splits or _range_splits(df, col, ranges)
    staged = df.withColumn("__key_d", F.col(col).cast("double"))
    out = Bucketizer(splits=splits, inputCol="__key_d", outputCol="__range").transform(staged)
    return out.drop("__key_d")


def running_totals(
    df: DataFrame, order_col: str, sum_cols: Sequence[str], ranges: int | None = None,
    splits: list[float] | None = None, by: Sequence[str] = (),
) -> DataFrame:
    """For rows with distinct, non-NULL ``order_col``, add ``<c>_before``: the sum of
    ``c`` over all rows with a smaller ``order_col``, in each group of the ``by``
    columns (never NULL) on its own.

    Rows are bucketed into value ranges; a window per range gives the running
    total inside it and a window over the (few) range totals gives each range's
    offset, so no single task sees more than one range.
    """
    bucketed = with_range_bucket(df, order_col, ranges or range_count(df), splits)
    totals = bucketed.groupBy(*by, "__range").agg(*[F.sum(c).alias(f"__tot_{c}") for c in sum_cols])
    w_off = Window.partitionBy(*by).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "__range",
        *[F.coalesce(F.sum(f"__tot_{c}").over(w_off), F.lit(0)).alias(f"__off_{c}") for c in sum_cols],
    )
    w_in = Window.partitionBy(*by, "__range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    inner = bucketed.select(
        "*", *[F.coalesce(F.sum(c).over(w_in), F.lit(0)).alias(f"__in_{c}") for c in sum_cols]
    )
    joined = inner.join(offsets if by else F.broadcast(offsets), [*by, "__range"])
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"__off_{c}") + F.col(f"__in_{c}")).alias(f"{c}_before") for c in sum_cols],
    )


def exact_order_statistics(df: DataFrame, col: str, probabilities: Sequence[float]) -> DataFrame:
    """Exact discrete quantiles of ``col``: for each p the value at 1-based ascending
    position ceil(p * n) (position 1 when p * n < 1), always an actual element.

    Returns one row with ``rows`` (= n, the non-NULL count) and ``q0``, ``q1``, ...
    in the order of ``probabilities``; the quantiles are NULL when n is 0.
    """
    values = df.select(F.col(col).alias("v")).where(F.col("v").isNotNull())
    counts = values.groupBy("v").agg(F.count(F.lit(1)).alias("cnt"))
    stats = counts.agg(
        F.sum("cnt").alias("n"),
        F.percentile_approx(F.col("v").cast("double"), _split_probabilities(range_count(df)), 10000).alias("q"),
    ).first()
    n = stats["n"] or 0
    spark = df.sparkSession
    if n == 0:
        return spark.range(1).select(
            F.lit(0).cast("long").alias("rows"),
            *[F.lit(None).cast(df.schema[col].dataType).alias(f"q{i}") for i in range(len(probabilities))],
        )
    ranked = running_totals(counts, "v", ["cnt"], splits=_splits_from(stats["q"]))
    picks = []
    for i, p in enumerate(probabilities):
        target = max(1, math.ceil(float(p) * n))
        hit = (F.col("cnt_before") < target) & (F.col("cnt_before") + F.col("cnt") >= target)
        picks.append(F.min(F.when(hit, F.col("v"))).alias(f"q{i}"))
    return ranked.agg(*picks).select(
        F.lit(n).cast("long").alias("rows"), *[f"q{i}" for i in range(len(probabilities))]
    )


def approx_quantiles(df: DataFrame, col: str, probabilities: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """``percentile_approx`` with rank error at most n / accuracy, plus the exact count."""
    x = F.col(col)
    return df.agg(
        F.count(x).alias("rows"),
        F.percentile_approx(x, list(probabilities), accuracy).alias("q"),
    ).select("rows", *[F.col("q")[i].alias(f"q{i}") for i in range(len(probabilities))])


def prefix_lower_medians(df: DataFrame, order_col: str, value_col: str, ranges: int = DEFAULT_RANGES) -> DataFrame:
    """``(order_col, median)``: for each value of ``order_col`` the exact lower median over all rows up to it.

    Counts for each value range and step tell which range holds a step's median, and
    only that range's values are counted again for the step. ``order_col`` has few
    values, such as days: at most ``ranges`` rows for each of them reach the driver. Neither column is NULL.
    """
    counts = df.groupBy(order_col, value_col).agg(F.count("*").alias("n"))
    counts = materialized(df.sparkSession, with_range_bucket(counts, value_col, ranges), "value_counts")
    by_step: dict = {}
    for step, part, n in counts.groupBy(order_col, "__range").agg(F.sum("n")).collect():
        by_step.setdefault(step, []).append((int(part), n))
    totals, targets = [0] * (ranges + 1), []
    for step in sorted(by_step):
        for part, n in by_step[step]:
            totals[part] += n
        place = (sum(totals) + 1) // 2
        for part, n in enumerate(totals):
            if place <= n:
                targets.append((step, float(part), place))
                break
            place -= n
    schema = T.StructType([T.StructField("__step", df.schema[order_col].dataType), T.StructField("__range", T.DoubleType()), T.StructField("place", T.LongType())])
    wanted = F.broadcast(df.sparkSession.createDataFrame(targets, schema))
    near = counts.join(wanted, "__range").where(F.col(order_col) <= F.col("__step")).groupBy("__step", "place", value_col).agg(F.sum("n").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("__step").orderBy(value_col))
    reached = near.withColumn("so_far", so_far).where(F.col("so_far") >= F.col("place"))
    return reached.groupBy(F.col("__step").alias(order_col)).agg(F.min(value_col).alias("median"))
