"""Mix sources to target sizes by entropy balancing.

Each document gets a rate, the number of times the mix should hold it. Among
all rates between 0 and ``most`` that give every source its target number of
words, entropy balancing takes those closest to one in relative entropy. These
are exponential tilts ``min(most, exp(m * size))`` with one multiplier ``m`` for
each source, found by Newton steps on the convex dual. A step is one
aggregation over counts of equal sizes, and the multipliers stay in a table.
Rates are then rounded to whole copies so that the errors of a source cancel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.text import map_texts
from quarry.session import materialized

WEIGHTS = (3, 1, 2)
ROWS_PER_BIN = 100_000


def word_counts(df: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """``keep`` columns and ``size``, the number of words between ASCII white space (0 for null)."""

    def compute(texts: list[bytes | None]) -> list[pa.Array]:
        return [pa.array([len(t.split()) if t else 0 for t in texts], pa.int64())]

    return map_texts(df, compute, "size long", text_col, keep)


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``(source, source_size, target)``: ``share`` of all words dealt by weight, no source above ``most`` times its size.

    Sources take the weights in turn, by code point with null last. What a
    capped source can't take goes to the others by weight, so each target is the
    smaller of its cap and ``level * weight`` for one common level. The windows run
    over one row for each source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double")
    cap = most * F.col("source_size")
    full = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = full.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    leveled = totals.select("*", weight.alias("weight"), cap.alias("cap")).select(
        "*",
        ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
         / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))).alias("level"),
    )  # the level that holds if exactly the sources before this one are capped
    fits = F.col("level") * F.col("weight") <= F.col("cap")
    settled = F.min(F.when(fits, F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)["level"]  # the first that fits
    target = F.least("cap", F.coalesce(settled * F.col("weight"), F.col("cap")))
    return leveled.select("source", "source_size", target.alias("target"))


def tilt(x: Column, most: float) -> Column:
    """The rate of a document of size ``x`` (in units of its source's mean size) under the multiplier ``m``."""
    return F.least(F.lit(most), F.exp(F.least(F.col("m") * x, F.lit(50.0))))


def multipliers(sizes: DataFrame, targets: DataFrame, most: float = 2.0, tolerance: float = 1e-6, steps: int = 60) -> DataFrame:
    """``(source, mean_size, m)`` such that the tilted rates give each source its target.

    Every source keeps the interval that holds its solution; a Newton step that
    leaves the interval is replaced by its middle, so the steps always converge.
    """
    spark = sizes.sparkSession
    counts = sizes.filter("size > 0").groupBy("source", "size").agg(F.count("*").alias("n"))
    means = counts.groupBy("source").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean_size"))
    means = means.withColumnRenamed("source", "s")
    counts = counts.join(means, F.col("source").eqNullSafe(F.col("s"))).select(
        "source", (F.col("size") / F.col("mean_size")).alias("x"), "n"
    )
    counts = materialized(spark, counts, "mixing-counts")
    inner = targets.filter(F.col("target") < most * F.col("source_size"))  # at its cap a source takes everything ``most`` times
    goals = inner.join(means, F.col("source").eqNullSafe(F.col("s"))).select("source", "mean_size", (F.col("target") / F.col("mean_size")).alias("goal"))
    state = goals.select("*", F.lit(0.0).alias("m"), F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"), F.lit(1.0).alias("error"))
    state = materialized(spark, state, "mixing-multipliers")
    for _ in range(steps):
        now = state.withColumnRenamed("source", "s")
        tilted = counts.join(now, F.col("source").eqNullSafe(F.col("s")))
        rate, moves = tilt(F.col("x"), most), F.col("m") * F.col("x") < float(np.log(most))
        sums = tilted.groupBy("source", "mean_size", "goal", "m", "low", "high").agg(
            F.sum(F.col("n") * F.col("x") * rate).alias("got"),
            F.sum(F.when(moves, F.col("n") * F.col("x") * F.col("x") * rate).otherwise(0.0)).alias("slope"),
        )
        short = F.col("got") < F.col("goal")
        low, high = F.when(short, F.col("m")).otherwise(F.col("low")), F.when(short, F.col("high")).otherwise(F.col("m"))
        newton = F.col("m") + (F.col("goal") - F.col("got")) / F.when(F.col("slope") > 0, F.col("slope"))
        error = F.abs(F.col("got") - F.col("goal")) / F.greatest("goal", F.lit(1e-9))
        step = F.when((newton > F.col("l")) & (newton < F.col("h")), newton).otherwise((F.col("l") + F.col("h")) / 2)
        moved = sums.select("*", low.alias("l"), high.alias("h"), error.alias("error")).select(
            "source", "mean_size", "goal", F.when(F.col("error") < tolerance, F.col("m")).otherwise(step).alias("m"),
            F.col("l").alias("low"), F.col("h").alias("high"), "error",
        )
        state = materialized(spark, moved, "mixing-multipliers")
        if (state.agg(F.max("error")).first()[0] or 0.0) < tolerance:
            break
    return state.select("source", "mean_size", "m")


def rounded(sizes: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """Whole copies next to each rate; going from the largest document to the smallest, each choice offsets the error so far."""
    copies, owed = np.zeros(len(sizes), np.int64), 0.0
    for i, (size, rate) in enumerate(zip(sizes.tolist(), rates.tolist(), strict=True)):
        low = int(rate + 1e-9)
        owed += size * (rate - low)
        if owed > size / 2 and rate - low > 1e-9:
            copies[i], owed = low + 1, owed - size
        else:
            copies[i] = low
    return copies


def mixed_copies(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", share: float = 1.5, most: float = 2.0,
    weights: tuple[int, ...] = WEIGHTS,
) -> DataFrame:
    """``(id_col, size, source_size, target, copies, taken)`` for every row of ``df``.

    ``size`` counts words, ``copies`` (0 up to ``most``) how often the mix takes the
    row, and ``taken`` the words that makes. Null sources form a source of their
    own. A null id is like any other. Null and empty texts have size 0 and one copy. Reruns agree, as choices
    depend on sizes and hashes of ids; rows that repeat an id and size may share
    their copies in any order.
    """
    spark = df.sparkSession
    named = df.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{source_col}`").alias("source"), F.col(f"`{text_col}`").alias("text"))
    sizes = materialized(spark, word_counts(named, "text", ["id", "source"]), "mixing-sizes")
    targets = materialized(spark, source_targets(sizes, share, most, weights), "mixing-targets")
    tilts = multipliers(sizes, targets, most)
    rows_of = sizes.groupBy("source").agg(F.count("*").alias("rows"))
    per_source = (
        targets.join(rows_of.withColumnRenamed("source", "r"), F.col("source").eqNullSafe(F.col("r")))
        .join(tilts.withColumnRenamed("source", "t"), F.col("source").eqNullSafe(F.col("t")), "left")
        .select(F.col("source").alias("s"), "source_size", "target", "rows", "mean_size", "m")
    )
    x = F.col("size") / F.col("mean_size")
    bins = F.ceil(F.col("rows") / ROWS_PER_BIN)
    rated = sizes.join(per_source, F.col("source").eqNullSafe(F.col("s"))).select(
        F.col("id").cast("string").alias("id"),  # pandas would turn whole numbers beside a null into doubles
        "size", "source_size", "target",
        F.when(F.col("size") == 0, 1.0).when(F.col("target") >= most * F.col("source_size"), most).otherwise(tilt(x, most)).alias("rate"),
        F.xxhash64("source", F.pmod(F.xxhash64("id"), bins)).alias("bin"), F.xxhash64("id").alias("tie"),
    )

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        order = np.lexsort((rows["tie"], -rows["size"]))
        rows = rows.iloc[order].reset_index(drop=True)
        rows["copies"] = rounded(rows["size"].to_numpy(), rows["rate"].to_numpy())
        return rows.drop(columns=["tie", "rate", "bin"])

    id_type = dict(df.dtypes)[id_col]
    chosen = rated.groupBy("bin").applyInPandas(
        choose, "id string, size long, source_size long, target double, copies long"
    )
    return chosen.select(F.col("id").cast(id_type).alias(id_col), "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def mix(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: every row of ``df`` as many times as its source's target asks for."""
    copies = mixed_copies(df, id_col, text_col, source_col).groupBy(F.col(id_col).alias("\u0001id")).agg(F.max("copies").alias("\u0001copies"))
    return (
        df.join(copies, F.col(id_col).eqNullSafe(F.col("\u0001id")))
        .withColumn("\u0001copy", F.explode(F.array_repeat(F.lit(1), F.col("\u0001copies").cast("int"))))
        .select(*df.columns)
    )
