"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def part_of(id_col: str, parts: int) -> Column:
    """A stable part number from 0 to ``parts - 1`` for each id: its decimal text's CRC-32."""
    return F.crc32(F.col(f"`{id_col}`").cast("string")) % parts


def bounded_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """``docs`` that have a label, with it, at most ``per_class`` for each label.

    ``docs`` has a column ``id`` and ``labels`` the columns ``id`` and ``label``. Rows are
    taken in the order of a hash of their id, so the sample is the same each time.
    It is small whatever the tables' size, and so may be broadcast.
    """
    order = Window.partitionBy("label").orderBy("turn", "id")
    known = labels.filter("id IS NOT NULL AND label IS NOT NULL").groupBy("id").agg(F.min("label").alias("label"))
    sizes = known.groupBy("label").agg(F.count("*").alias("n"))
    early = (  # about twice as many as needed of each label, so that no label's rows meet in one task
        known.withColumn("turn", F.pmod(F.xxhash64("id"), F.lit(2**31)) / 2.0**31)
        .join(F.broadcast(sizes), "label")  # a row for each label, so nothing is dealt out by label before the filter
        .filter(F.col("turn") * F.col("n") < 2 * per_class + 100)
    )
    few = early.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_class)
    return docs.join(F.broadcast(few.select("id", "label", "place")), "id")
