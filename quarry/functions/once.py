"""Evaluate expensive column expressions exactly once per row.

A filter on a projected column is pushed below the projection by Catalyst,
which substitutes the column's expression into the predicate; when that
expression is a parse (regular expressions, array splitting) the parse then
runs once per reference. Columns produced by a generator cannot be pushed
through, so emitting the parsed values with ``inline`` of a one-element array
pins the parse to one evaluation per row, before any later filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, keep: Sequence[str], columns: dict[str, Column]) -> DataFrame:
    """``keep`` columns plus ``columns`` (name -> expression), each evaluated once per row."""
    packed = F.struct(*[F.col(k).alias(k) for k in keep], *[expr.alias(name) for name, expr in columns.items()])
    return df.select(F.inline(F.array(packed)))
