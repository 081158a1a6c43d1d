"""Run a function over whole texts in Arrow batches, keeping the columns a caller names."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def utf8(column: pa.Array) -> list[bytes | None]:
    """The texts of an Arrow string column as UTF-8 bytes; null stays None."""
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    return column.cast(pa.large_binary() if large else pa.binary()).to_pylist()


def map_texts(
    df: DataFrame,
    compute: Callable[[list[bytes | None]], Sequence[pa.Array]],
    fields: str,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``keep`` columns (all by default) plus the columns ``fields`` that ``compute`` makes of each text.

    ``fields`` is a DDL column list. A kept input column with the name of a
    result column, in whatever case, is replaced by the result. ``compute``
    gets a batch of texts as UTF-8 bytes (None for null) and returns one Arrow
    array for each field.
    """
    made = T.StructType.fromDDL(fields)
    taken = {f.name.lower() for f in made}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    schema = T.StructType([df.schema[c] for c in kept] + list(made))
    names = schema.fieldNames()
    n_kept = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made_arrays = compute(utf8(batch.column(n_kept)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:n_kept], *made_arrays], names=names)

    source = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_col}`").cast("string").alias("\u0001text"))
    return source.mapInArrow(run, schema)
