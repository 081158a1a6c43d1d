"""Tables as folders of files that a stream reads: one set of files for each arrival."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame


BATCH_BYTES = 256 * 1024 * 1024


def batch_limit(files_per_batch: int | None) -> tuple[str, int]:
    """The reader option that ends a micro-batch: after so many files, or after ``BATCH_BYTES`` if None.

    Each micro-batch has a fixed cost, so many small files are better read together.
    """
    return ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)


def arrival_files(df: DataFrame, arrival: Column, folder: str) -> str:
    """Write ``df`` under ``folder`` with the rows of each ``arrival`` in files of their own; return a pattern for all of them.

    One distributed job writes all files. A large arrival is spread over several
    tasks and files, as Spark splits it (adaptive execution rebalances skewed partitions).
    """
    staged = df.withColumn("arrival", arrival)
    staged.hint("rebalance", "arrival").write.mode("overwrite").partitionBy("arrival").parquet(folder)
    return os.path.join(folder, "arrival=*")
