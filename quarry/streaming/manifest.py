"""Streaming passenger manifest ingest.

Manifest files arrive as Parquet files of (file_name, line_no, line) rows.
Each micro-batch is parsed exactly as the batch ingest does; typed rows and
malformed lines are written to ``passengers/batch=<id>`` and
``quarantine/batch=<id>`` (overwriting that batch's folder, so a re-run
batch is written once). The stream checkpoint records the files already read,
so a restarted stream ingests no file twice.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.passengers import FIELDS, malformed_lines, parse_manifest
from quarry.session import read_table, run_dir
from quarry.streaming.arrivals import arrival_files, batch_limit

LINE_SCHEMA = "file_name string, line_no bigint, line string"


def stream_manifest(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Ingest every file in ``source`` not read yet, 256 MB of them at a time or ``files_per_batch`` files if that is given."""
    passengers = os.path.join(out_dir, "passengers")
    quarantine = os.path.join(out_dir, "quarantine")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        parse_manifest(batch).write.mode("overwrite").parquet(os.path.join(passengers, f"batch={batch_id}"))
        malformed_lines(batch).write.mode("overwrite").parquet(os.path.join(quarantine, f"batch={batch_id}"))

    stream = spark.readStream.schema(LINE_SCHEMA).option(*batch_limit(files_per_batch)).parquet(source)
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    try:
        return spark.read.parquet(passengers).select("file_name", "line_no", *[n for n, _ in FIELDS])
    except AnalysisException:
        return parse_manifest(spark.createDataFrame([], LINE_SCHEMA))


def manifest_from_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed passengers of the table's manifest files, which stream in one by one."""
    out = run_dir(spark, "stream_manifest")
    source = arrival_files(read_table(spark, tables_dir, "manifest_lines"), F.col("file_name"), os.path.join(out, "source"))
    return stream_manifest(spark, source, os.path.join(out, "job"))
