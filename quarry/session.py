"""Session helpers: table loading and the shared folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and intermediate tables.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``.
    When the session names none, a local run gets a fresh local folder,
    registered as the checkpoint folder; on a cluster that is an error, as the
    executors wouldn't see each other's files.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="quarry-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "quarry", f"{job}-{uuid.uuid4().hex[:12]}")


def materialized(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under a new run folder and read it back.

    Jobs that run several actions over the same derived table (bounds, a
    median, then the main aggregate) would otherwise recompute it, and its
    shuffles, for every action; the written copy also cuts the lineage, so a
    lost executor costs a re-read rather than a recomputation from raw input.
    """
    path = run_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
