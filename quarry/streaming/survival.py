"""Survival scores for passengers yet to travel, from a saved model and a stream of manifest files.

The model is loaded once and never fitted here. Each micro-batch goes to folders of
its own, which a repeated batch overwrites: ``scores``, ``quarantine`` (malformed lines) and ``incomplete``
(passengers with a missing input). The stream's checkpoint records the files already read,
so a restarted stream scores no file twice.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.passengers import BOARDING_FIELDS, MODEL_INPUTS, checked_lines, has_inputs, train_survival_model
from quarry.session import read_table, run_dir
from quarry.streaming.arrivals import arrival_files, batch_limit

LINE_SCHEMA = "file_name string, line_no bigint, line string"
SCORES = "file_name string, line_no bigint, PassengerId bigint, probability double, prediction int"
INPUTS = [c for c in MODEL_INPUTS if c != "Survived"]


def survival_scores(model: PipelineModel, passengers: DataFrame) -> DataFrame:
    """``SCORES`` for passengers with all inputs. A category that the model doesn't know counts as none."""
    survived = vector_to_array("probability")[1]
    scored = model.transform(passengers.where(has_inputs(INPUTS)))
    return scored.select("file_name", "line_no", "PassengerId", survived.alias("probability"), (survived > 0.5).cast("int").alias("prediction"))


def stream_survival_scores(spark: SparkSession, model_path: str, source: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Score every file now in ``source`` that hasn't been scored yet; return all scores under ``out_dir``.

    A micro-batch takes 256 MB of files, or ``files_per_batch`` files if that is given.
    """
    model = PipelineModel.load(model_path)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        lines = checked_lines(batch, BOARDING_FIELDS).persist()
        good = lines.where("__ok")
        for name, rows in {
            "quarantine": lines.where("NOT __ok").select("file_name", "line_no", "line"),
            "incomplete": good.where(~has_inputs(INPUTS)).drop("line", "__ok"),
            "scores": survival_scores(model, good),
        }.items():
            rows.write.mode("overwrite").parquet(os.path.join(out_dir, name, f"batch={batch_id}"))
        lines.unpersist()

    stream = spark.readStream.schema(LINE_SCHEMA).option(*batch_limit(files_per_batch)).parquet(source)
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
    writer.trigger(availableNow=True).start().awaitTermination()
    try:
        return spark.read.parquet(os.path.join(out_dir, "scores")).drop("batch")
    except AnalysisException:  # no file yet
        return spark.createDataFrame([], SCORES)


def survival_scoring_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the survival model on the manifest, then score the boarding lists file by file as a stream."""
    out = run_dir(spark, "survival_scoring_stream")
    train_survival_model(read_table(spark, tables_dir, "manifest_lines"), os.path.join(out, "training"))
    source = arrival_files(read_table(spark, tables_dir, "boarding_lines"), F.col("file_name"), os.path.join(out, "source"))
    return stream_survival_scores(spark, os.path.join(out, "training", "model"), source, os.path.join(out, "scoring"))
