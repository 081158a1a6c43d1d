"""Where written tables go."""

import os

from quarry.session import materialized, run_dir, shared_dir


def test_shared_folder_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert configured and shared_dir(spark) == configured


def test_run_folders_are_unique_and_materialized_reads_back(spark):
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and os.path.dirname(a) == os.path.dirname(b)
    df = materialized(spark, spark.range(10).selectExpr("id", "id * 2 AS twice"), "numbers")
    assert sorted(r["twice"] for r in df.collect()) == [2 * i for i in range(10)]
    assert "FileScan parquet" in df._jdf.queryExecution().executedPlan().toString()
