"""Scores from a saved model, file by file."""

import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import passengers
from quarry.streaming import survival
from quarry.streaming.arrivals import arrival_files

HEADER = "PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"


def row(i, sex="female", age="30", fare="20.5", port="S"):
    """A boarding line made up for the test."""
    return f'{i},2,"Doe, ""J"" {i}",{sex},{age},0,0,T{i},{fare},,{port}'


@pytest.fixture(scope="module")
def model(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("survival"))
    passengers.train_survival_model(spark.read.parquet(f"{sf001}/manifest_lines.parquet"), out, grid_values=([10], [0.01], [0.5]))
    return os.path.join(out, "model")


def lines(spark, files):
    rows = [(name, n, text) for name, texts in files.items() for n, text in enumerate([HEADER, *texts], 1)]
    return spark.createDataFrame(rows, survival.LINE_SCHEMA)


def test_restart_scores_no_file_twice(spark, model, scratch):
    folder, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    first = {"a.csv": [row(1), row(2, sex="male"), row(3, age=""), "4,broken", ""], "b.csv": [row(1), row(5, port="B"), row(6, fare="x")]}
    arrival_files(lines(spark, first), F.col("file_name"), os.path.join(folder, "monday"))
    source = os.path.join(folder, "*", "arrival=*")
    got = survival.stream_survival_scores(spark, model, source, out, files_per_batch=1).collect()
    assert sorted((r.file_name, r.line_no, r.PassengerId) for r in got) == [("a.csv", 2, 1), ("a.csv", 3, 2), ("b.csv", 2, 1), ("b.csv", 3, 5)]
    by_line = {(r.file_name, r.line_no): r for r in got}
    assert by_line["a.csv", 2].probability == by_line["b.csv", 2].probability > by_line["a.csv", 3].probability
    assert all(0 <= r.probability <= 1 and r.prediction == (r.probability > 0.5) for r in got)
    assert sorted(r.line for r in spark.read.parquet(f"{out}/quarantine").collect()) == ["4,broken", row(6, fare="x")]
    assert [r.PassengerId for r in spark.read.parquet(f"{out}/incomplete").collect()] == [3]

    arrival_files(lines(spark, {"c.csv": [row(7)]}), F.col("file_name"), os.path.join(folder, "tuesday"))
    again = survival.stream_survival_scores(spark, model, source, out).collect()
    assert sorted((r.file_name, r.line_no) for r in again) == [*sorted(by_line), ("c.csv", 2)]
    assert survival.stream_survival_scores(spark, model, source, out).count() == 5


def test_small_files_are_scored_together(spark, model, scratch):
    files = {f"{i}.csv": [row(i)] for i in range(20)}
    source = arrival_files(lines(spark, files), F.col("file_name"), os.path.join(scratch, "source"))
    out = os.path.join(scratch, "out")
    assert survival.stream_survival_scores(spark, model, source, out).count() == 20
    assert len([d for d in os.listdir(os.path.join(out, "scores")) if d.startswith("batch=")]) == 1
