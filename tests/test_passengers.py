"""Passenger parsing, encoding and metrics on small hand-built rows."""

import random

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from quarry.plans import passengers as P

HEADER = P.HEADER
LINES = "file_name string, line_no bigint, line string"


def lines_df(spark, texts):
    return spark.createDataFrame([("m.csv", i + 1, t) for i, t in enumerate(texts)], LINES)


def test_parse_and_quarantine(spark):
    # Passenger names and tickets below are made up for the test.
    texts = [
        HEADER,
        '1,1,1,"Doe, Mr. John",male,22,0,0,A/5 1,7.25,,S',
        '2,0,3,"Roe, Mrs. Ann ""Annie""",Female,,1,2,3101,8.05,C85,',
        "",
        '3,1,2,"Poe, Ms. Eve",female,30,0,0,11,10.5,,Q,extra',  # 13 fields
        '4,1,2,"Loe, Mr. Al",male,30,0,0,11,10.5,Q',  # 11 fields
        '5,1,2,"Moe, Mr. Bo,male,30,0,0,11,10.5,,Q',  # unclosed quote
        '6,x,2,"Noe, Mr. Cy",male,30,0,0,11,10.5,,Q',  # text in a numeric field
        '7,1,2,"Ooe, Mr. Di",male,3.5.1,0,0,11,10.5,,Q',  # not a decimal
        '1,1,1,"Doe, Mr. John",male,22,0,0,A/5 1,7.25,,S',  # repeated line
    ]
    df = lines_df(spark, texts)
    got = {r["line_no"]: r for r in P.parse_manifest(df).collect()}
    assert sorted(got) == [2, 3, 10]
    assert got[2]["Name"] == "Doe, Mr. John" and got[2]["Age"] == 22.0 and got[2]["Cabin"] is None
    assert got[3]["Name"] == 'Roe, Mrs. Ann "Annie"' and got[3]["Sex"] == "Female" and got[3]["Age"] is None
    assert got[3]["Embarked"] is None and got[3]["Parch"] == 2
    bad = sorted(r["line_no"] for r in P.malformed_lines(df).collect())
    assert bad == [5, 6, 7, 8, 9]


def test_feature_frame_drops_missing_inputs(spark):
    texts = [
        HEADER,
        '1,1,1,"A, B",male,22,0,0,T,7.25,,S',
        '2,1,1,"A, B",male,,0,0,T,7.25,,S',
        '3,1,1,"A, B",male,22,0,0,T,7.25,,',
        '4,,1,"A, B",male,22,0,0,T,7.25,,S',
    ]
    frame = P.feature_frame(P.parse_manifest(lines_df(spark, texts)))
    assert [r["PassengerId"] for r in frame.collect()] == [1]


def test_category_index_and_one_hot(spark):
    rows = [("z",), ("z",), ("b",), ("a",)]
    frame = spark.createDataFrame([(r[0], "S") for r in rows], "Sex string, Embarked string")
    idx = {(r["column_name"], r["category"]): r["index"] for r in P.category_index(frame).collect()}
    assert idx[("Sex", "z")] == 0.0 and idx[("Sex", "a")] == 1.0 and idx[("Sex", "b")] == 2.0
    labels = P.learned_labels(frame)
    assert labels["Sex"] == ["z", "a", "b"]
    assert P.learned_labels(frame, most=4) == labels
    with pytest.raises(ValueError, match="over 3 categories"):
        P.learned_labels(frame, most=3)
    test = spark.createDataFrame(
        [(1, "z", "S", 1.0, 1, 0, 5.0), (2, "a", "S", 1.0, 1, 0, 5.0), (3, "b", "S", 1.0, 1, 0, 5.0),
         (4, "unseen", "Q", 1.0, 1, 0, 5.0)],
        "Pclass int, Sex string, Embarked string, Age double, SibSp int, Parch int, Fare double",
    )
    enc = {r["Pclass"]: r for r in P.encode(test, labels).collect()}
    assert enc[1]["sex_vec"] == [1.0, 0.0] and enc[2]["sex_vec"] == [0.0, 1.0] and enc[3]["sex_vec"] == [0.0, 0.0]
    assert enc[4]["sex_vec"] == [0.0, 0.0] and enc[4]["sex_index"] is None
    assert enc[1]["feature_array"] == [1.0, 1.0, 0.0, 1.0, 1.0, 0.0, 5.0]


def test_scaler_divides_by_sample_stddev(spark):
    df = spark.createDataFrame([(Vectors.dense([float(v), 0.0]),) for v in [1, 2, 3, 6]], ["features"])
    out = P.scaled_by_stddev(df).select(vector_to_array("features_scaled").alias("s")).collect()
    assert abs(out[0]["s"][0] - 1 / 2.160247) < 1e-6 and out[0]["s"][1] == 0.0


def test_cross_validation_report_and_refit(spark, sf0001):
    rows = P._model_rows(P._frame(spark, sf0001))
    train = rows.where(F.col("split") == "train")
    model, report = P.cross_validate(train, ([5, 10], [0.01], [0.0, 1.0]), parallelism=4)
    got = report.orderBy("grid_position").collect()
    assert [(r["max_iter"], r["elastic_net_param"]) for r in got] == [(5, 0.0), (5, 1.0), (10, 0.0), (10, 1.0)]
    assert sum(r["is_best"] for r in got) == 1
    best = max(got, key=lambda r: (r["mean_auc"], -r["grid_position"]))
    assert best["is_best"]
    assert all(0.0 <= r["mean_auc"] <= 1.0 for r in got)
    scored = P.scored(model, rows.where(F.col("split") == "test"))
    assert scored.where(F.col("probability").isNull()).count() == 0


def test_converged_fits_are_not_repeated(spark, monkeypatch):
    rnd = random.Random(4)
    rows = [
        (i % 3, float(rnd.random() < (0.7 if i % 2 else 0.3)), rnd.randint(1, 3), "female" if i % 2 else "male", rnd.uniform(1, 80), 0, 0, rnd.uniform(5, 90), rnd.choice("SCQ"))
        for i in range(300)
    ]
    train = spark.createDataFrame(
        rows, "fold int, label_d double, Pclass int, Sex string, Age double, SibSp int, Parch int, Fare double, Embarked string"
    )
    fits, fit = [], P.LogisticRegression.fit
    monkeypatch.setattr(P.LogisticRegression, "fit", lambda self, *args: fits.append(self.getMaxIter()) or fit(self, *args))

    def aucs(*max_iter):
        fits.clear()
        return [r["mean_auc"] for r in P.cross_validate(train, (max_iter, [0.01, 100.0], [0.5]))[1].orderBy("grid_position").collect()]

    together = aucs(2, 100)
    assert len(fits) <= 3 * 3 + 1  # of 12 fits and the last one on all rows
    assert together[:2] == pytest.approx(aucs(2), abs=1e-9)


def test_numbers_must_fit_their_type(spark):
    texts = [
        HEADER,
        '1000000000,1,1,"A, B",male,22,0,0,T,7.25,,S',  # ten digits that fit an int column are fine
        '2,1,1,"A, B",male,22,3000000000,0,T,7.25,,S',  # SibSp beyond int range
        '99999999999999999999,1,1,"A, B",male,22,0,0,T,7.25,,S',  # PassengerId beyond bigint range
    ]
    df = lines_df(spark, texts)
    assert [r["PassengerId"] for r in P.parse_manifest(df).collect()] == [1000000000]
    assert sorted(r["line_no"] for r in P.malformed_lines(df).collect()) == [3, 4]


def test_survival_job_writes_outputs_and_predicts_held_out_rows(spark, sf001, scratch):
    import os

    lines = spark.read.parquet(f"{sf001}/manifest_lines.parquet")
    confusion = {(r["label"], r["prediction"]): r["count"] for r in P.train_survival_model(lines, scratch, ([20], [0.01], [0.0])).collect()}
    assert set(confusion) == {(0, 0), (0, 1), (1, 0), (1, 1)}
    test_rows = P._model_rows(P._frame(spark, sf001)).where(F.col("split") == "test").count()
    assert sum(confusion.values()) == test_rows
    assert (confusion[(0, 0)] + confusion[(1, 1)]) / test_rows >= 0.70
    for name in ("quarantine", "passengers", "cv_metrics", "model", "test_predictions"):
        assert os.path.exists(os.path.join(scratch, name))
