"""Passenger manifest: ingest, features and a cross-validated survival classifier.

The manifest arrives as CSV lines with a header. Malformed lines go to a
quarantine. The classifier follows the classic recipe: index Sex and Embarked
by frequency, one-hot encode them with the last slot dropped, assemble
Pclass, sex, Age, SibSp, Parch, Fare, embarked into one vector, scale by the
sample standard deviation (kept beside, not fed to the classifier), and tune a
logistic regression over maxIter x regParam x elasticNetParam by 3-fold
cross-validated area under ROC.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from concurrent.futures import Executor, ThreadPoolExecutor

from pyspark import keyword_only
from pyspark.errors import AnalysisException
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.once import computed_once
from quarry.operators.metrics import confusion_counts, roc_auc, roc_auc_by
from quarry.operators.splits import hash_bucket, label_split
from quarry.operators.stats import describe
from quarry.session import materialized, read_table, run_dir
from quarry.sources.csv_lines import fits, record_pattern, split_fields, typed, unquote

# (column, type) in file order
FIELDS = [
    ("PassengerId", "bigint"),
    ("Survived", "int"),
    ("Pclass", "int"),
    ("Name", "string"),
    ("Sex", "string"),
    ("Age", "double"),
    ("SibSp", "int"),
    ("Parch", "int"),
    ("Ticket", "string"),
    ("Fare", "double"),
    ("Cabin", "string"),
    ("Embarked", "string"),
]
HEADER = ",".join(name for name, _ in FIELDS)
BOARDING_FIELDS = [f for f in FIELDS if f[0] != "Survived"]  # passengers yet to travel
MODEL_INPUTS = ["Survived", "Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked"]
CATEGORICAL = [("Sex", "sex"), ("Embarked", "embarked")]

# The tuning grid: maxIter varies slowest, elasticNetParam fastest.
MAX_ITER = [1, 5, 10, 20, 30]
REG_PARAM = [0.01, 0.1, 1.0, 10.0, 100.0]
ELASTIC_NET = [0.01, 0.5, 0.1, 1.0]


# --------------------------------------------------------------------------- ingest


def _content(lines: DataFrame, header: str) -> DataFrame:
    """Lines that carry a record: not the header, not empty."""
    line = F.col("line")
    return lines.where((line != header) & (F.length(line) > 0))


def checked_lines(lines: DataFrame, fields: Sequence[tuple[str, str]] = FIELDS) -> DataFrame:
    """Every record line with its typed ``fields`` and ``__ok``.

    A line is well formed when one regular expression accepts it (all fields, no
    open quote, every numeric field empty or a plain number) and every numeric
    field fits its type. The split, unquoting and typing run once per line, in
    generator steps that later filters cannot be pushed below.
    """
    content = _content(lines, ",".join(name for name, _ in fields))
    split = computed_once(
        content, ["file_name", "line_no", "line"],
        {"__shape_ok": F.col("line").rlike(record_pattern([kind for _, kind in fields])), "__fields": split_fields(F.col("line"))},
    )
    texts = computed_once(
        split, ["file_name", "line_no", "line", "__shape_ok"],
        {f"__t{i}": unquote(F.get(F.col("__fields"), i)) for i in range(len(fields))},
    )
    values = {name: typed(F.col(f"__t{i}"), kind) for i, (name, kind) in enumerate(fields)}
    ok = F.col("__shape_ok")
    for i, (name, kind) in enumerate(fields):
        if kind != "string":
            ok = ok & fits(F.col(f"__t{i}"), values[name])
    return computed_once(texts, ["file_name", "line_no", "line"], {**values, "__ok": F.coalesce(ok, F.lit(False))})


def parse_manifest(lines: DataFrame) -> DataFrame:
    """Typed passengers: file_name, line_no and the 12 manifest columns; malformed lines left out."""
    return checked_lines(lines).where(F.col("__ok")).select("file_name", "line_no", *[n for n, _ in FIELDS])


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: malformed lines with file_name, line_no and the raw text."""
    return checked_lines(lines).where(~F.col("__ok")).select("file_name", "line_no", "line")


def run_manifest_ingest(lines: DataFrame, out_dir: str) -> DataFrame:
    """Ingest manifest files into ``out_dir``: typed passengers and quarantined lines,
    both partitioned by file. Files already ingested are skipped, so a restarted
    run carries on with the rest; a file interrupted half way is written again
    whole, because its partitions are overwritten (dynamic partition overwrite)
    and it is only recorded as ingested after both writes.
    """
    spark = lines.sparkSession
    done_path = os.path.join(out_dir, "ingested_files")
    try:
        done = spark.read.parquet(done_path).select("file_name")
        todo = lines.join(done, "file_name", "left_anti")
    except AnalysisException:
        todo = lines
    files = todo.select("file_name").distinct()
    for name, df in (("passengers", parse_manifest(todo)), ("quarantine", malformed_lines(todo))):
        (
            df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_name").parquet(os.path.join(out_dir, name))
        )
    files.write.mode("append").parquet(done_path)
    return spark.read.parquet(os.path.join(out_dir, "passengers"))


def has_inputs(columns: Sequence[str] = MODEL_INPUTS) -> Column:
    """None of ``columns`` is NULL or NaN."""
    keep = F.lit(True)
    for c in columns:
        keep = keep & F.col(c).isNotNull()
    for c in ("Age", "Fare"):
        keep = keep & ~F.isnan(c)
    return F.coalesce(keep, F.lit(False))


def feature_frame(passengers: DataFrame) -> DataFrame:
    """Label and the seven model inputs; rows with any of them NULL or NaN dropped."""
    return passengers.where(has_inputs()).select(
        "file_name", "line_no", "PassengerId", F.col("Survived").alias("label"),
        "Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked",
    )


# --------------------------------------------------------------------------- encoding


MOST_CATEGORIES = 1000


def category_index(frame: DataFrame, columns=("Sex", "Embarked")) -> DataFrame:
    """Per column: categories by frequency descending, ties by value; index 0.0, 1.0, ...

    The frequency table has one row per distinct category, so the ranking
    window only ever sees that small table.
    """
    parts = [
        frame.groupBy(F.col(c).alias("category")).agg(F.count(F.lit(1)).alias("frequency"))
        .withColumn("column_name", F.lit(c))
        for c in columns
    ]
    freq = parts[0]
    for p in parts[1:]:
        freq = freq.unionByName(p)
    freq = freq.where(F.col("category").isNotNull())
    w = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("category").asc())
    return freq.select(
        "column_name", "category", "frequency", (F.row_number().over(w) - 1).cast("double").alias("index")
    )


def learned_labels(frame: DataFrame, columns=("Sex", "Embarked"), most: int = MOST_CATEGORIES) -> dict[str, list[str]]:
    """Model metadata: the ordered categories of each column (one entry per category).

    Each category is a slot of the model's input, so columns with more than ``most`` in all are refused
    as free text: no more than that is ever fetched.
    """
    rows = category_index(frame, columns).limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(f"{', '.join(columns)} hold over {most} categories; clean them before training")
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in sorted(rows, key=lambda r: (r["column_name"], r["index"])):
        out[r["column_name"]].append(r["category"])
    return out


def _sql_literal(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def one_hot_sql(labels: dict[str, list[str]]) -> str:
    """SQL that adds ``<p>_index`` and one-hot slots ``<p>_0 .. <p>_{k-2}`` for each category column.

    The last category has all slots 0; so does a category never seen when the
    labels were learned, whose index is NULL.
    """
    exprs = []
    for col, prefix in CATEGORICAL:
        cats = labels.get(col, [])
        if cats:
            whens = " ".join(f"WHEN `{col}` = {_sql_literal(c)} THEN CAST({i} AS DOUBLE)" for i, c in enumerate(cats))
            exprs.append(f"CASE {whens} END AS {prefix}_index")
        else:
            exprs.append(f"CAST(NULL AS DOUBLE) AS {prefix}_index")
        for i, c in enumerate(cats[:-1]):
            exprs.append(f"CASE WHEN `{col}` = {_sql_literal(c)} THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS {prefix}_{i}")
    return "SELECT *, " + ", ".join(exprs) + " FROM __THIS__"


def slot_columns(labels: dict[str, list[str]]) -> list[str]:
    """Assembler inputs in model order: Pclass, sex slots, Age, SibSp, Parch, Fare, embarked slots."""
    sex = [f"sex_{i}" for i in range(max(0, len(labels.get("Sex", [])) - 1))]
    emb = [f"embarked_{i}" for i in range(max(0, len(labels.get("Embarked", [])) - 1))]
    return ["Pclass", *sex, "Age", "SibSp", "Parch", "Fare", *emb]


class CategoryEncoder(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns Sex and Embarked categories by frequency on the rows it is fit on, then
    encodes them as an index plus one-hot slots (last slot dropped) and assembles the
    model input vector ``features`` in the fixed column order."""

    @keyword_only
    def __init__(self):
        super().__init__()

    def _fit(self, dataset: DataFrame) -> "CategoryEncoderModel":
        labels = learned_labels(dataset)
        return CategoryEncoderModel(statement=one_hot_sql(labels), slots=slot_columns(labels))


class CategoryEncoderModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    statement = Param(Params._dummy(), "statement", "encoding SQL", typeConverter=TypeConverters.toString)
    slots = Param(Params._dummy(), "slots", "assembler inputs", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, statement: str = "", slots: list[str] | None = None):
        super().__init__()
        self._set(statement=statement, slots=slots or [])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoded = SQLTransformer(statement=self.getOrDefault(self.statement)).transform(dataset)
        slots = self.getOrDefault(self.slots)
        return VectorAssembler(inputCols=slots, outputCol="features", handleInvalid="keep").transform(
            encoded.withColumns({c: F.col(c).cast("double") for c in slots})
        )


def encode(frame: DataFrame, labels: dict[str, list[str]]) -> DataFrame:
    """Index and one-hot columns as arrays (sex_vec, embarked_vec) plus the feature array."""
    model = CategoryEncoderModel(statement=one_hot_sql(labels), slots=slot_columns(labels))
    enc = model.transform(frame)
    k_sex = max(0, len(labels.get("Sex", [])) - 1)
    k_emb = max(0, len(labels.get("Embarked", [])) - 1)
    return enc.select(
        "*",
        F.array(*[F.col(f"sex_{i}") for i in range(k_sex)]).cast("array<double>").alias("sex_vec"),
        F.array(*[F.col(f"embarked_{i}") for i in range(k_emb)]).cast("array<double>").alias("embarked_vec"),
        vector_to_array("features").alias("feature_array"),
    )


def scaled_by_stddev(vectors: DataFrame, features: str = "features") -> DataFrame:
    """StandardScaler(withStd=True, withMean=False): slot / sample stddev, 0.0 where it is 0."""
    model = StandardScaler(inputCol=features, outputCol="features_scaled", withStd=True, withMean=False).fit(vectors)
    return model.transform(vectors)


# --------------------------------------------------------------------------- model


def classifier_pipeline() -> tuple[Pipeline, LogisticRegression]:
    lr = LogisticRegression(featuresCol="features", labelCol="label_d", threshold=0.5)
    scaler = StandardScaler(inputCol="features", outputCol="features_scaled", withStd=True, withMean=False)
    return Pipeline(stages=[CategoryEncoder(), scaler, lr]), lr


def _model_rows(frame: DataFrame) -> DataFrame:
    split = label_split(frame, ["PassengerId"])
    return split.withColumn("label_d", F.col("label").cast("double")).withColumn(
        "fold", (F.col("bucket") % 3).cast("int")
    )


def _fold_data(train: DataFrame, fold: int, partitions: int):
    """Encoder fit on the other folds; both sides encoded and cached."""
    fit_rows = train.where(F.col("fold") != fold)
    held_out = train.where(F.col("fold") == fold)
    encoder = CategoryEncoder().fit(fit_rows)
    cols = ["features", "label_d"]
    fit_vec = encoder.transform(fit_rows).select(*cols).repartition(partitions).persist()
    # Each held-out row is scored by dozens of models, so these rows are spread further.
    held_vec = encoder.transform(held_out).select(*cols).repartition(16 * partitions).persist()
    return fit_vec, held_vec


def _held_out_aucs(held_vec: DataFrame, models) -> list[float]:
    """Exact held-out AUC of every fitted model in one job.

    Each held-out row is scored by every model (the margin, which orders rows as
    the probability does), one row per (row, model): the replication is the grid
    size, not a pairing of data rows. AUCs come from one grouped computation. A model
    that stands for several settings is scored once; one without any weight ties all rows, which is 0.5.
    """
    weighted = list({id(m): m for m in models if m.coefficients.toArray().any()}.values())
    if not weighted:
        return [0.5] * len(models)
    settings = F.array(*[
        F.struct(
            F.lit(i).alias("setting"),
            F.array(*[F.lit(float(c)) for c in m.coefficients.toArray()]).cast("array<double>").alias("w"),
            F.lit(float(m.intercept)).alias("b"),
        )
        for i, m in enumerate(weighted)
    ])
    rows = held_vec.select(vector_to_array("features").alias("f"), "label_d", F.explode(settings).alias("m"))
    margin = F.col("m.b") + F.aggregate(
        F.zip_with(F.col("f"), F.col("m.w"), lambda a, w: a * w), F.lit(0.0), lambda acc, x: acc + x
    )
    scored = rows.select(F.col("m.setting").alias("setting"), margin.alias("score"), F.col("label_d").alias("label"))
    got = {r["setting"]: r["auc"] for r in roc_auc_by(scored, ["setting"], "score", "label").collect()}
    aucs = {id(m): got.get(i) for i, m in enumerate(weighted)}
    return [0.5 if aucs.get(id(m)) is None else aucs[id(m)] for m in models]


def _fitted(pool: Executor, fit_vecs: Sequence[DataFrame], settings: Sequence[tuple[int, float, float]]) -> list[list]:
    """For each of ``fit_vecs`` the model of every setting (maxIter, regParam, elasticNetParam).

    Fits that differ only in maxIter take the same steps. The longest one is run first: where it converges
    after n steps, its model is also that of every maxIter from n on.
    """

    def fit(job):
        rows, (m, r, e) = job
        lr = LogisticRegression(featuresCol="features", labelCol="label_d", maxIter=m, regParam=r, elasticNetParam=e)
        return lr.fit(fit_vecs[rows])

    longest = {(r, e): max(m for m, r_, e_ in settings if (r_, e_) == (r, e)) for _, r, e in settings}
    first = [(i, (m, r, e)) for i in range(len(fit_vecs)) for (r, e), m in longest.items()]
    models = dict(zip(first, pool.map(fit, first), strict=True))
    for (i, (_, r, e)), model in list(models.items()):
        steps = len(model.summary.objectiveHistory) - 1
        models |= {(i, s): model for s in settings if s[1:] == (r, e) and s[0] >= steps and (i, s) not in models}
    rest = [(i, s) for i in range(len(fit_vecs)) for s in settings if (i, s) not in models]
    models |= zip(rest, pool.map(fit, rest), strict=True)
    return [[models[i, s] for s in settings] for i in range(len(fit_vecs))]


def cross_validate(train: DataFrame, grid_values=None, parallelism: int | None = None):
    """3-fold cross-validation (fold = bucket mod 3) over the grid.

    For each fold the category encoder is fit on the other two folds only, and
    every setting's logistic regression is fit on those rows, ``parallelism`` at a
    time (as CrossValidator's own parallelism does, but with the encoding fit once
    per fold rather than once per setting, and no fit repeated that has converged).
    All of a fold's models are then scored on its held-out rows together and their
    exact AUCs (every distinct score a threshold, ties half) computed in one job. The first setting with the greatest
    mean AUC wins and is refit on all training rows with all stages.

    Returns (PipelineModel of the best setting, DataFrame of every setting's mean AUC).
    """
    max_iter, reg_param, elastic_net = grid_values or (MAX_ITER, REG_PARAM, ELASTIC_NET)
    settings = [(int(m), float(r), float(e)) for m in max_iter for r in reg_param for e in elastic_net]
    # Each fit runs many small jobs; twice as many concurrent fits as cores hides their latency.
    parallelism = parallelism or min(32, max(8, 2 * train.sparkSession.sparkContext.defaultParallelism))
    train = materialized(train.sparkSession, train, "training_rows")  # many passes follow, and lines are costly to parse
    rows = train.count()
    partitions = rows // 500_000 + 1
    folds = [_fold_data(train, f, partitions) for f in range(3)]
    fold_aucs = []
    try:
        for fit_vec, held_vec in folds:
            fit_vec.count()
            held_vec.count()

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            for models, (_, held_vec) in zip(_fitted(pool, [f for f, _ in folds], settings), folds, strict=True):
                fold_aucs.append(_held_out_aucs(held_vec, models))
    finally:
        for fit_vec, held_vec in folds:
            fit_vec.unpersist()
            held_vec.unpersist()
    means = [sum(f[i] for f in fold_aucs) / 3.0 for i in range(len(settings))]
    best = max(range(len(means)), key=lambda i: (means[i], -i))
    m, r, e = settings[best]
    pipeline, lr = classifier_pipeline()
    lr.setParams(maxIter=m, regParam=r, elasticNetParam=e)
    model = pipeline.fit(train)
    report = train.sparkSession.createDataFrame(
        [(m_, r_, e_, i, float(means[i]), i == best) for i, (m_, r_, e_) in enumerate(settings)],
        "max_iter int, reg_param double, elastic_net_param double, grid_position int, mean_auc double, is_best boolean",
    )
    return model, report


def scored(model, rows: DataFrame) -> DataFrame:
    out = model.transform(rows)
    p1 = vector_to_array("probability")[1]
    return out.select(
        "file_name", "line_no", "PassengerId", "label", p1.alias("probability"),
        (p1 > 0.5).cast("int").alias("prediction"),
    )


def train_survival_model(
    lines: DataFrame, out_dir: str, grid_values=None, parallelism: int | None = None
) -> DataFrame:
    """The whole job: ingest (with quarantine), split, tune, refit, score and report.

    Writes under ``out_dir``: quarantine/, passengers/, cv_metrics/, model/ and
    test_predictions/ (with probability). Returns the test confusion matrix.
    """
    passengers = parse_manifest(lines)
    malformed_lines(lines).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    passengers.write.mode("overwrite").parquet(os.path.join(out_dir, "passengers"))
    spark = lines.sparkSession
    stored = spark.read.parquet(os.path.join(out_dir, "passengers"))
    rows = _model_rows(feature_frame(stored))
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    model, report = cross_validate(train, grid_values, parallelism)
    report.write.mode("overwrite").parquet(os.path.join(out_dir, "cv_metrics"))
    model.write().overwrite().save(os.path.join(out_dir, "model"))
    preds = scored(model, test)
    preds.write.mode("overwrite").parquet(os.path.join(out_dir, "test_predictions"))
    stored_preds = spark.read.parquet(os.path.join(out_dir, "test_predictions"))
    return confusion_counts(stored_preds, "label", "prediction")


# --------------------------------------------------------------------------- table-level jobs


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "manifest_lines")


def _frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_frame(parse_manifest(_lines(spark, tables_dir)))


def ingest_passenger_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed passengers of all manifest files; malformed lines are kept apart."""
    passengers = run_manifest_ingest(_lines(spark, tables_dir), run_dir(spark, "ingest_passenger_manifest"))
    return passengers.select(F.col("file_name").cast("string").alias("file_name"), "line_no", *[n for n, _ in FIELDS])


def passenger_feature_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _frame(spark, tables_dir)


def embarked_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_manifest(_lines(spark, tables_dir)).groupBy("Embarked").agg(F.count(F.lit(1)).alias("passengers"))


def describe_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe(
        parse_manifest(_lines(spark, tables_dir)), ["Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"],
        with_dates=False,
    )


def passenger_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_split(_frame(spark, tables_dir), ["PassengerId"]).select(
        "file_name", "line_no", "PassengerId", "bucket", "split"
    )


def passenger_category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_index(_frame(spark, tables_dir))


def _encoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    frame = _frame(spark, tables_dir)
    return encode(frame, learned_labels(frame))


def passenger_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _encoded(spark, tables_dir).select(
        "file_name", "line_no", "sex_index", "sex_vec", "embarked_index", "embarked_vec"
    )


def passenger_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _encoded(spark, tables_dir).select("file_name", "line_no", "label", F.col("feature_array").alias("features"))


def passenger_scaled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    scaled = scaled_by_stddev(_encoded(spark, tables_dir))
    return scaled.select("file_name", "line_no", vector_to_array("features_scaled").alias("features_scaled"))


def roc_auc_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC of Fare as a score for survival."""
    return roc_auc(_frame(spark, tables_dir), "Fare", "label")


def confusion_matrix_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts for the stand-in prediction 'female survives'."""
    frame = _frame(spark, tables_dir).withColumn("prediction", (F.col("Sex") == "female").cast("int"))
    return confusion_counts(frame, "label", "prediction")


def survival_logistic_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unregularised logistic regression (library defaults) fit on training passengers."""
    enc = _encoded(spark, tables_dir).withColumn("label_d", F.col("label").cast("double"))
    split = enc.withColumn("bucket", hash_bucket(["PassengerId"]))
    train = split.where(F.col("bucket") < 70)
    test = split.where(F.col("bucket") >= 70)
    model = LogisticRegression(featuresCol="features", labelCol="label_d").fit(train)
    return scored(model, test).select("file_name", "line_no", "label", "probability", "prediction")


def survival_grid_cross_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _model_rows(_frame(spark, tables_dir))
    _, report = cross_validate(rows.where(F.col("split") == "train"))
    return report


def passenger_survival_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_survival_model(_lines(spark, tables_dir), run_dir(spark, "passenger_survival_model"))
