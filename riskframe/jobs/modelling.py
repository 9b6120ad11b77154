"""Modelling jobs: feature preparation, the three classifiers, class
weighting, tuning by cross-validation and model comparison.

All models learn from the same rows: distinct account rows, cleaned,
with the 23 documented features and the label present, split by a hash of
the account ID (80 % train).  Those rows are written once per input table
and read back, which cuts the lineage every later fit and evaluation
depends on.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.accounts import versions
from riskframe.plans import features as feat
from riskframe.plans import components, metrics, models, probabilities, selection
from riskframe.schema import FEATURES, KEY, LABEL, N_FOLDS
from riskframe.session import output_path, read_table, table_path

LOGISTIC_GRID = {"reg_param": [0.1, 0.01]}
FOREST_GRID = {"max_depth": [1, 2, 4, 5], "min_instances": [1, 2, 4, 5]}


def _accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "card_accounts")


def _accounts_path(tables_dir: str) -> str:
    return table_path(tables_dir, "card_accounts")


# ---------------------------------------------------------------- preparation

def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 23 cleaned features of every complete row as one double array."""
    cleaned = feat.clean_accounts(_accounts(spark, tables_dir))
    return cleaned.where(feat.complete()).select(
        KEY, feat.feature_array().alias("features"), F.col(LABEL).alias("label"))


def _complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows as stored (repeats kept) with all features present."""
    return feat.model_rows(_accounts(spark, tables_dir), require_label=False, dedupe=False)


def fit_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample deviation of each feature over training-split rows."""
    rows = _complete_rows(spark, tables_dir)
    return feat.scaler_stats(rows.where(F.col("split") == "train"))


def scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard-scaled feature arrays of all complete rows, with statistics
    learned on the training split only."""
    rows = _complete_rows(spark, tables_dir)
    stats = feat.collect_stats(feat.scaler_stats(rows.where(F.col("split") == "train")))
    return rows.select(KEY, "split", feat.scaled_array(stats).alias("features"), "label")


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side of the seeded 80/20 split for every distinct account ID."""
    ids = _accounts(spark, tables_dir).select(KEY).distinct()
    return ids.select(KEY, feat.split_of().alias("split"))


def kfold_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validation fold (0..9) of every distinct account ID."""
    ids = _accounts(spark, tables_dir).select(KEY).distinct()
    return ids.select(KEY, feat.fold_of().alias("fold"))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class weight per row: 0.85 for defaulters, 0.15 for other labels."""
    df = _accounts(spark, tables_dir).select(KEY, F.col(LABEL).alias("label"))
    return feat.class_weights(df, "label")


def split_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and within-split share per (split, label), to check that the
    seeded split keeps the class balance."""
    from pyspark.sql import Window

    df = _accounts(spark, tables_dir).select(feat.split_of().alias("split"), F.col(LABEL).alias("label"))
    counts = df.groupBy("split", "label").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    # Window over the grouped result: at most two splits times the label values.
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("split")))


def _scaled_frames(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list]:
    rows = model_rows(spark, tables_dir)
    stats = feat.collect_stats(feat.scaler_stats(rows.where(F.col("split") == "train")))
    scaled = rows.select(KEY, "split", feat.scaled_array(stats).alias("features"), "label")
    return scaled, stats


def prepare_training_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the scaled training and test frames (distinct, cleaned, complete
    rows; scaling learned from training rows only) and return both."""
    base = output_path(spark, "prepare_training_frame", _accounts_path(tables_dir))
    scaled, _ = _scaled_frames(spark, tables_dir)
    scaled.where(F.col("split") == "train").write.mode("overwrite").parquet(f"{base}/train")
    scaled.where(F.col("split") == "test").write.mode("overwrite").parquet(f"{base}/test")
    return spark.read.parquet(f"{base}/train").unionByName(spark.read.parquet(f"{base}/test"))


def principal_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Principal components of the scaled training rows, to see how few
    dimensions carry the correlated monthly history."""
    scaled, stats = _scaled_frames(spark, tables_dir)
    return components.principal_components(scaled.where(F.col("split") == "train"), [not std for _, std in stats])


# ------------------------------------------------------------------- training

def model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows every model learns from, written and read back: ``(ID, split, fold,
    label, raw)``.  Each run has a folder of its own, so jobs can run at once."""
    path = f"{output_path(spark, 'model_rows', _accounts_path(tables_dir))}/{uuid.uuid4().hex}"
    feat.model_rows(_accounts(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


class _Frames:
    """Training and test rows laid out for repeatable fits, persisted while a
    job runs and released when it ends."""

    def __init__(self, spark: SparkSession, tables_dir: str, keep=("fold",)):
        rows = model_rows(spark, tables_dir)
        # Fits read these rows hundreds of times, so they are kept once each and as they are, not packed.
        self._kept = models.stable_layout(rows.where(F.col("split") == "train"), keep).drop("raw").persist(
            StorageLevel.MEMORY_AND_DISK_DESER)
        self.train = self._kept.withColumn("raw", vector_to_array("vec"))
        self.test = models.with_vector(rows.where(F.col("split") == "test").select(
            KEY, F.col("label").cast("double").alias("label"), "raw"))

    def weighted_train(self) -> DataFrame:
        return feat.class_weights(self.train, "label")

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        self._kept.unpersist()


def _logistic_plain() -> models.Pipeline:
    return models.logistic(max_iter=10, reg_param=0.3, elastic_net=0.8)


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and standardised-scale coefficients of the elastic-net
    logistic regression (10 iterations, regularisation 0.3, mixing 0.8)."""
    with _Frames(spark, tables_dir) as f:
        model = models.fit(_logistic_plain(), f.train)
        terms = models.logistic_terms(model, FEATURES)
    return spark.createDataFrame(terms, "term string, coefficient double")


def train_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes of a depth-3 Gini tree with the training rows reaching each."""
    with _Frames(spark, tables_dir) as f:
        model = models.fit(models.decision_tree(max_depth=3), f.train)
        nodes = models.tree_structure(model, FEATURES)
        table = models.node_counts(nodes, f.train, FEATURES)
        out = output_path(spark, "train_decision_tree", _accounts_path(tables_dir))
        table.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature importances of the eight-tree forest (depth 5, fixed seed)."""
    with _Frames(spark, tables_dir) as f:
        model = models.fit(models.random_forest(), f.train)
    return spark.createDataFrame(models.feature_importances(model, FEATURES),
                                 "feature string, importance double")


def _plain_models() -> dict[str, models.Pipeline]:
    return {
        models.LOGISTIC: _logistic_plain(),
        models.TREE: models.decision_tree(max_depth=3),
        models.FOREST: models.random_forest(),
    }


def _weighted_models() -> dict[str, models.Pipeline]:
    return {
        models.LOGISTIC: models.logistic(max_iter=10, reg_param=0.3, elastic_net=0.8, weight_col="weight"),
        models.TREE: models.decision_tree(max_depth=3, weight_col="weight"),
        models.FOREST: models.random_forest(weight_col="weight"),
    }


def train_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall, accuracy and AUC on test rows of the three models fitted with
    and without class weights 0.85/0.15."""
    with _Frames(spark, tables_dir) as f:
        work = {}
        for weighted, estimators, train in ((False, _plain_models(), f.train),
                                            (True, _weighted_models(), f.weighted_train())):
            for name, est in estimators.items():
                work[(name, weighted)] = (est, train)
        fitted = models.fit_many(work)
        scored = None
        for (name, weighted), model in fitted.items():
            part = models.score(model, f.test).select(
                F.lit(name).alias("model"), F.lit(weighted).alias("weighted"), "label", "score", "prediction")
            scored = part if scored is None else scored.unionByName(part)
        by = ["model", "weighted"]
        scored = selection.narrow_scores(scored, by)
        table = (selection.evaluate(scored, by)
                 .join(metrics.recall(scored, by), by, "left")
                 .select("model", "weighted", F.col("n").alias("n_test"), "recall", "accuracy", "auc"))
        out = output_path(spark, "train_weighted", _accounts_path(tables_dir))
        table.write.mode("overwrite").parquet(out)
        scored.unpersist()
    return spark.read.parquet(out)


def _forest(spark: SparkSession, f: _Frames) -> PipelineModel:
    return models.fit(models.random_forest(), f.train)


def predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest default probability and predicted class for every test row."""
    with _Frames(spark, tables_dir) as f:
        model = _forest(spark, f)
        out = output_path(spark, "predict", _accounts_path(tables_dir))
        (models.score(model, f.test).select(KEY, "score", "prediction", F.col("label").cast("int"))
         .write.mode("overwrite").parquet(out))
    return spark.read.parquet(out)


def saved_forest(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The forest of :func:`predict`, fitted and saved once per account table, and loaded from there."""
    path = output_path(spark, "forest", _accounts_path(tables_dir))
    if models.load(spark, path) is None:
        with _Frames(spark, tables_dir) as f:
            models.save(spark, _forest(spark, f), path)
    return models.load(spark, path)


def score_lines(model: PipelineModel, lines: DataFrame) -> DataFrame:
    """Default probability and predicted class of every typed export line with all features present."""
    rows = feat.clean_accounts(lines).where(feat.complete()).withColumn("raw", feat.feature_array())
    return models.score(model, rows, keep=("file_name", "line_no", KEY))


def score_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every distinct cleaned complete account row, labelled or not,
    with the forest trained on the training split, and write the scores."""
    with _Frames(spark, tables_dir) as f:
        model = _forest(spark, f)
        rows = feat.model_rows(_accounts(spark, tables_dir), require_label=False)
        out = output_path(spark, "score_accounts", _accounts_path(tables_dir))
        models.score(model, rows, keep=(KEY,)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def train_roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points of the logistic regression on its own training rows."""
    with _Frames(spark, tables_dir) as f:
        model = models.fit(_logistic_plain(), f.train)
        curve = metrics.roc_curve(models.score(model, f.train))
        out = output_path(spark, "train_roc_curve", _accounts_path(tables_dir))
        curve.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ------------------------------------------------------------ model selection

def _logistic_setting(reg_param: float) -> models.Pipeline:
    return models.logistic(max_iter=10, reg_param=reg_param, elastic_net=0.8)


def _forest_setting(max_depth: int, min_instances: int) -> models.Pipeline:
    return models.random_forest(num_trees=8, max_depth=max_depth, min_instances=min_instances)


def _cv_logistic(f: _Frames) -> DataFrame:
    return selection.cross_validate(f.train, _logistic_setting, selection.grid(**LOGISTIC_GRID), N_FOLDS)


def cv_fold_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and validation sizes and validation AUC of every fold of the
    logistic-regression cross-validation, for both strengths."""
    with _Frames(spark, tables_dir) as f:
        folds = _cv_logistic(f)
    return folds.select(F.col("reg_param").cast("double"), F.col("fold").cast("int"),
                        F.col("n_fit").cast("bigint"), F.col("n_valid").cast("bigint"),
                        F.col("auc").cast("double"))


def _tune(f: _Frames, base: str, make, axes: dict, types: dict, depth: str | None = None) -> tuple[DataFrame, PipelineModel]:
    folds = selection.cross_validate(f.train, make, selection.grid(**axes), N_FOLDS, depth=depth)
    params = list(axes)
    summary = selection.summarise(folds, params).select(
        *[F.col(p).cast(types[p]).alias(p) for p in params], "mean_auc", "std_auc", "is_best")
    summary.write.mode("overwrite").parquet(f"{base}/summary")
    summary = f.train.sparkSession.read.parquet(f"{base}/summary")
    model = selection.refit(make, selection.best_setting(summary, params), f.train)
    model.write().overwrite().save(f"{base}/best_model")
    return summary, model


def _tune_logistic(f: _Frames, base: str) -> tuple[DataFrame, PipelineModel]:
    return _tune(f, base, _logistic_setting, LOGISTIC_GRID, {"reg_param": "double"})


def _tune_forest(f: _Frames, base: str) -> tuple[DataFrame, PipelineModel]:
    return _tune(f, base, _forest_setting, FOREST_GRID, {"max_depth": "int", "min_instances": "int"}, "max_depth")


def tune_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-fold cross-validation of logistic regression over regularisation
    0.1 and 0.01 by mean AUC; the best is refitted on all training rows and
    saved beside the summary."""
    with _Frames(spark, tables_dir) as f:
        return _tune_logistic(f, output_path(spark, "tune_logistic", _accounts_path(tables_dir)))[0]


def tune_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-fold cross-validation of the eight-tree forest over depth and
    minimum node size by mean AUC; the best is refitted and saved."""
    with _Frames(spark, tables_dir) as f:
        return _tune_forest(f, output_path(spark, "tune_random_forest", _accounts_path(tables_dir)))[0]


def _evaluate_models(f: _Frames, fitted: dict[str, PipelineModel], out: str) -> None:
    """Write ``(model, split, n, auc, accuracy)`` of every fitted model on the
    training and test rows to ``out``."""
    scored = None
    for name, model in fitted.items():
        for split, rows in (("train", f.train), ("test", f.test)):
            part = models.score(model, rows).select(
                F.lit(name).alias("model"), F.lit(split).alias("split"), "label", "score", "prediction")
            scored = part if scored is None else scored.unionByName(part)
    by = ["model", "split"]
    scored = selection.narrow_scores(scored, by)
    try:
        selection.evaluate(scored, by).write.mode("overwrite").parquet(out)
    finally:
        scored.unpersist()


def train_evaluate_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train logistic regression, decision tree and random forest and write
    their train and test AUC and accuracy."""
    with _Frames(spark, tables_dir) as f:
        fitted = models.fit_many({name: (est, f.train) for name, est in _plain_models().items()})
        out = output_path(spark, "train_evaluate_models", _accounts_path(tables_dir))
        _evaluate_models(f, fitted, out)
    return spark.read.parquet(out)


def compare_probability_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the probabilities of five models follow the real default risk
    of the test rows.  Every row's probability and smoothed risk per model,
    and the comparison, are written."""
    out = output_path(spark, "compare_probability_estimates", _accounts_path(tables_dir))
    estimators = {
        models.LOGISTIC: _logistic_setting(0.01), models.TREE: models.decision_tree(max_depth=3), models.FOREST: models.random_forest(),
        models.BAYES: models.naive_bayes(), models.NETWORK: models.neural_network(len(FEATURES))}
    with _Frames(spark, tables_dir) as f:
        fitted = models.fit_many({name: (est, f.train) for name, est in estimators.items()})
        scored = [models.score(model, f.test, keep=(KEY, "label", "raw")).withColumn("model", F.lit(name)) for name, model in fitted.items()]
        rows = reduce(DataFrame.unionByName, scored).select("model", KEY, "score", "label", "raw")
        probabilities.smoothed_risk(rows, [KEY, "label", "raw"]).drop("raw").write.mode("overwrite").parquet(f"{out}/rows")
    probabilities.fit_to_risk(spark.read.parquet(f"{out}/rows"), list(estimators)).write.mode("overwrite").parquet(f"{out}/comparison")
    return spark.read.parquet(f"{out}/comparison")


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All eight models (three plain, two tuned, three class-weighted) by
    train and test AUC and accuracy, written as one comparison table."""
    with _Frames(spark, tables_dir) as f:
        out = output_path(spark, "compare_models", _accounts_path(tables_dir))
        _, tuned_lr = _tune_logistic(f, f"{out}/tuned_logistic")
        _, tuned_rf = _tune_forest(f, f"{out}/tuned_forest")
        weighted = f.weighted_train()
        work = {name: (est, f.train) for name, est in _plain_models().items()}
        work.update({"weighted_" + name: (est, weighted) for name, est in _weighted_models().items()})
        fitted = models.fit_many(work)
        fitted["tuned_" + models.LOGISTIC] = tuned_lr
        fitted["tuned_" + models.FOREST] = tuned_rf
        _evaluate_models(f, fitted, f"{out}/comparison")
    return spark.read.parquet(f"{out}/comparison")


# ------------------------------------------------------------- reference SQL

_FEATURE_LIST = ", ".join(
    f"CAST(CASE WHEN {c} IN (-2, -1) THEN 0 ELSE {c} END AS DOUBLE)" if c.startswith("PAY_") and "AMT" not in c
    else "CAST(CASE WHEN MARRIAGE = 0 THEN 3 ELSE MARRIAGE END AS DOUBLE)" if c == "MARRIAGE"
    else "CAST(CASE WHEN EDUCATION IN (0, 5, 6) THEN 4 ELSE EDUCATION END AS DOUBLE)" if c == "EDUCATION"
    else f"CAST({c} AS DOUBLE)"
    for c in FEATURES)
_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in FEATURES)
_SPLIT = ("CASE WHEN CAST(('0x' || substr(md5('12345:' || CAST(ID AS VARCHAR)), 1, 8)) AS BIGINT) "
          "% 10000 < 8000 THEN 'train' ELSE 'test' END")
_FOLD = "CAST(CAST(('0x' || substr(md5('fold:12345:' || CAST(ID AS VARCHAR)), 1, 8)) AS BIGINT) % 10 AS INTEGER)"

FEATURE_ARRAYS_SQL = f"""
SELECT ID, [{_FEATURE_LIST}] AS features, "DEFAULT" AS label
FROM card_accounts WHERE {_COMPLETE}
"""

SEEDED_SPLIT_SQL = f"SELECT DISTINCT ID, {_SPLIT} AS split FROM card_accounts"

SEEDED_FOLDS_SQL = f"SELECT DISTINCT ID, {_FOLD} AS fold FROM card_accounts"

CLASS_WEIGHTS_SQL = """
SELECT ID, "DEFAULT" AS label,
       CASE WHEN "DEFAULT" IS NULL THEN NULL WHEN "DEFAULT" = 1 THEN 0.85 ELSE 0.15 END AS weight
FROM card_accounts
"""

SPLIT_CLASS_BALANCE_SQL = f"""
SELECT split, label, CAST(count(*) AS BIGINT) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM (SELECT {_SPLIT} AS split, "DEFAULT" AS label FROM card_accounts)
GROUP BY split, label
"""

_ROWS = f"""(SELECT ID, {_SPLIT} AS split, [{_FEATURE_LIST}] AS f, "DEFAULT" AS label
            FROM card_accounts WHERE {_COMPLETE})"""

TRAINING_SCALER_SQL = "\nUNION ALL\n".join(
    f"""SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS feature, avg(f[{i + 1}]) AS mean,
       stddev_samp(f[{i + 1}]) AS std FROM {_ROWS} WHERE split = 'train'"""
    for i, c in enumerate(FEATURES))


def _scaled_sql(rows: str) -> str:
    stats = ", ".join(f"avg(f[{i + 1}]) AS m{i}, stddev_samp(f[{i + 1}]) AS s{i}" for i in range(len(FEATURES)))
    scaled = ", ".join(
        f"CASE WHEN s.s{i} IS NULL OR s.s{i} = 0 THEN 0.0 ELSE (r.f[{i + 1}] - s.m{i}) / s.s{i} END"
        for i in range(len(FEATURES)))
    return f"""
WITH r AS {rows},
s AS (SELECT {stats} FROM r WHERE split = 'train')
SELECT r.ID, r.split, [{scaled}] AS features, r.label FROM r, s
"""


SCALED_FEATURES_SQL = _scaled_sql(_ROWS)

SCALED_TRAINING_FRAMES_SQL = _scaled_sql(
    f"""(SELECT ID, {_SPLIT} AS split, [{_FEATURE_LIST}] AS f, "DEFAULT" AS label
         FROM (SELECT DISTINCT * FROM card_accounts) WHERE {_COMPLETE} AND "DEFAULT" IS NOT NULL)""")
