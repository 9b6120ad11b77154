"""Regression tests for deliberate choices: no label leakage, scaling learned
on training rows only, ranking by probability, and exact AUC agreement with
Spark ML's evaluator."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from riskframe.jobs import modelling
from riskframe.plans import features, metrics, models
from riskframe.schema import FEATURES
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def train(spark):
    rows = modelling.model_rows(spark, data_dir("sf0.01"))
    return models.stable_layout(rows.where("split = 'train'"))


def test_class_weight_is_a_sample_weight_not_a_feature(spark, train):
    weighted = features.class_weights(train, "label")
    model = models.fit(models.random_forest(weight_col="weight"), weighted)
    assert models.classifier(model).numFeatures == len(FEATURES)
    assert "weight" not in FEATURES


def test_scaling_ignores_test_rows(spark):
    tables = data_dir("sf0.01")
    before = modelling.fit_scaler(spark, tables).collect()
    rows = features.model_rows(spark.read.parquet(f"{tables}/card_accounts.parquet"),
                               require_label=False, dedupe=False)
    # Test rows inflated a thousandfold must not move the training statistics.
    noisy = rows.withColumn("raw", F.when(F.col("split") == "test",
                                          F.transform("raw", lambda x: x * 1000)).otherwise(F.col("raw")))
    after = features.scaler_stats(noisy.where(F.col("split") == "train")).collect()
    flat = [v for r in before for v in (r["mean"], r["std"])]
    assert flat == pytest.approx([v for r in after for v in (r["mean"], r["std"])])


def test_auc_matches_spark_ml_exact_evaluator(spark, train):
    model = models.fit(models.decision_tree(max_depth=3), train)
    scored = model.transform(train)
    ours = metrics.roc_auc(models.score(model, train)).first()["auc"]
    ml = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                       metricName="areaUnderROC", numBins=0).evaluate(scored)
    assert ours == pytest.approx(ml, abs=1e-9)


def test_folds_do_not_depend_on_the_split(spark):
    df = spark.range(1, 5001).withColumnRenamed("id", "ID")
    tagged = df.select(features.split_of().alias("split"), features.fold_of().alias("fold"))
    shares = {r["split"]: r["n"] for r in tagged.groupBy("split").agg(F.count_distinct("fold").alias("n")).collect()}
    assert shares == {"train": 10, "test": 10}
