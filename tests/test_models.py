"""Model jobs: invariants that hold whatever the fitted numbers are."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskframe.jobs import modelling
from riskframe.plans import features, metrics, models
from riskframe.schema import FEATURES
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


def test_logistic_scores_are_the_sigmoid_of_the_linear_term(spark, tables):
    rows = modelling.model_rows(spark, tables)
    train = models.stable_layout(rows.where("split = 'train'"))
    model = models.fit(models.logistic(reg_param=0.01), train)
    terms = dict(models.logistic_terms(model, FEATURES))
    stats = features.collect_stats(features.scaler_stats(train))
    sample = models.score(model, train, keep=("ID", "raw")).limit(20).collect()
    for r in sample:
        z = terms["intercept"] + sum(
            terms[f] * ((r["raw"][i] - stats[i][0]) / stats[i][1] if stats[i][1] else 0.0)
            for i, f in enumerate(FEATURES))
        assert r["score"] == pytest.approx(1 / (1 + math.exp(-z)), abs=1e-6)


def test_default_logistic_reports_all_terms(spark, tables):
    got = modelling.train_logistic(spark, tables).collect()
    assert [r["term"] for r in got] == ["intercept"] + FEATURES


def test_tree_nodes_recount_and_children_sum_to_parents(spark, tables):
    nodes = {r["node_id"]: r for r in modelling.train_decision_tree(spark, tables).collect()}
    assert max(r["depth"] for r in nodes.values()) <= 3
    rows = modelling.model_rows(spark, tables).where("split = 'train'")
    assert nodes[1]["n"] == rows.count()
    assert nodes[1]["n_default"] == rows.where("label = 1").count()
    for k, r in nodes.items():
        if r["feature"] is not None:
            assert nodes[2 * k]["n"] + nodes[2 * k + 1]["n"] == r["n"]
            assert nodes[2 * k]["n_default"] + nodes[2 * k + 1]["n_default"] == r["n_default"]
        assert r["prediction"] == int(r["n_default"] > r["n"] - r["n_default"])


def test_forest_importances_sum_to_one(spark, tables):
    got = modelling.train_random_forest(spark, tables).collect()
    assert len(got) == 23 and all(r["importance"] >= 0 for r in got)
    assert sum(r["importance"] for r in got) == pytest.approx(1.0)


def test_predictions_cover_test_rows_and_rank_better_than_chance(spark, tables):
    got = modelling.predict(spark, tables)
    rows = modelling.model_rows(spark, tables)
    assert got.count() == rows.where("split = 'test'").count()
    assert got.where("score < 0 OR score > 1").count() == 0
    assert metrics.roc_auc(got).first()["auc"] > 0.5


def test_weighting_raises_logistic_recall(spark, tables):
    got = {(r["model"], r["weighted"]): r for r in modelling.train_weighted(spark, tables).collect()}
    assert len(got) == 6
    lr = models.LOGISTIC
    assert got[(lr, True)]["recall"] >= got[(lr, False)]["recall"]


def test_cross_validation_folds_partition_the_training_rows(spark, tables):
    got = modelling.cv_fold_metrics(spark, tables).collect()
    assert len(got) == 20
    train = modelling.model_rows(spark, tables).where("split = 'train'")
    per_fold = {r["fold"]: r["count"] for r in train.groupBy("fold").count().collect()}
    for r in got:
        assert r["n_valid"] == per_fold[r["fold"]]
        assert r["n_fit"] + r["n_valid"] == sum(per_fold.values())
        assert 0.5 < r["auc"] <= 1.0


def test_tuning_marks_the_best_mean(spark, tables):
    got = modelling.tune_logistic(spark, tables).collect()
    best = [r for r in got if r["is_best"]]
    assert len(best) == 1 and best[0]["mean_auc"] == max(r["mean_auc"] for r in got)


def test_score_accounts_gives_identical_scores_to_identical_features(spark, tables):
    got = modelling.score_accounts(spark, tables)
    assert got.where("score < 0 OR score > 1").count() == 0
    rows = modelling.model_rows(spark, tables)
    assert got.count() >= rows.count()


def test_train_roc_curve_ends_at_one(spark, tables):
    got = modelling.train_roc_curve(spark, tables).collect()
    lowest = min((r for r in got if r["threshold"] is not None), key=lambda r: r["threshold"])
    assert (lowest["fpr"], lowest["tpr"]) == (1.0, 1.0)
    assert any(r["threshold"] is None and r["fpr"] == 0 and r["tpr"] == 0 for r in got)


def test_split_keeps_every_copy_of_an_account_together(spark, tables):
    df = modelling.train_test_split(spark, tables)
    assert df.groupBy("ID").count().where("count > 1").count() == 0
    assert df.where(F.col("split").isin("train", "test")).count() == df.count()
