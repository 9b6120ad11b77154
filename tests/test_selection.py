"""Tuning and comparison of models."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskframe.jobs import modelling
from riskframe.plans import models, selection


@pytest.fixture
def short_grid(monkeypatch):
    """Two forest settings instead of the full grid; all ten folds stay."""
    monkeypatch.setattr(modelling, "FOREST_GRID", {"max_depth": [2, 4], "min_instances": [1]})


def split_sizes(spark, tables):
    return {r["split"]: r["count"] for r in modelling.model_rows(spark, tables).groupBy("split").count().collect()}


def test_best_setting_and_its_tie_rule(spark):
    folds = [(d, m, k, auc) for d, m, auc in ((4, 1, 0.7), (2, 5, 0.7), (2, 1, 0.6), (3, 1, None)) for k in range(3)]
    df = spark.createDataFrame(folds, "max_depth int, min_instances int, fold int, auc double")
    summary = selection.summarise(df, ["max_depth", "min_instances"])
    assert summary.count() == 4
    assert [(r["max_depth"], r["min_instances"]) for r in summary.where("is_best").collect()] == [(2, 5)]


def test_one_pass_scores_equal_single_scores(spark, small_dir):
    rows = modelling.model_rows(spark, small_dir)
    train = models.stable_layout(rows.where("split = 'train'"))
    fitted = [models.fit(models.logistic(reg_param=r), train) for r in (0.01, 0.5)]
    together = models.score_all(fitted, train)
    for i, model in enumerate(fitted):
        ours = sorted((r["label"], r["score"]) for r in together.where(F.col("_setting") == i).collect())
        alone = sorted((r["label"], r["score"]) for r in models.score(model, train).collect())
        assert [label for label, _ in ours] == [label for label, _ in alone]
        assert [score for _, score in ours] == pytest.approx([score for _, score in alone])


def test_deep_forests_hold_the_shallower_ones(spark, small_dir):
    rows = modelling.model_rows(spark, small_dir)
    train = models.stable_layout(rows.where("split = 'train'"))
    depths = [1, 2, 4, 5]
    deep = [models.fit(models.random_forest(max_depth=5, min_instances=m), train) for m in (1, 5)]
    together = models.score_depths([(model, models.depth_votes(model, depths)) for model in deep], train)
    for i, (m, depth) in enumerate((m, depth) for m in (1, 5) for depth in depths):
        alone = models.score(models.fit(models.random_forest(max_depth=depth, min_instances=m), train), train)
        assert (sorted((r["label"], r["score"]) for r in together.where(F.col("_setting") == i).collect())
                == sorted((r["label"], r["score"]) for r in alone.collect()))


def test_tuning_fits_one_forest_for_all_depths(spark, small_dir, monkeypatch):
    fitted = []
    monkeypatch.setattr(selection, "fit", lambda estimator, rows: fitted.append(estimator) or models.fit(estimator, rows))
    rows = modelling.model_rows(spark, small_dir).where("split = 'train'")
    train = models.stable_layout(rows, ["fold"])
    settings = selection.grid(max_depth=[1, 3], min_instances=[1, 2])
    nested = selection.cross_validate(train, modelling._forest_setting, settings, 2, depth="max_depth")
    assert len(fitted) == 4
    single = selection.cross_validate(train, modelling._forest_setting, settings, 2)
    assert sorted(nested.collect()) == sorted(single.collect())


def test_large_frames_are_fitted_two_at_a_time(spark):
    assert models.fits_at_once(spark, 1000) == 8
    assert models.fits_at_once(spark, 10**9) == 2


def test_forest_tuning(spark, small_dir, short_grid):
    got = modelling.tune_random_forest(spark, small_dir).collect()
    assert sorted((r["max_depth"], r["min_instances"]) for r in got) == [(2, 1), (4, 1)]
    assert all(0 <= r["mean_auc"] <= 1 and r["std_auc"] >= 0 for r in got)
    best = min(got, key=lambda r: (-r["mean_auc"], r["max_depth"]))
    assert [r for r in got if r["is_best"]] == [best]
