"""Smoothed risks, their fit, and principal components."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.jobs import modelling
from riskframe.operators import ordered
from riskframe.plans.components import principal_components
from riskframe.plans.probabilities import fit_to_risk, smoothed_risk
from riskframe.session import output_path, table_path
from tests.conftest import data_dir


@pytest.mark.parametrize("slices", [1, 11, 64])
def test_risks_equal_plain_means_across_slices(spark, slices, monkeypatch):
    monkeypatch.setattr(ordered, "MIN_SLICES", slices)
    draw = random.Random(2)
    rows = [(draw.choice("aab"), i, draw.randrange(30) / 30, float(draw.random() < 0.3)) for i in range(900)]
    table = spark.createDataFrame(rows, "model string, ID int, score double, label double").repartition(6)
    got = {r["ID"]: r["risk"] for r in smoothed_risk(table, ["ID"], 20).collect()}
    for model in "ab":
        own = sorted((score, i, label) for m, i, score, label in rows if m == model)
        for place, (_, i, _) in enumerate(own):
            near = [label for *_, label in own[max(0, place - 20):place + 21]]
            assert got[i] == pytest.approx(sum(near) / len(near))


def test_fits_without_a_line(spark):
    rows = [("a", 0.1, 0.2), ("a", 0.3, 0.6), ("b", 0.5, 0.1), ("b", 0.5, 0.2), ("c", 0.1, 0.3), ("c", 0.2, 0.3), ("d", 0.1, 0.4), ("d", 0.2, 0.5)]
    got = {r["model"]: tuple(r)[1:] for r in fit_to_risk(spark.createDataFrame(rows, "model string, score double, risk double"), list("dabce")).collect()}
    assert got["a"] == (2, pytest.approx(0), pytest.approx(2), pytest.approx(1), True)
    assert got["b"] == (2, None, None, None, False) and got["e"] == (0, None, None, None, False)
    assert got["c"] == (2, pytest.approx(0.3), pytest.approx(0), None, False) and got["d"][4] is False


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_compares_five_models(spark, folder):
    tables = data_dir(folder)
    got = modelling.compare_probability_estimates(spark, tables).collect()
    assert sorted(r["model"] for r in got) == ["decision_tree", "logistic_regression", "naive_bayes", "neural_network", "random_forest"]
    out = output_path(spark, "compare_probability_estimates", table_path(tables, "card_accounts"))
    for row in got:
        points = np.array(spark.read.parquet(f"{out}/rows").where(F.col("model") == row["model"]).select("score", "risk").collect())
        slope, intercept = np.polyfit(*points.T, 1)
        assert (row["n"], row["slope"], row["intercept"]) == (len(points), pytest.approx(slope), pytest.approx(intercept))
        assert row["r2"] == pytest.approx(np.corrcoef(*points.T)[0, 1] ** 2)
    assert [r["model"] for r in got if r["is_best"]] == [max(got, key=lambda r: r["r2"])["model"]]


def test_components_of_the_training_rows(spark):
    tables = data_dir("sf0.01")
    got = modelling.principal_components(spark, tables).collect()
    rows = np.array([r[0] for r in modelling.prepare_training_frame(spark, tables).where("split = 'train'").select("features").collect()])
    weights, variances = np.array([r["loadings"] for r in got]), np.array([r["variance"] for r in got])
    assert [r["component"] for r in got] == list(range(1, 24)) and (np.diff(variances) <= 0).all()
    assert weights @ weights.T == pytest.approx(np.eye(23), abs=1e-9)
    assert (rows @ weights.T).var(axis=0, ddof=1) == pytest.approx(variances, abs=1e-8)
    assert variances.sum() == pytest.approx((rows.std(axis=0) > 0).sum()) and got[-1]["cumulative_share"] == pytest.approx(1)


def test_components_of_constant_features_and_few_rows(spark):
    table = spark.createDataFrame([([1.0, 0.0, -1.0],), ([-1.0, 0.0, 1.0],), ([0.0, 0.0, 0.0],)], "features array<double>")
    got = principal_components(table, [False, True, False]).collect()
    assert [r["variance"] for r in got] == [pytest.approx(2), 0.0, 0.0] and got[0]["share"] == pytest.approx(1)
    still = principal_components(table.select(F.array(F.lit(0.0), F.lit(0.0)).alias("features")), [True, True]).collect()
    assert [(r["variance"], r["share"], r["cumulative_share"]) for r in still] == [(0.0, None, None)] * 2
    assert principal_components(table.limit(1), [False] * 3).count() == 0
