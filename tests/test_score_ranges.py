"""Scores near 0 and outside 0..1: sketches and drift must not depend on the range."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime

import pytest
from riskframe.plans import metrics


def test_sketched_auc_in_any_range(spark):
    draw = random.Random(3)
    ranges = {"tiny": lambda x: x * 5e-4, "wide": lambda x: x * 10 - 5, "high": lambda x: 1 - x * 1e-6, "plain": lambda x: x}
    rows = [(name, label, move(draw.betavariate(2 + label, 3))) for name, move in ranges.items() for label in (0, 1) for _ in range(3_000)]
    df = spark.createDataFrame(rows, "name string, label int, score double")
    exact = {r["name"]: r["auc"] for r in metrics.roc_auc(df, ["name"]).collect()}
    for r in metrics.approx_roc_auc(df, ["name"]).collect():
        assert r["auc_approx"] == pytest.approx(exact[r["name"]], rel=0.01)
