"""Approximate jobs stay within their stated error of exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskframe.jobs import exploration, feed
from riskframe.operators import statements as st
from riskframe.schema import ACCOUNT_COLUMNS
from riskframe.session import read_table
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def _rank_ok(values, reported, q):
    """Reported value is a data value whose rank is within 1 % of ceil(q n)."""
    values = sorted(values)
    n = len(values)
    if reported is None:
        return n == 0
    target = math.ceil(q * n)
    lo = sum(v < reported for v in values) + 1
    hi = sum(v <= reported for v in values)
    return reported in values and lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_counts(spark, folder):
    tables = data_dir(folder)
    df = read_table(spark, tables, "card_accounts")
    got = {r["column_name"]: r["n_distinct_approx"]
           for r in exploration.approx_distinct_counts(spark, tables).collect()}
    exact = df.agg(*[F.count_distinct(c).alias(c) for c in ACCOUNT_COLUMNS]).first()
    for c in ACCOUNT_COLUMNS:
        e = exact[c]
        tol = 2 if e < 20 else 0.1 * e
        assert abs(got[c] - e) <= tol, (c, got[c], e)
        if e <= 1:
            assert got[c] == e


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles(spark, folder):
    tables = data_dir(folder)
    pdf = read_table(spark, tables, "card_accounts").toPandas()
    for r in exploration.approx_quantiles(spark, tables).collect():
        vals = [float(v) for v in pdf[r["column_name"]].dropna()]
        for q, key in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            assert _rank_ok(vals, r[key], q), (r["column_name"], key, r[key])


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_value_counts(spark, folder):
    tables = data_dir(folder)
    pdf = read_table(spark, tables, "card_accounts").toPandas()
    n = len(pdf)
    exact = pdf["LIMIT_BAL"].dropna().value_counts()
    got = exploration.approx_value_counts(spark, tables).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r["n_approx"] - exact[r["value"]]) <= 0.001 * n
    tenth = sorted(exact.values, reverse=True)[min(9, len(exact) - 1)]
    reported = {r["value"] for r in got}
    for v, c in exact.items():
        if c > tenth + 0.002 * n:
            assert v in reported


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_lag_quantiles(spark, folder):
    tables = data_dir(folder)
    ev = st.distinct_events(read_table(spark, tables, "statement_events")).select(
        st.normalise_source().alias("source"), st.lag_exact_seconds().alias("lag")).toPandas()
    for r in feed.approx_lag_quantiles(spark, tables).collect():
        vals = list(ev[ev["source"] == r["source"]]["lag"])
        assert r["n"] == len(vals)
        for q, key in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            assert _rank_ok(vals, r[key], q), (r["source"], key)
