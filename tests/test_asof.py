"""What was known at a moment, against a search through all facts."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from riskframe.operators import asof
from riskframe.operators.asof import latest_known

START = dt.datetime(2005, 10, 1)


def moment(draw):
    """One of a few seconds, so that questions and facts often meet."""
    return None if draw.random() < 0.03 else START + dt.timedelta(seconds=draw.randrange(60), microseconds=draw.choice([0, 0, 1]))


@pytest.fixture(scope="module")
def time_line():
    """Facts and questions; account 1 holds most rows of both."""
    draw = random.Random(4)
    key = lambda: draw.choice([1, 1, 1, 1, 2, 3, 4, None])
    facts = [(key(), moment(draw), draw.choice("ab"), draw.randrange(50), draw.choice([None, 5, 6])) for _ in range(1500)]
    questions = [(i, key(), moment(draw)) for i in range(600)]
    return facts + facts[:40], questions


@pytest.mark.parametrize("slices", [1, 7, 64])
def test_latest_known_equals_a_search_through_all_facts(spark, time_line, slices, monkeypatch):
    monkeypatch.setattr(asof, "MIN_SLICES", slices)
    facts, questions = time_line
    told = spark.createDataFrame(facts, "account int, landed timestamp, kind string, made int, value int").repartition(5)
    asked = spark.createDataFrame(questions, "question int, account int, at timestamp").repartition(3)
    of = lambda kind: F.when(F.col("kind") == kind, F.struct("made", "value"))
    got = {r["question"]: r for r in latest_known(asked, told, "account", "at", "landed", {"a": of("a"), "b": of("b")}).collect()}
    assert len(got) == len(questions)
    for question, account, at in questions:
        assert (got[question]["account"], got[question]["at"]) == (account, at)
        for kind in "ab":
            known = [(made, value is not None, value) for key, landed, k, made, value in facts
                     if k == kind and None not in (key, landed, at) and key == account and landed <= at]
            want = max(known, key=lambda f: (f[0], f[1], f[2] or 0))[::2] if known else None
            assert (got[question][kind] and tuple(got[question][kind])) == want


def test_nothing_asked_and_nothing_known(spark):
    facts = spark.createDataFrame([(1, START, 3)], "id int, landed timestamp, value int")
    asked = spark.createDataFrame([(1, START - dt.timedelta(days=1)), (2, START)], "id int, at timestamp")
    find = lambda a, f: latest_known(a, f, "id", "at", "landed", {"value": F.col("value")})
    assert [r["value"] for r in find(asked, facts).collect()] == [None, None]
    assert [r["value"] for r in find(asked, facts.limit(0)).collect()] == [None, None]
    assert find(asked.limit(0), facts).count() == 0
