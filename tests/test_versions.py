"""Account versions from export lines, against a walk through each account's lines."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from riskframe.jobs import ingest
from riskframe.operators import ordered
from riskframe.operators.accounts import version_history
from riskframe.operators.ordered import beside_neighbours
from riskframe.schema import ACCOUNT_COLUMNS
from tests.conftest import data_dir


def plain_versions(lines):
    """``(ID, version, first file, line, last file, line, lines, current, *values)`` over ``(file, line, ID, *values)``."""
    found = []
    for key, own in groupby(sorted(lines, key=lambda r: (r[2], r[0].encode(), r[1])), key=lambda r: r[2]):
        runs = [list(run) for _, run in groupby(own, key=lambda r: r[3:])]
        found += [(key, i, *run[0][:2], *run[-1][:2], len(run), i == len(runs), *run[0][3:]) for i, run in enumerate(runs, 1)]
    return found


ordered_rows = lambda rows: sorted(map(tuple, rows), key=lambda r: r[:2])


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_job_equals_a_walk_through_the_good_lines(spark, folder):
    tables = data_dir(folder)
    good = [tuple(r) for r in ingest.ingest_account_exports(spark, tables).select("file_name", "line_no", *ACCOUNT_COLUMNS).collect()]
    assert ordered_rows(ingest.build_account_versions(spark, tables).collect()) == ordered_rows(plain_versions(good))


@pytest.mark.parametrize("slices", [1, 5, 64, 5000])
def test_returning_values_and_a_busy_account(spark, slices, monkeypatch):
    """Account 1 holds most lines, and its versions cross the borders of slices."""
    monkeypatch.setattr(ordered, "MIN_SLICES", slices)
    draw, lines, values = random.Random(8), [], (1, None)
    for i in range(2000):
        if draw.random() < 0.3:
            values = (draw.choice([1, 2, None]), draw.choice(["a", None]))
        lines.append((f"f{i // 300}", i % 300, draw.choice([1, 1, 1, 2, 3]), *values))
    draw.shuffle(lines)
    table = spark.createDataFrame(lines, "file_name string, line_no bigint, ID bigint, a int, b string").repartition(7)
    got = version_history(table, ["a", "b"])
    assert ordered_rows(got.collect()) == ordered_rows(plain_versions(lines))
    assert version_history(table.limit(0), ["a", "b"]).count() == 0


@pytest.mark.parametrize("slices", [1, 9, 300])
def test_moving_sums_look_across_slices(spark, slices, monkeypatch):
    monkeypatch.setattr(ordered, "MIN_SLICES", slices)
    rows = [("a" if i < 180 else "b", i, i * i % 17) for i in range(300)]
    table = spark.createDataFrame(rows, "part string, i int, v int").repartition(4)
    got = beside_neighbours(table, [F.col("part"), F.col("i")],
                            lambda w: {"near": F.sum("v").over(w.rowsBetween(-7, 3))}, 7, 3, ["part"]).collect()
    want = {i: sum(v for p, j, v in rows if p == part and i - 7 <= j <= i + 3) for part, i, _ in rows}
    assert {r["i"]: r["near"] for r in got} == want and len(got) == len(rows)
