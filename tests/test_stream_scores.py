"""Scoring export files as they land: equal to one batch scoring, also after a stop, a late file and a copy."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from riskframe.jobs import streams
from riskframe.jobs.accounts import ACCOUNT_SCHEMA
from riskframe.jobs.modelling import saved_forest, score_lines
from riskframe.session import read_table
from riskframe.sources import export_lines
from riskframe.streaming import feeds
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def forest(spark):
    return saved_forest(spark, data_dir("sf0.001"))


def rows_of(df):
    return sorted(map(tuple, df.select(*streams.SCORED_LINES.names).collect()))


def test_stop_late_file_and_copy(spark, forest):
    lines = read_table(spark, data_dir("odd"), "account_lines")
    good, bad = export_lines.parse_lines_strict(lines, ACCOUNT_SCHEMA)
    want = rows_of(score_lines(forest, good))
    assert want and all(0 <= score <= 1 and prediction == (score > 0.5) for *_, score, prediction in want)

    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="scores-")
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())

    def land(folder, chosen):
        lines.where(F.col("file_name").isin(chosen)).coalesce(1).write.parquet(os.path.join(landing, folder))

    def stream(score):
        return feeds.score_exports(spark, landing + "/*", out, ACCOUNT_SCHEMA, score, streams.SCORED_LINES)

    land("first", names[:2])
    with pytest.raises(Exception, match="stopped for the test"):
        stream(lambda rows: (_ for _ in ()).throw(RuntimeError("stopped for the test")))
    first = rows_of(stream(lambda rows: score_lines(forest, rows)))
    assert first == [r for r in want if r[0] in names[:2]]
    land("late", names[2:])
    land("again", names[1:3])
    assert rows_of(stream(lambda rows: score_lines(forest, rows))) == want
    assert rows_of(stream(lambda rows: score_lines(forest, rows))) == want
    stored = spark.read.parquet(f"{out}/lines").where("reason IS NOT NULL").select("file_name", "line_no", "line")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, bad.select("file_name", "line_no", "line").collect()))


def test_job_equals_a_batch_scoring(spark, forest):
    tables = data_dir("sf0.001")
    good, _ = export_lines.parse_lines_strict(read_table(spark, tables, "account_lines"), ACCOUNT_SCHEMA)
    assert rows_of(streams.stream_score_accounts(spark, tables)) == rows_of(score_lines(forest, good))
