"""Streaming jobs: the result equals the batch result whatever the arrival
order, and a restart adds nothing."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from riskframe.jobs import streams
from riskframe.jobs.accounts import ACCOUNT_SCHEMA
from riskframe.operators import statements as st
from riskframe.session import read_table
from riskframe.sources import export_lines
from riskframe.streaming import feeds
from riskframe.streaming.sinks import read_appended, without_stored_ids
from tests.conftest import data_dir


def _rows(df, order):
    return sorted(tuple(r) for r in df.select(*order).collect())


@pytest.fixture(scope="module")
def shuffled_feed(spark):
    """The odd feed split into several files in shuffled order, each file also
    re-delivering some events."""
    folder = tempfile.mkdtemp(prefix="feed-")
    events = read_table(spark, data_dir("odd"), "statement_events")
    parts = events.withColumn("_part", (F.hash("event_id") % 4 + 4) % 4)
    for k in [3, 1, 0, 2]:
        chunk = parts.where(F.col("_part") == k).drop("_part")
        again = parts.where(F.col("_part") == (k + 1) % 4).drop("_part").limit(5)
        chunk.unionByName(again).coalesce(1).write.parquet(os.path.join(folder, f"events_{k}"))
    return folder, events


def test_history_stream_equals_batch_and_survives_restart(spark, shuffled_feed):
    folder, events = shuffled_feed
    out = tempfile.mkdtemp(prefix="history-")
    first = feeds.statement_history(spark, folder + "/*", out)
    want = _rows(st.wide_history(events), first.columns)
    assert _rows(first, first.columns) == want
    again = feeds.statement_history(spark, folder + "/*", out)
    assert _rows(again, again.columns) == want


def test_clean_event_stream_keeps_one_row_per_event(spark, shuffled_feed):
    folder, events = shuffled_feed
    out = tempfile.mkdtemp(prefix="clean-")
    got = feeds.clean_statement_events(spark, folder + "/*", out)
    clean, _ = st.clean_events(events.dropDuplicates(["event_id"]))
    assert _rows(got, got.columns) == _rows(clean, got.columns)
    assert got.groupBy("event_id").count().where("count > 1").count() == 0
    again = feeds.clean_statement_events(spark, folder + "/*", out)
    assert again.count() == got.count()


def test_score_confusion_stream_equals_batch(spark):
    tables = data_dir("odd")
    out = tempfile.mkdtemp(prefix="confusion-")
    got = feeds.score_confusion(spark, f"{tables}/score_log.parquet*", out)
    log = read_table(spark, tables, "score_log").dropDuplicates(["score_id"])
    want = (log.where("label IS NOT NULL AND prediction IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)")
            .groupBy("model_name", "model_version", "label", "prediction").count())
    assert _rows(got, got.columns) == _rows(want.withColumnRenamed("count", "n"), got.columns)
    again = feeds.score_confusion(spark, f"{tables}/score_log.parquet*", out)
    assert _rows(again, got.columns) == _rows(got, got.columns)


def test_confusion_survives_a_stop_between_its_two_tables(spark, monkeypatch):
    """The stream stops after storing scorings but before counting them; every later file repeats old scorings."""
    landing, out = tempfile.mkdtemp(prefix="scores-"), tempfile.mkdtemp(prefix="confusion-")
    log = read_table(spark, data_dir("sf0.001"), "score_log").dropDuplicates(["score_id"])
    part = F.pmod(F.hash("score_id"), F.lit(4))
    for i in range(4):
        log.where((part == i) | (part == 0)).write.parquet(f"{landing}/{i}")
        if i % 2:
            with monkeypatch.context() as stopped, pytest.raises(Exception):
                stopped.setattr(feeds, "write_whole", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped for the test")))
                feeds.score_confusion(spark, f"{landing}/*", out)
        got = feeds.score_confusion(spark, f"{landing}/*", out)
        want = (log.where(part <= i).where("label IS NOT NULL AND prediction IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)")
                .groupBy("model_name", "model_version", "label", "prediction").agg(F.count(F.lit(1)).alias("n")))
        assert _rows(got, got.columns) == _rows(want, got.columns)


def test_ids_stored_before_are_skipped(spark):
    """Old, new, repeated and missing ids against the stored ones."""
    rows = lambda *ids: spark.createDataFrame([(i,) for i in ids], "id long")
    found = lambda batch, stored: sorted(map(str, (r["id"] for r in without_stored_ids(batch, stored, "id").collect())))
    assert found(rows(5, 5, 1, 9, None), rows(1, 7, 20)) == ["5", "9", "None"]
    assert found(rows(None, None, 3), rows(None, 3)) == []
    assert found(rows(None), rows(1)) == ["None"]
    assert found(rows(2).limit(0), rows(1)) == []


def test_export_stream_equals_batch(spark):
    tables = data_dir("odd")
    out = tempfile.mkdtemp(prefix="exports-")
    got = feeds.ingest_exports(spark, f"{tables}/account_lines.parquet*", out, ACCOUNT_SCHEMA)
    good, _ = export_lines.parse_lines_strict(read_table(spark, tables, "account_lines"), ACCOUNT_SCHEMA)
    assert _rows(got, got.columns) == _rows(good, got.columns)
    again = feeds.ingest_exports(spark, f"{tables}/account_lines.parquet*", out, ACCOUNT_SCHEMA)
    assert again.count() == got.count()


@pytest.mark.parametrize("job,table", [
    (streams.stream_clean_statement_events, "statement_events"), (streams.build_statement_history, "statement_events"),
    (streams.stream_score_confusion, "score_log"), (streams.stream_ingest_exports, "account_lines")])
def test_jobs_read_part_files_and_find_new_ones(spark, job, table):
    """A table of several files gives what one file gives, also when a file lands between two runs."""
    whole, parts = tempfile.mkdtemp(prefix="whole-"), tempfile.mkdtemp(prefix="parts-")
    rows = read_table(spark, data_dir("sf0.001"), table)
    first, second = rows.randomSplit([0.6, 0.4], 5)
    rows.coalesce(1).write.parquet(f"{whole}/{table}.parquet")
    first.repartition(3).write.parquet(f"{parts}/{table}.parquet")
    before = job(spark, parts).count()
    second.coalesce(1).write.mode("append").parquet(f"{parts}/{table}.parquet")
    want, got = job(spark, whole), job(spark, parts)
    assert before > 0
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_an_unreadable_table_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="broken-")
    assert read_appended(spark, f"{folder}/none", StructType().add("a", IntegerType())).count() == 0
    os.mkdir(f"{folder}/batch_id=0")
    with open(f"{folder}/batch_id=0/part.parquet", "w") as file:
        file.write("deliberately no Parquet file")
    with pytest.raises(Exception):
        read_appended(spark, folder, StructType().add("a", IntegerType())).collect()
