"""The compacted table equals all its changes, whatever stops or repeats."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from riskframe.operators import statements as st
from riskframe.session import read_table
from riskframe.streaming import feeds
from riskframe.streaming.compacted import CompactedTable
from tests.conftest import data_dir

SCHEMA = StructType().add("key", IntegerType()).add("row", StructType().add("time", IntegerType()).add("value", IntegerType()))


def test_changes_snapshots_and_stops(spark, monkeypatch):
    draw, best, batch_id = random.Random(3), {}, 0
    table = CompactedTable(spark, tempfile.mkdtemp(prefix="compacted-"), SCHEMA, ["key"])
    current = lambda: {r["key"]: tuple(r["row"]) for r in table.read().collect()}
    assert current() == {}
    table.compact()
    for step in ["add", "add", "compact", "add", "again", "compact", "compact", "stop", "add", "stop", "compact", "late", "compact", "add", "compact"]:
        if step == "add":
            batch_id += 1
            rows = [(draw.randrange(9), (draw.randrange(50), draw.choice([None, 1, 2]))) for _ in range(8)]
            for key, row in rows:
                best[key] = max(best.get(key, row), row, key=lambda r: (r[0], r[1] or 0))
        if step in ("add", "again"):
            table.add(spark.createDataFrame(rows, SCHEMA), batch_id)
        elif step == "compact":
            table.compact()
        elif step == "late":  # lands while a compaction is about to replace the log
            batch_id += 1
            state = table._state
            monkeypatch.setattr(table, "_state", lambda: (state()[0] - 1, state()[1]))
            table.add(spark.createDataFrame([(100 + batch_id, (1, 1))], SCHEMA), batch_id)
            best[100 + batch_id] = (1, 1)
            monkeypatch.undo()
        else:
            with monkeypatch.context() as stopped, pytest.raises(RuntimeError):
                stopped.setattr("riskframe.streaming.compacted.write_batch", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped for the test")))
                table.add(spark.createDataFrame([], SCHEMA), 0) if table._changes(table._state()[1]).isEmpty() else table.compact()
        assert current() == best, step
    # After two more snapshots no folder keeps changes that are folded in.
    assert table._changes(-1).count() <= 2 * 8


def test_feed_in_several_runs_equals_one_batch(spark):
    events = read_table(spark, data_dir("odd"), "statement_events")
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="history-")
    part = F.pmod(F.hash("event_id"), F.lit(4))
    columns = ["ID", "statement_month", "pay_status", "bill_amt", "pay_amt"]
    rows = lambda df: sorted(map(str, df.select(*columns).collect()))
    for i in [2, 0, 3, 1]:
        events.where((part == i) | (part == (i + 1) % 4) & (F.col("event_id") % 5 == 0)).write.parquet(f"{landing}/{i}")
        found = feeds.current_statements(spark, f"{landing}/*", out)
    assert rows(found) == rows(st.current_statements(events))
    assert rows(feeds.current_statements(spark, f"{landing}/*", out)) == rows(found)
