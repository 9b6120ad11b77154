"""The refreshed account table against a walk through its three sources."""

from __future__ import annotations

import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riskframe.jobs.ingest import ingest_account_exports
from riskframe.jobs.refresh import SOURCES, refresh_account_scores
from riskframe.schema import ACCOUNT_COLUMNS, FEATURES, MONTH_COLUMNS, cleaning_rules
from riskframe.session import read_table
from tests.conftest import data_dir


def plain_refresh(spark, tables):
    read = lambda name: read_table(spark, tables, name).collect()
    versions = defaultdict(set)
    for row in read("card_accounts"):
        versions[row["ID"]].add(tuple(row[c] for c in ACCOUNT_COLUMNS))
    accounts = {key: dict(zip(ACCOUNT_COLUMNS, next(iter(rows)))) for key, rows in versions.items() if len(rows) == 1}
    for line in sorted(ingest_account_exports(spark, tables).collect(), key=lambda r: (r["file_name"].encode(), r["line_no"])):
        accounts[line["ID"]] = {c: line[c] for c in ACCOUNT_COLUMNS}
    columns = {month: names for month, *names in MONTH_COLUMNS}
    for event in sorted(read("statement_events"), key=lambda r: (r["event_ts"], r["event_id"])):
        key = event["ID"]
        if event["statement_month"] in columns and (key in accounts or key not in versions):
            row = accounts.setdefault(key, dict.fromkeys(ACCOUNT_COLUMNS) | {"ID": key})
            row |= dict(zip(columns[event["statement_month"]], (event["pay_status"], event["bill_amt"], event["pay_amt"])))
    rules = cleaning_rules()
    return {key: tuple(rules.get(c, {}).get(row[c], row[c]) for c in ACCOUNT_COLUMNS) for key, row in accounts.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refresh_equals_a_walk_through_the_sources(spark, folder):
    tables = data_dir(folder)
    got = refresh_account_scores(spark, tables).collect()
    assert {r["ID"]: tuple(r[c] for c in ACCOUNT_COLUMNS) for r in got} == plain_refresh(spark, tables)
    assert len({r["ID"] for r in got}) == len(got)
    for row in got:
        if None in [row[c] for c in FEATURES]:
            assert row["score"] is None and row["prediction"] is None
        else:
            assert 0 <= row["score"] <= 1 and row["prediction"] == (row["score"] > 0.5)


def test_row_order_does_not_matter(spark):
    mixed = tempfile.mkdtemp(prefix="mixed-")
    for name in SOURCES:
        read_table(spark, data_dir("odd"), name).orderBy(F.rand(3)).write.parquet(f"{mixed}/{name}.parquet")
    rows = lambda tables: sorted(map(str, refresh_account_scores(spark, tables).select(*ACCOUNT_COLUMNS).collect()))
    assert rows(mixed) == rows(data_dir("odd"))
