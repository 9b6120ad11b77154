"""Jobs over tables without rows: fixed row counts stay, and written tables keep their columns."""

from __future__ import annotations

import tempfile

import pytest

from riskframe.jobs import accounts, exploration, feed, ingest
from riskframe.schema import ACCOUNT_COLUMNS
from riskframe.session import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = tempfile.mkdtemp(prefix="empty-")
    for name in ("card_accounts", "account_lines", "statement_events"):
        read_table(spark, data_dir("odd"), name).limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job,rows", [
    (exploration.describe, 25), (exploration.approx_quantiles, 25), (exploration.target_correlations, 25),
    (exploration.correlations_raw_and_clean, 25), (exploration.pair_correlation, 3), (exploration.correlation_matrix, 625),
    (exploration.profile_accounts, 175)])
def test_every_column_is_reported(spark, empty_dir, job, rows):
    assert job(spark, empty_dir).count() == rows


@pytest.mark.parametrize("job", [accounts.dedupe_accounts, feed.merge_statements_into_accounts, ingest.ingest_account_exports])
def test_written_tables_keep_their_columns(spark, empty_dir, job):
    found = job(spark, empty_dir)
    assert set(ACCOUNT_COLUMNS) <= set(found.columns) and found.count() == 0
