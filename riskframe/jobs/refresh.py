"""The monthly refresh: one up-to-date account table, and scores from a forest
that learned from it."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.jobs.accounts import read_versions, write_versions
from riskframe.jobs.ingest import parsed_exports
from riskframe.operators.accounts import replaced_by_lines
from riskframe.operators.statements import merge_into_accounts
from riskframe.plans import features as feat
from riskframe.plans import models
from riskframe.schema import ACCOUNT_COLUMNS, KEY
from riskframe.session import output_path, read_table, table_path

SOURCES = ["card_accounts", "account_lines", "statement_events"]


def refreshed_accounts(spark: SparkSession, tables_dir: str, base: str) -> DataFrame:
    """The account extract, overruled by each account's latest good export line,
    then by the current statements of the feed, with codes cleaned last.

    Accounts with conflicting rows come back by a good line; the others stay
    in quarantine, whatever the feed says.  The table is written to ``base``.
    """
    extract = read_table(spark, tables_dir, "card_accounts")
    write_versions(extract, f"{base}/versions")
    versions = read_versions(spark, f"{base}/versions", extract)
    lines = parsed_exports(spark, tables_dir, f"{base}/lines")
    accounts = replaced_by_lines(versions.where("status = 'accounts'"), lines, ACCOUNT_COLUMNS[1:])
    conflicted = versions.where("status = 'quarantine'").select(KEY).distinct().join(lines.select(KEY), KEY, "left_anti")
    current = merge_into_accounts(accounts, conflicted, read_table(spark, tables_dir, "statement_events"), ACCOUNT_COLUMNS)
    feat.clean_accounts(current).write.mode("overwrite").parquet(f"{base}/accounts")
    return spark.read.parquet(f"{base}/accounts")


def refresh_account_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the account table, fit the forest on its labelled training rows
    and score every account.  Accounts that lack a feature have no score.  The
    scored table is written and returned."""
    base = output_path(spark, "refresh_account_scores", *[table_path(tables_dir, name) for name in SOURCES])
    accounts = refreshed_accounts(spark, tables_dir, base)
    train = models.stable_layout(feat.model_rows(accounts, dedupe=False).where("split = 'train'")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        forest = models.fit(models.random_forest(), train)
    finally:
        train.unpersist()
    scored = models.score(forest, accounts.where(feat.complete()).withColumn("raw", feat.feature_array()), keep=ACCOUNT_COLUMNS)
    unscored = accounts.where(~feat.complete())
    scored.unionByName(unscored, allowMissingColumns=True).write.mode("overwrite").parquet(f"{base}/scores")
    return spark.read.parquet(f"{base}/scores")
