"""Maintenance of the account table: cleaning, deduplication, version
conflicts, delimited export and the long monthly history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from riskframe.operators import accounts as acc
from riskframe.plans.features import clean_accounts as clean_table
from riskframe.schema import ACCOUNT_COLUMNS, KEY
from riskframe.session import output_path, read_table, table_path
from riskframe.sources.delimited import roundtrip_csv

# Declared schema of the wide account table: ID is BIGINT, the rest INT.
ACCOUNT_SCHEMA = StructType(
    [StructField(KEY, LongType(), True)]
    + [StructField(c, IntegerType(), True) for c in ACCOUNT_COLUMNS[1:]]
)


def _accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "card_accounts")


def clean_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recode undocumented codes across the table, keep every row, and write
    the cleaned table (returned as written)."""
    out = output_path(spark, "clean_accounts", table_path(tables_dir, "card_accounts"))
    clean_table(_accounts(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def dedupe_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per account: exact repeats collapse; every distinct row of an
    account whose copies disagree is written to a quarantine table.  The
    deduplicated table is written and returned."""
    base = output_path(spark, "dedupe_accounts", table_path(tables_dir, "card_accounts"))
    write_versions(_accounts(spark, tables_dir), base)
    return read_versions(spark, base, _accounts(spark, tables_dir)).where("status = 'accounts'").select(*ACCOUNT_COLUMNS)


def write_versions(accounts: DataFrame, base: str) -> None:
    """Write the deduplicated accounts and the quarantine of conflicting
    versions in one pass, as the ``status=accounts`` and
    ``status=quarantine`` partitions of ``base``."""
    (acc.classify_versions(accounts, KEY).drop("n_versions")
     .write.mode("overwrite").partitionBy("status").parquet(base))


def read_versions(spark: SparkSession, base: str, accounts: DataFrame) -> DataFrame:
    """The table of :func:`write_versions`; the declared schema also holds when nothing was written."""
    return spark.read.schema(StructType(accounts.schema.fields + [StructField("status", StringType())])).parquet(base)


def conflicting_account_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts extracted with differing values, and the columns that differ."""
    return acc.conflicting_versions(_accounts(spark, tables_dir), KEY)


def export_account_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the account table as delimited text with a header (replacing the
    folder's contents) and read it back with the declared schema."""
    out = output_path(spark, "account_csv", table_path(tables_dir, "card_accounts"))
    return roundtrip_csv(_accounts(spark, tables_dir), out, ACCOUNT_SCHEMA)


def history_to_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six rows per account row, one per statement month."""
    return acc.history_to_long(_accounts(spark, tables_dir), KEY)


DEDUPED_ACCOUNTS_SQL = """
WITH v AS (SELECT DISTINCT * FROM card_accounts),
     k AS (SELECT ID FROM v GROUP BY ID HAVING count(*) = 1)
SELECT v.* FROM v JOIN k USING (ID)
"""

ACCOUNT_ROWS_SQL = "SELECT * FROM card_accounts"

_MONTHS = [("2005-09-01", "PAY_0", 1), ("2005-08-01", "PAY_2", 2), ("2005-07-01", "PAY_3", 3),
           ("2005-06-01", "PAY_4", 4), ("2005-05-01", "PAY_5", 5), ("2005-04-01", "PAY_6", 6)]

LONG_HISTORY_SQL = "\nUNION ALL\n".join(
    f"""SELECT ID, DATE '{m}' AS statement_month, {p} AS pay_status, BILL_AMT{k} AS bill_amt,
       PAY_AMT{k} AS pay_amt FROM card_accounts""" for m, p, k in _MONTHS)

_OTHER = [c for c in ACCOUNT_COLUMNS if c != KEY]

CONFLICTING_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT * FROM card_accounts),
     k AS (SELECT ID, count(*) AS n_versions FROM v GROUP BY ID HAVING count(*) > 1),
     long AS (""" + "\nUNION ALL\n".join(
    f"""SELECT v.ID, '{c}' AS column_name, k.n_versions, CAST(v."{c}" AS BIGINT) AS value
        FROM v JOIN k USING (ID)""" for c in _OTHER) + """)
SELECT ID, column_name, CAST(any_value(n_versions) AS BIGINT) AS n_versions,
       CAST(count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_values
FROM long GROUP BY ID, column_name
HAVING count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) > 1
"""
