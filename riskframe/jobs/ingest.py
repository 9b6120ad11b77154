"""Loading the raw delimited exports of the account table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.jobs.accounts import ACCOUNT_SCHEMA
from riskframe.operators.accounts import version_history
from riskframe.schema import ACCOUNT_COLUMNS
from riskframe.session import output_path, read_table, table_path
from riskframe.sources import delimited, export_lines


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "account_lines")


def read_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line of every export file as a row of the declared 25-column
    schema; unparsable fields are NULL and no data line is dropped."""
    return export_lines.read_lines_lenient(_lines(spark, tables_dir), ACCOUNT_SCHEMA)


def infer_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export column's narrowest type over all data lines, as rows."""
    lines = _lines(spark, tables_dir)
    return export_lines.infer_line_schema(lines, export_lines.first_header(lines))


def parsed_exports(spark: SparkSession, tables_dir: str, base: str) -> DataFrame:
    """``file_name``, ``line_no`` and the typed columns of every good export line.

    Good lines and, with their text and a reason, quarantined ones are written
    to ``base`` in one pass, as separate partitions of one table.
    """
    parsed = export_lines.parse_lines(_lines(spark, tables_dir), ACCOUNT_SCHEMA)
    judged = parsed.withColumn("status", F.when(F.col("reason").isNull(), "accounts").otherwise("quarantine"))
    judged.write.mode("overwrite").partitionBy("status").parquet(base)
    written = spark.read.schema(judged.schema).parquet(base)
    good, _ = export_lines.split_parsed(written.where(F.col("status") == "accounts"), ACCOUNT_SCHEMA)
    return good


def ingest_account_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed account rows from all export lines.  Lines that do not parse are
    written to a quarantine with their text and a reason; the typed table is
    written and returned."""
    return parsed_exports(spark, tables_dir, output_path(
        spark, "ingest_account_exports", table_path(tables_dir, "account_lines")))


def build_account_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which values each account had, from which export line to which.  Lines
    that do not parse are quarantined; the history table is written and returned."""
    base = output_path(spark, "build_account_versions", table_path(tables_dir, "account_lines"))
    history = version_history(parsed_exports(spark, tables_dir, f"{base}/lines"), ACCOUNT_COLUMNS[1:])
    history.write.mode("overwrite").parquet(f"{base}/versions")
    return spark.read.parquet(f"{base}/versions")


DELIMITED_TABLES = ["card_accounts", "statement_events", "score_log"]


def load_inferred_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the account, feed and score tables as delimited files, load them
    from the files with inferred column types, and report every column's type and values."""
    tables = {name: read_table(spark, tables_dir, name) for name in DELIMITED_TABLES}
    folder = output_path(spark, "load_inferred_csv", *[table_path(tables_dir, name) for name in DELIMITED_TABLES])
    return delimited.load_inferred(tables, folder)[1]
