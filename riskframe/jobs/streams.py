"""Streaming jobs over the data set's folder, each run until caught up.

Outputs and checkpoints live under the session's output folder, keyed by
the source, so running a job again over the same folder resumes it: files
already processed add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from riskframe.jobs.accounts import ACCOUNT_SCHEMA
from riskframe.jobs.modelling import saved_forest, score_lines
from riskframe.schema import KEY
from riskframe.session import output_path, table_path
from riskframe.streaming import feeds


def _files(tables_dir: str, name: str) -> str:
    """The table's file, or all part files of its folder, also later ones."""
    return table_path(tables_dir, name) + "*"


def stream_clean_statement_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean event table from the statement feed (deduplicated, source
    normalised, out-of-window months quarantined)."""
    out = output_path(spark, "stream_clean_statement_events", table_path(tables_dir, "statement_events"))
    return feeds.clean_statement_events(spark, _files(tables_dir, "statement_events"), out)


def build_statement_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide history of each account's current six statement months."""
    out = output_path(spark, "build_statement_history", table_path(tables_dir, "statement_events"))
    return feeds.statement_history(spark, _files(tables_dir, "statement_events"), out)


def stream_score_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running confusion counts per production model version."""
    out = output_path(spark, "stream_score_confusion", table_path(tables_dir, "score_log"))
    return feeds.score_confusion(spark, _files(tables_dir, "score_log"), out)


def stream_ingest_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed account rows from export lines as their files land."""
    out = output_path(spark, "stream_ingest_exports", table_path(tables_dir, "account_lines"))
    return feeds.ingest_exports(spark, _files(tables_dir, "account_lines"), out, ACCOUNT_SCHEMA)


SCORED_LINES = (StructType().add("file_name", StringType()).add("line_no", LongType()).add(KEY, LongType())
                .add("score", DoubleType()).add("prediction", DoubleType()))


def stream_score_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default scores of export lines as their files land, by the saved forest."""
    out = output_path(spark, "stream_score_accounts", table_path(tables_dir, "account_lines"), table_path(tables_dir, "card_accounts"))
    forest = saved_forest(spark, tables_dir)
    return feeds.score_exports(spark, _files(tables_dir, "account_lines"), out, ACCOUNT_SCHEMA,
                               lambda lines: score_lines(forest, lines), SCORED_LINES)


HISTORY_SQL = """
WITH winners AS (
  SELECT ID, statement_month, arg_max(struct_pack(pay_status, bill_amt, pay_amt),
                                      struct_pack(event_ts, event_id)) AS w
  FROM (SELECT DISTINCT * FROM statement_events)
  WHERE statement_month BETWEEN DATE '2005-04-01' AND DATE '2005-09-01'
  GROUP BY ID, statement_month)
SELECT ID, """ + ", ".join(
    f"CAST(max(CASE WHEN statement_month = DATE '{m}' THEN w.pay_status END) AS INTEGER) AS {p}"
    for m, p in [("2005-09-01", "PAY_0"), ("2005-08-01", "PAY_2"), ("2005-07-01", "PAY_3"),
                 ("2005-06-01", "PAY_4"), ("2005-05-01", "PAY_5"), ("2005-04-01", "PAY_6")]) + ", " + ", ".join(
    f"CAST(max(CASE WHEN statement_month = DATE '{m}' THEN w.bill_amt END) AS INTEGER) AS BILL_AMT{k}"
    for k, m in enumerate(["2005-09-01", "2005-08-01", "2005-07-01", "2005-06-01", "2005-05-01",
                           "2005-04-01"], start=1)) + ", " + ", ".join(
    f"CAST(max(CASE WHEN statement_month = DATE '{m}' THEN w.pay_amt END) AS INTEGER) AS PAY_AMT{k}"
    for k, m in enumerate(["2005-09-01", "2005-08-01", "2005-07-01", "2005-06-01", "2005-05-01",
                           "2005-04-01"], start=1)) + """
FROM winners GROUP BY ID
"""

CLEAN_EVENTS_SQL = """
SELECT event_id, ID, statement_month, pay_status, bill_amt, pay_amt, lower(trim(source)) AS source,
       event_ts, ingest_ts,
       CAST(floor((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM (SELECT DISTINCT * FROM statement_events)
WHERE statement_month BETWEEN DATE '2005-04-01' AND DATE '2005-09-01'
"""

STREAMED_CONFUSION_SQL = """
SELECT model_name, model_version, label, prediction, CAST(count(*) AS BIGINT) AS n
FROM (SELECT DISTINCT * FROM score_log)
WHERE label IS NOT NULL AND prediction IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
GROUP BY model_name, model_version, label, prediction
"""
