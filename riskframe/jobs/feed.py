"""Statement-feed jobs: bringing the account table up to date from the feed,
reconciling the two, and auditing the feed itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.jobs.accounts import read_versions, write_versions
from riskframe.operators import accounts as acc
from riskframe.operators import statements as st
from riskframe.schema import ACCOUNT_COLUMNS, KEY, STATEMENT_MONTHS
from riskframe.session import bounded_broadcast, output_path, read_table, table_path


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "statement_events")


def merge_statements_into_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert each account's current statements into the deduplicated account
    table, insert feed-only accounts, and write the merged table.

    Accounts whose extracted copies disagree are quarantined (written beside
    the merged table) and left out on both sides.
    """
    accounts = read_table(spark, tables_dir, "card_accounts")
    base = output_path(spark, "merge_statements_into_accounts",
                       table_path(tables_dir, "card_accounts"),
                       table_path(tables_dir, "statement_events"))
    write_versions(accounts, f"{base}/versions")
    versions = read_versions(spark, f"{base}/versions", accounts)
    clean = versions.where(F.col("status") == "accounts").select(*ACCOUNT_COLUMNS)
    conflicted = versions.where(F.col("status") == "quarantine").select(KEY).distinct()
    merged = st.merge_into_accounts(clean, conflicted, _events(spark, tables_dir), ACCOUNT_COLUMNS)
    merged.write.mode("overwrite").parquet(f"{base}/accounts")
    return spark.read.parquet(f"{base}/accounts")


def reconcile_accounts_with_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every month value where an extracted account row disagrees with the
    feed's current statement."""
    accounts = read_table(spark, tables_dir, "card_accounts")
    events = _events(spark, tables_dir)
    n_months = max(accounts.count() * len(STATEMENT_MONTHS), events.count())
    return st.reconcile(acc.versions(accounts), st.current_statements(events), n_months)


SCORING_COLUMNS = ["score_id", "ID", "model_name", "model_version", "scored_at", "label"]


def point_in_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every production scoring with the statement history known at that
    moment, so that a model can be retrained without looking ahead.  The
    feature table is written and returned."""
    scorings = read_table(spark, tables_dir, "score_log").dropDuplicates(["score_id"]).select(*SCORING_COLUMNS)
    out = output_path(spark, "point_in_time_features", table_path(tables_dir, "score_log"),
                      table_path(tables_dir, "statement_events"))
    st.history_at_scoring(scorings, _events(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def missing_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account-months of the six-month window the feed never delivered."""
    ids = read_table(spark, tables_dir, "card_accounts").select(KEY)
    return st.missing_statements(ids, _events(spark, tables_dir))


def busiest_feed_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten accounts with the most distinct events (replay storms, skew)."""
    return st.busiest_accounts(_events(spark, tables_dir), 10)


def feed_domain_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undocumented repayment-status codes in the feed per statement month."""
    domains = read_table(spark, tables_dir, "code_domains")
    documented = (domains.where(F.upper(F.trim("column_name")) == "PAY_0")
                  .select(F.col("code").cast("int").alias("code")).distinct())
    return st.status_violations(_events(spark, tables_dir), bounded_broadcast(documented))


def approx_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of arrival delay per normalised source system."""
    return st.lag_quantiles(_events(spark, tables_dir))


_WINNERS = """
winners AS (
  SELECT ID, statement_month, arg_max(struct_pack(pay_status, bill_amt, pay_amt),
                                      struct_pack(event_ts, event_id)) AS w
  FROM (SELECT DISTINCT * FROM statement_events)
  WHERE statement_month BETWEEN DATE '2005-04-01' AND DATE '2005-09-01'
  GROUP BY ID, statement_month
)"""

_MONTHS = [("2005-09-01", "PAY_0", 1), ("2005-08-01", "PAY_2", 2), ("2005-07-01", "PAY_3", 3),
           ("2005-06-01", "PAY_4", 4), ("2005-05-01", "PAY_5", 5), ("2005-04-01", "PAY_6", 6)]

HISTORY_AT_SCORING_SQL = """
WITH s AS (SELECT DISTINCT score_id, ID, model_name, model_version, scored_at, label FROM score_log),
known AS (
  SELECT s.score_id, e.statement_month, arg_max(struct_pack(pay_status, bill_amt, pay_amt),
                                                struct_pack(event_ts, event_id)) AS w
  FROM s JOIN statement_events e ON e.ID = s.ID AND e.ingest_ts <= s.scored_at
  GROUP BY s.score_id, e.statement_month),
wide AS (SELECT score_id, """ + ", ".join(
    f"max(CASE WHEN statement_month = DATE '{m}' THEN w END) AS m{k}" for m, _p, k in _MONTHS) + """
         FROM known GROUP BY score_id)
SELECT s.*, """ + ", ".join(
    [f"m{k}.pay_status AS {p}" for _m, p, k in _MONTHS] + [f"m{k}.bill_amt AS BILL_AMT{k}" for _m, _p, k in _MONTHS]
    + [f"m{k}.pay_amt AS PAY_AMT{k}" for _m, _p, k in _MONTHS]) + """
FROM s LEFT JOIN wide USING (score_id)
"""

ACCOUNT_FEED_DIFFERENCES_SQL = "WITH" + _WINNERS + """,
acc AS (SELECT DISTINCT * FROM card_accounts),
long AS (""" + "\nUNION ALL\n".join(
    f"""SELECT ID, DATE '{m}' AS statement_month, {p} AS pay_status, BILL_AMT{k} AS bill_amt,
       PAY_AMT{k} AS pay_amt FROM acc""" for m, p, k in _MONTHS) + """),
diffs AS (""" + "\nUNION ALL\n".join(
    f"""SELECT l.ID, l.statement_month, '{f}' AS field, CAST(l.{f} AS INTEGER) AS account_value,
       CAST(w.w.{f} AS INTEGER) AS feed_value
       FROM long l JOIN winners w USING (ID, statement_month)
       WHERE l.{f} IS DISTINCT FROM w.w.{f}""" for f in ["pay_status", "bill_amt", "pay_amt"]) + """)
SELECT DISTINCT * FROM diffs
"""

MISSING_STATEMENTS_SQL = """
WITH ids AS (SELECT DISTINCT ID FROM card_accounts),
months AS (SELECT CAST(m AS DATE) AS statement_month
           FROM generate_series(DATE '2005-04-01', DATE '2005-09-01', INTERVAL 1 MONTH) t(m))
SELECT ids.ID, months.statement_month FROM ids, months
WHERE NOT EXISTS (SELECT 1 FROM statement_events e
                  WHERE e.ID = ids.ID AND e.statement_month = months.statement_month)
"""

BUSIEST_ACCOUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(DISTINCT event_id) DESC, ID) AS INTEGER) AS rank,
       ID, CAST(count(DISTINCT event_id) AS BIGINT) AS n_events,
       CAST(count(DISTINCT statement_month) AS BIGINT) AS n_months
FROM statement_events GROUP BY ID
ORDER BY n_events DESC, ID LIMIT 10
"""

FEED_UNDOCUMENTED_STATUS_SQL = """
SELECT statement_month, pay_status AS value, CAST(count(*) AS BIGINT) AS n
FROM (SELECT DISTINCT * FROM statement_events)
WHERE pay_status IS NOT NULL
  AND pay_status NOT IN (SELECT code FROM code_domains WHERE upper(trim(column_name)) = 'PAY_0')
GROUP BY statement_month, pay_status
"""

_ACCOUNT_SELECT = ", ".join(f"a.{c}" for c in ["LIMIT_BAL", "SEX", "EDUCATION", "MARRIAGE", "AGE"])

MERGED_ACCOUNTS_SQL = "WITH" + _WINNERS + """,
v AS (SELECT DISTINCT * FROM card_accounts),
counts AS (SELECT ID, count(*) AS n FROM v GROUP BY ID),
clean AS (SELECT v.* FROM v JOIN counts USING (ID) WHERE n = 1),
conflicted AS (SELECT ID FROM counts WHERE n > 1),
feed AS (SELECT ID, """ + ", ".join(
    f"max(CASE WHEN statement_month = DATE '{m}' THEN w END) AS m{k}" for m, _p, k in _MONTHS) + """
         FROM winners WHERE ID NOT IN (SELECT ID FROM conflicted) GROUP BY ID)
SELECT COALESCE(a.ID, f.ID) AS ID, """ + _ACCOUNT_SELECT + ", " + ", ".join(
    f"CAST(CASE WHEN f.m{k} IS NOT NULL THEN f.m{k}.pay_status ELSE a.{p} END AS INTEGER) AS {p}"
    for _m, p, k in _MONTHS) + ", " + ", ".join(
    f"CAST(CASE WHEN f.m{k} IS NOT NULL THEN f.m{k}.bill_amt ELSE a.BILL_AMT{k} END AS INTEGER) AS BILL_AMT{k}"
    for _m, _p, k in _MONTHS) + ", " + ", ".join(
    f"CAST(CASE WHEN f.m{k} IS NOT NULL THEN f.m{k}.pay_amt ELSE a.PAY_AMT{k} END AS INTEGER) AS PAY_AMT{k}"
    for _m, _p, k in _MONTHS) + """, a."DEFAULT"
FROM clean a FULL OUTER JOIN feed f ON a.ID = f.ID
"""
