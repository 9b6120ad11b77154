"""Exploration of the raw account table: recodes, counts, audits, summaries
and correlations, as used to understand the data before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import clean, correlation, profile
from riskframe.plans.features import clean_accounts
from riskframe.schema import (
    ACCOUNT_COLUMNS,
    EDUCATION_OTHER,
    EDUCATION_UNDOCUMENTED,
    LABEL,
    MARRIAGE_RECODE,
    MONTH_COLUMNS,
    PAY_STATUS,
    PAY_STATUS_RECODE,
    RECODED_COLUMNS,
    STATEMENT_MONTHS,
    cleaning_rules,
)
from riskframe.session import read_table


def _accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "card_accounts")


def recode_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MARRIAGE 0 (undocumented) read as 3 ('other'); all else unchanged."""
    return clean.recode_values(_accounts(spark, tables_dir), "MARRIAGE", MARRIAGE_RECODE)


def collapse_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EDUCATION 0, 5 and 6 (undocumented) merged into 4 ('other')."""
    return clean.collapse_categories(_accounts(spark, tables_dir), "EDUCATION",
                                     EDUCATION_UNDOCUMENTED, EDUCATION_OTHER)


def recode_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repayment statuses -2 and -1 read as 0 in all six PAY_* columns."""
    return clean.recode_columns(_accounts(spark, tables_dir), PAY_STATUS, PAY_STATUS_RECODE)


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows of the account table."""
    return profile.row_count(_accounts(spark, tables_dir))


def describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of every account column."""
    return profile.describe(_accounts(spark, tables_dir))


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share per label class, to show the class imbalance."""
    return profile.class_counts(_accounts(spark, tables_dir), LABEL)


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked frequency of each raw EDUCATION code."""
    return profile.value_counts(_accounts(spark, tables_dir), "EDUCATION")


def crosstab_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label counts by SEX, MARRIAGE and EDUCATION in one long table."""
    return profile.crosstab_counts(_accounts(spark, tables_dir), LABEL, ["SEX", "MARRIAGE", "EDUCATION"])


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct codes of MARRIAGE, EDUCATION and the repayment statuses."""
    return profile.distinct_counts(_accounts(spark, tables_dir), RECODED_COLUMNS)


def missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per account column, one pass."""
    return profile.missing_counts(_accounts(spark, tables_dir))


def missing_counts_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per score-log column (NaN counts for the score)."""
    return profile.missing_counts(read_table(spark, tables_dir, "score_log"))


def domain_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of the coded columns that the code dictionary does not document."""
    return profile.domain_violations(_accounts(spark, tables_dir),
                                     read_table(spark, tables_dir, "code_domains"))


def pair_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of the label with SEX, EDUCATION and MARRIAGE (raw codes)."""
    return correlation.pair_correlation(_accounts(spark, tables_dir), LABEL,
                                        ["SEX", "EDUCATION", "MARRIAGE"])


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 625 ordered column pairs of the raw table, in long form."""
    return correlation.correlation_matrix(_accounts(spark, tables_dir))


def target_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of every numeric column with the label."""
    return correlation.target_correlations(_accounts(spark, tables_dir), LABEL)


def correlations_raw_and_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation with the label before and after recoding, side by side."""
    from riskframe.functions.expressions import recode

    df = _accounts(spark, tables_dir)
    types = {f.name: f.dataType for f in df.schema.fields}
    cleaned = {c: recode(c, m, types[c]) for c, m in cleaning_rules().items()}
    return correlation.correlations_before_after(df, cleaned, LABEL)


def default_by_clean_education(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defaulters and non-defaulters per education level once the
    undocumented codes are merged into 'other'."""
    df = clean.collapse_categories(_accounts(spark, tables_dir), "EDUCATION",
                                   EDUCATION_UNDOCUMENTED, EDUCATION_OTHER)
    return (df.groupBy("EDUCATION", F.col(LABEL).alias("label"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n")))


def distinct_counts_before_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct codes of the recoded columns before and after cleaning."""
    rules = cleaning_rules()
    return profile.distinct_counts_before_after(
        _accounts(spark, tables_dir), {c: rules[c] for c in RECODED_COLUMNS})


def default_rate_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate per cleaned SEX, MARRIAGE and EDUCATION value."""
    rules = cleaning_rules()
    df = clean.apply_recodes(_accounts(spark, tables_dir),
                             {"MARRIAGE": rules["MARRIAGE"], "EDUCATION": rules["EDUCATION"]})
    return profile.segment_default_rates(df, LABEL, ["SEX", "MARRIAGE", "EDUCATION"])


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct counts of every column (HyperLogLog++)."""
    return profile.approx_distinct_counts(_accounts(spark, tables_dir))


def approx_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of every column."""
    return profile.approx_quantiles(_accounts(spark, tables_dir))


def approx_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent credit limits with their counts."""
    top = profile.top_values(_accounts(spark, tables_dir), "LIMIT_BAL", 10)
    return top.select("rank", F.col("value").cast("int").alias("value"),
                      F.col("n").cast("bigint").alias("n_approx"))


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five account rows in a total order (ID, then every column, NULL first)."""
    df = _accounts(spark, tables_dir)
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(5)


def project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account key and label, looked up as 'id' and 'Default' regardless of case."""
    return clean.project(_accounts(spark, tables_dir), ["id", "Default"], rename={"default": "label"})


def select_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric columns of the score log, chosen from its schema."""
    return clean.select_numeric(read_table(spark, tables_dir, "score_log"))


RECODE_VALUES_SQL = """
SELECT ID, LIMIT_BAL, SEX, EDUCATION,
       CAST(CASE WHEN MARRIAGE = 0 THEN 3 ELSE MARRIAGE END AS INTEGER) AS MARRIAGE,
       AGE, PAY_0, PAY_2, PAY_3, PAY_4, PAY_5, PAY_6,
       BILL_AMT1, BILL_AMT2, BILL_AMT3, BILL_AMT4, BILL_AMT5, BILL_AMT6,
       PAY_AMT1, PAY_AMT2, PAY_AMT3, PAY_AMT4, PAY_AMT5, PAY_AMT6, "DEFAULT"
FROM card_accounts
"""

COLLAPSE_EDUCATION_SQL = """
SELECT ID, LIMIT_BAL, SEX,
       CAST(CASE WHEN EDUCATION IN (0, 5, 6) THEN 4 ELSE EDUCATION END AS INTEGER) AS EDUCATION,
       MARRIAGE, AGE, PAY_0, PAY_2, PAY_3, PAY_4, PAY_5, PAY_6,
       BILL_AMT1, BILL_AMT2, BILL_AMT3, BILL_AMT4, BILL_AMT5, BILL_AMT6,
       PAY_AMT1, PAY_AMT2, PAY_AMT3, PAY_AMT4, PAY_AMT5, PAY_AMT6, "DEFAULT"
FROM card_accounts
"""

_PAY_CLEAN = ",\n       ".join(
    f"CAST(CASE WHEN {c} IN (-2, -1) THEN 0 ELSE {c} END AS INTEGER) AS {c}" for c in PAY_STATUS)

RECODE_PAY_STATUS_SQL = f"""
SELECT ID, LIMIT_BAL, SEX, EDUCATION, MARRIAGE, AGE,
       {_PAY_CLEAN},
       BILL_AMT1, BILL_AMT2, BILL_AMT3, BILL_AMT4, BILL_AMT5, BILL_AMT6,
       PAY_AMT1, PAY_AMT2, PAY_AMT3, PAY_AMT4, PAY_AMT5, PAY_AMT6, "DEFAULT"
FROM card_accounts
"""

CLEAN_ACCOUNTS_SQL = f"""
SELECT ID, LIMIT_BAL, SEX,
       CAST(CASE WHEN EDUCATION IN (0, 5, 6) THEN 4 ELSE EDUCATION END AS INTEGER) AS EDUCATION,
       CAST(CASE WHEN MARRIAGE = 0 THEN 3 ELSE MARRIAGE END AS INTEGER) AS MARRIAGE,
       AGE,
       {_PAY_CLEAN},
       BILL_AMT1, BILL_AMT2, BILL_AMT3, BILL_AMT4, BILL_AMT5, BILL_AMT6,
       PAY_AMT1, PAY_AMT2, PAY_AMT3, PAY_AMT4, PAY_AMT5, PAY_AMT6, "DEFAULT"
FROM card_accounts
"""

ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n FROM card_accounts"


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


DESCRIBE_SQL = _union([
    f"""SELECT '{c}' AS column_name, CAST(count("{c}") AS BIGINT) AS n,
       CAST(avg("{c}") AS DOUBLE) AS mean, CAST(stddev_samp("{c}") AS DOUBLE) AS stddev,
       CAST(min("{c}") AS DOUBLE) AS min, CAST(max("{c}") AS DOUBLE) AS max FROM card_accounts"""
    for c in ACCOUNT_COLUMNS])

CLASS_COUNTS_SQL = """
SELECT "DEFAULT" AS label, CAST(count(*) AS BIGINT) AS n,
       count(*) / sum(count(*)) OVER () AS share
FROM card_accounts GROUP BY "DEFAULT"
"""

EDUCATION_VALUE_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, EDUCATION ASC NULLS LAST) AS INTEGER) AS rank,
       EDUCATION AS value, CAST(count(*) AS BIGINT) AS n
FROM card_accounts GROUP BY EDUCATION
"""

LABEL_CROSSTAB_SQL = _union([
    f"""SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "DEFAULT" AS label,
       CAST(count(*) AS BIGINT) AS n FROM card_accounts GROUP BY {c}, "DEFAULT" """
    for c in ["SEX", "MARRIAGE", "EDUCATION"]])

CODED_DISTINCT_COUNTS_SQL = _union([
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS n_distinct FROM card_accounts"
    for c in RECODED_COLUMNS])

MISSING_COUNTS_SQL = _union([
    f"""SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE "{c}" IS NULL) AS BIGINT) AS n_missing
       FROM card_accounts""" for c in ACCOUNT_COLUMNS])

SCORE_LOG_MISSING_COUNTS_SQL = _union([
    f"""SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL{' OR isnan(score)' if c == 'score' else ''}) AS BIGINT) AS n_missing
       FROM score_log""" for c in ["score_id", "ID", "model_name", "model_version", "scored_at",
                                  "score", "prediction", "label"]])

UNDOCUMENTED_CODES_SQL = """
WITH long AS (
  SELECT c.column_name, CASE c.column_name
           WHEN 'SEX' THEN a.SEX WHEN 'EDUCATION' THEN a.EDUCATION WHEN 'MARRIAGE' THEN a.MARRIAGE
           WHEN 'PAY_0' THEN a.PAY_0 WHEN 'PAY_2' THEN a.PAY_2 WHEN 'PAY_3' THEN a.PAY_3
           WHEN 'PAY_4' THEN a.PAY_4 WHEN 'PAY_5' THEN a.PAY_5 WHEN 'PAY_6' THEN a.PAY_6 END AS value
  FROM card_accounts a, (SELECT DISTINCT upper(trim(column_name)) AS column_name FROM code_domains) c
)
SELECT column_name, value, CAST(count(*) AS BIGINT) AS n FROM long
WHERE value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM code_domains d
                  WHERE upper(trim(d.column_name)) = long.column_name AND d.code = long.value)
GROUP BY column_name, value
"""


def _pearson_sql(a: str, b: str) -> str:
    return (f"CASE WHEN regr_sxx(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) "
            f"* regr_syy(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) > 0 "
            f"THEN regr_sxy(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) / "
            f"sqrt(regr_sxx(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) "
            f"* regr_syy(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE))) END")


LABEL_PAIR_CORRELATIONS_SQL = _union([
    f"""SELECT 'DEFAULT' AS col_a, '{c}' AS col_b, {_pearson_sql('"DEFAULT"', c)} AS corr FROM card_accounts"""
    for c in ["SEX", "EDUCATION", "MARRIAGE"]])

CORRELATION_MATRIX_SQL = _union([
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, {_pearson_sql(f'"{a}"', f'"{b}"')} AS corr FROM card_accounts"""
    for a in ACCOUNT_COLUMNS for b in ACCOUNT_COLUMNS])

LABEL_CORRELATIONS_SQL = _union([
    f"""SELECT '{c}' AS column_name, {_pearson_sql('"DEFAULT"', f'"{c}"')} AS corr FROM card_accounts"""
    for c in ACCOUNT_COLUMNS])


def _clean_sql(c: str) -> str:
    if c == "MARRIAGE":
        return "CASE WHEN MARRIAGE = 0 THEN 3 ELSE MARRIAGE END"
    if c == "EDUCATION":
        return "CASE WHEN EDUCATION IN (0, 5, 6) THEN 4 ELSE EDUCATION END"
    if c in PAY_STATUS:
        return f"CASE WHEN {c} IN (-2, -1) THEN 0 ELSE {c} END"
    return f'"{c}"'


LABEL_CORRELATIONS_RAW_AND_CLEAN_SQL = _union([
    f"""SELECT '{c}' AS column_name, {_pearson_sql('"DEFAULT"', f'"{c}"')} AS corr_raw,
       {_pearson_sql('"DEFAULT"', _clean_sql(c))} AS corr_clean FROM card_accounts"""
    for c in ACCOUNT_COLUMNS])

DEFAULT_BY_CLEAN_EDUCATION_SQL = """
SELECT CAST(CASE WHEN EDUCATION IN (0, 5, 6) THEN 4 ELSE EDUCATION END AS INTEGER) AS EDUCATION,
       "DEFAULT" AS label, CAST(count(*) AS BIGINT) AS n
FROM card_accounts GROUP BY 1, 2
"""

CODED_DISTINCT_BEFORE_AFTER_SQL = _union([
    f"""SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS n_raw,
       CAST(count(DISTINCT {_clean_sql(c)}) AS BIGINT) AS n_clean FROM card_accounts"""
    for c in RECODED_COLUMNS])

SEGMENT_DEFAULT_RATES_SQL = _union([
    f"""SELECT '{c}' AS column_name, CAST({_clean_sql(c)} AS INTEGER) AS value,
       CAST(count(*) AS BIGINT) AS n, CAST(count("DEFAULT") AS BIGINT) AS n_labelled,
       CAST(count(*) FILTER (WHERE "DEFAULT" = 1) AS BIGINT) AS n_default,
       CASE WHEN count("DEFAULT") > 0
            THEN count(*) FILTER (WHERE "DEFAULT" = 1) / count("DEFAULT") END AS default_rate
       FROM card_accounts GROUP BY 2"""
    for c in ["SEX", "MARRIAGE", "EDUCATION"]])

PREVIEW_SQL = (
    "SELECT * FROM card_accounts ORDER BY "
    + ", ".join(f'"{c}" ASC NULLS FIRST' for c in ACCOUNT_COLUMNS)
    + " LIMIT 5"
)

KEY_AND_LABEL_SQL = 'SELECT ID, "DEFAULT" AS label FROM card_accounts'

SCORE_LOG_NUMERIC_SQL = "SELECT score_id, ID, score, prediction, label FROM score_log"


def profile_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long profile of the raw table (rows, missing, distinct, mean, stddev,
    min, max per column), written as a table and returned as written."""
    from riskframe.session import output_path, table_path

    out = output_path(spark, "profile_accounts", table_path(tables_dir, "card_accounts"))
    profile.profile_long(_accounts(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


ACCOUNT_PROFILE_SQL = _union([
    f"""SELECT '{c}' AS column_name, metric, value FROM (
       SELECT CAST(count(*) AS DOUBLE) AS rows,
              CAST(count(*) FILTER (WHERE "{c}" IS NULL) AS DOUBLE) AS missing,
              CAST(count(DISTINCT "{c}") AS DOUBLE) AS "distinct",
              CAST(avg("{c}") AS DOUBLE) AS mean, CAST(stddev_samp("{c}") AS DOUBLE) AS stddev,
              CAST(min("{c}") AS DOUBLE) AS min, CAST(max("{c}") AS DOUBLE) AS max
       FROM card_accounts) UNPIVOT INCLUDE NULLS (value FOR metric IN
         (rows, missing, "distinct", mean, stddev, min, max))"""
    for c in ACCOUNT_COLUMNS])


def roll_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll-rate matrix: how cleaned repayment status moves from one month to
    the next, over every pair of consecutive months of every distinct account
    row.  ``share`` is the row's count over all moves out of ``from_status``.

    The table is reduced to counts per full status path first (map-side), and
    only that small result is unpivoted into month pairs.
    """
    from pyspark.sql import Window

    from riskframe.operators.accounts import versions

    rules = cleaning_rules()
    df = clean.apply_recodes(versions(_accounts(spark, tables_dir)),
                             {c: rules[c] for c in PAY_STATUS})
    paths = df.groupBy(*PAY_STATUS).agg(F.count(F.lit(1)).alias("_n"))
    # PAY_STATUS runs from the latest month back; each later month follows the one after it.
    moves = paths.select("_n", F.inline(F.array(*[
        F.struct(F.col(PAY_STATUS[i + 1]).alias("from_status"), F.col(PAY_STATUS[i]).alias("to_status"))
        for i in range(len(PAY_STATUS) - 1)
    ])))
    counts = (moves.where(F.col("from_status").isNotNull() & F.col("to_status").isNotNull())
              .groupBy("from_status", "to_status").agg(F.sum("_n").cast("bigint").alias("n")))
    # One row per status pair: the window runs over a bounded table.
    out_of = F.sum("n").over(Window.partitionBy("from_status"))
    return counts.select(F.col("from_status").cast("int"), F.col("to_status").cast("int"), "n",
                         (F.col("n") / out_of).cast("double").alias("share"))


ROLL_RATES_SQL = """
WITH v AS (SELECT DISTINCT * FROM card_accounts),
c AS (SELECT """ + ", ".join(f"{_clean_sql(c)} AS {c}" for c in PAY_STATUS) + """ FROM v),
m AS (""" + "\nUNION ALL\n".join(
    f"SELECT {PAY_STATUS[i + 1]} AS from_status, {PAY_STATUS[i]} AS to_status FROM c"
    for i in range(len(PAY_STATUS) - 1)) + """)
SELECT CAST(from_status AS INTEGER) AS from_status, CAST(to_status AS INTEGER) AS to_status,
       CAST(count(*) AS BIGINT) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM m WHERE from_status IS NOT NULL AND to_status IS NOT NULL
GROUP BY from_status, to_status
"""


def utilisation_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit utilisation (statement balance over credit limit) per statement
    month and cleaned SEX, MARRIAGE and EDUCATION value, over distinct account
    rows.  Rising utilisation in a segment is an early warning of defaults
    ahead of any label; credit balances count as negative utilisation.
    """
    from riskframe.operators.accounts import versions

    rules = cleaning_rules()
    df = clean.apply_recodes(versions(_accounts(spark, tables_dir)),
                             {"MARRIAGE": rules["MARRIAGE"], "EDUCATION": rules["EDUCATION"]})
    return profile.segment_utilisation(df, "LIMIT_BAL", [(m, bill) for m, _pay, bill, _amt in MONTH_COLUMNS],
                                       ["SEX", "MARRIAGE", "EDUCATION"])


UTILISATION_BY_SEGMENT_SQL = """
WITH v AS (SELECT DISTINCT * FROM card_accounts),
m AS (""" + "\nUNION ALL\n".join(
    f"""SELECT DATE '{month.isoformat()}' AS statement_month, '{c}' AS column_name,
       CAST({_clean_sql(c)} AS INTEGER) AS value, CAST({bill} AS BIGINT) AS bal, CAST(LIMIT_BAL AS BIGINT) AS lim
       FROM v WHERE {bill} IS NOT NULL AND LIMIT_BAL > 0"""
    for month, _pay, bill, _amt in MONTH_COLUMNS for c in ["SEX", "MARRIAGE", "EDUCATION"]) + """)
SELECT statement_month, column_name, value, CAST(count(*) AS BIGINT) AS n,
       CAST(sum(bal) AS BIGINT) AS total_balance, CAST(sum(lim) AS BIGINT) AS total_limit,
       sum(bal) / sum(lim) AS utilisation, avg(bal / lim) AS mean_utilisation,
       avg(CASE WHEN bal > lim THEN 1.0 ELSE 0.0 END) AS over_limit_share
FROM m GROUP BY statement_month, column_name, value
"""


# The alert looks at the latest four statement months, oldest first: three
# month-on-month rises in a row.
TREND_MONTHS = sorted(STATEMENT_MONTHS)[-4:]


def utilisation_trend_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments (cleaned SEX, MARRIAGE and EDUCATION values) whose credit
    utilisation rose in each of the last three statement months, ranked by
    the rise over those months.

    Turns the utilisation table into an alert list: a segment whose balances
    keep climbing against its limits is where defaults tend to follow.
    """
    util = utilisation_by_segment(spark, tables_dir)
    alerts = profile.rising_streaks(util, ["column_name", "value"], "statement_month", "utilisation",
                                    TREND_MONTHS, carry=["n"])
    return alerts.select(
        "column_name", "value",
        F.col("from_period").alias("from_month"), F.col("to_period").alias("to_month"),
        F.col("value_from").alias("utilisation_from"), F.col("value_to").alias("utilisation_to"),
        "rise", F.col("n").alias("n_latest"), "rise_rank",
    )


UTILISATION_TREND_ALERTS_SQL = """
WITH u AS (""" + UTILISATION_BY_SEGMENT_SQL + """),
s AS (SELECT DISTINCT column_name, value FROM u),
j AS (
  SELECT s.column_name, s.value, """ + ", ".join(
    f"m{i}.utilisation AS u{i}" for i in range(len(TREND_MONTHS))) + f""", m{len(TREND_MONTHS) - 1}.n AS n_latest
  FROM s """ + "\n  ".join(
    f"JOIN u m{i} ON m{i}.column_name = s.column_name AND m{i}.value IS NOT DISTINCT FROM s.value "
    f"AND m{i}.statement_month = DATE '{month.isoformat()}'"
    for i, month in enumerate(TREND_MONTHS)) + """
)
SELECT column_name, value, DATE '""" + TREND_MONTHS[0].isoformat() + """' AS from_month,
       DATE '""" + TREND_MONTHS[-1].isoformat() + f"""' AS to_month,
       u0 AS utilisation_from, u{len(TREND_MONTHS) - 1} AS utilisation_to,
       u{len(TREND_MONTHS) - 1} - u0 AS rise, n_latest,
       CAST(row_number() OVER (ORDER BY u{len(TREND_MONTHS) - 1} - u0 DESC, column_name, value NULLS FIRST) AS INTEGER)
         AS rise_rank
FROM j
WHERE """ + " AND ".join(f"u{i + 1} > u{i}" for i in range(len(TREND_MONTHS) - 1)) + """
"""


# Coded characteristics screened for default risk: the cleaned demographics
# and the cleaned repayment statuses of every statement month.
SCREENED_COLUMNS = ["SEX", "MARRIAGE", "EDUCATION", *PAY_STATUS]


def information_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of evidence of each value and information value of each coded
    characteristic (cleaned SEX, MARRIAGE, EDUCATION and repayment statuses)
    against default, over distinct account rows with a label.

    The usual screen of which characteristics separate defaulters before a
    scorecard or model is built; it complements the Pearson correlations,
    which see only a linear trend in the codes.
    """
    from riskframe.operators.accounts import versions

    df = clean_accounts(versions(_accounts(spark, tables_dir)))
    return profile.information_value(df, LABEL, SCREENED_COLUMNS)


INFORMATION_VALUE_SQL = """
WITH v AS (SELECT DISTINCT * FROM card_accounts),
cells AS (""" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST({_clean_sql(c)} AS INTEGER) AS value,
       CAST(count(*) FILTER (WHERE "DEFAULT" = 1) AS DOUBLE) AS bad,
       CAST(count(*) FILTER (WHERE "DEFAULT" = 0) AS DOUBLE) AS good
       FROM v WHERE "DEFAULT" IN (0, 1) GROUP BY 2"""
    for c in SCREENED_COLUMNS) + """),
shares AS (
  SELECT column_name, value, bad, good,
         (CASE WHEN good = 0 THEN 0.5 ELSE good END) / sum(good) OVER (PARTITION BY column_name) AS sg,
         (CASE WHEN bad = 0 THEN 0.5 ELSE bad END) / sum(bad) OVER (PARTITION BY column_name) AS sb
  FROM cells)
SELECT column_name, value, CAST(bad + good AS BIGINT) AS n, CAST(bad AS BIGINT) AS n_default,
       ln(sg / sb) AS woe, (sg - sb) * ln(sg / sb) AS iv_part,
       sum((sg - sb) * ln(sg / sb)) OVER (PARTITION BY column_name) AS iv
FROM shares
"""


def default_by_worst_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate by each distinct account row's worst cleaned repayment
    status over the six statement months (months with an unknown status are
    skipped; NULL when all six are unknown).  The bad rate climbing with the
    worst delinquency is the first check of a behavioural scorecard."""
    from riskframe.operators.accounts import versions

    rules = cleaning_rules()
    df = clean.apply_recodes(versions(_accounts(spark, tables_dir)),
                             {c: rules[c] for c in PAY_STATUS})
    return profile.worst_status_default_rates(df, LABEL, PAY_STATUS)


DEFAULT_BY_WORST_STATUS_SQL = """
WITH v AS (SELECT DISTINCT * FROM card_accounts),
c AS (SELECT "DEFAULT" AS label, """ + ", ".join(f"{_clean_sql(c)} AS {c}" for c in PAY_STATUS) + """ FROM v),
w AS (SELECT label, CAST(CASE WHEN """ + " AND ".join(f"{c} IS NULL" for c in PAY_STATUS) + """ THEN NULL
                              ELSE greatest(""" + ", ".join(f"coalesce({c}, -2147483648)" for c in PAY_STATUS) + """) END
                         AS INTEGER) AS worst_status FROM c)
SELECT worst_status, CAST(count(*) AS BIGINT) AS n, CAST(count(label) AS BIGINT) AS n_labelled,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS n_default,
       CASE WHEN count(label) > 0 THEN count(*) FILTER (WHERE label = 1) / count(label) END AS default_rate
FROM w GROUP BY worst_status
"""
