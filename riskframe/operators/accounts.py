"""Account-extract operators: versions, deduplication and long history.

An extract may repeat a row exactly (one version) or carry an account twice
with different values (two versions, no marker of which is newer).  These
operators never guess: exact repeats collapse, and accounts with disagreeing
versions are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.expressions import unpivot_columns
from riskframe.operators.ordered import beside_neighbours
from riskframe.schema import MONTH_COLUMNS


def versions(df: DataFrame) -> DataFrame:
    """Distinct rows (NULL equal to NULL): each is one version of its account.

    The shuffle is keyed by the whole row, so an account with many copies is
    spread like any other row.
    """
    return df.dropDuplicates()


def version_counts(df: DataFrame, key: str = "ID") -> DataFrame:
    """``(key, n_versions, row)`` per key over distinct rows.

    ``row`` is the greatest version as a struct; it is the row itself when the
    key has one version.  Grouping aggregates map-side first, so a key with
    many versions is reduced before the shuffle.
    """
    v = versions(df)
    return v.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.max(F.struct(*[F.col(c) for c in df.columns])).alias("row"),
    )


def classify_versions(df: DataFrame, key: str = "ID") -> DataFrame:
    """Distinct rows with ``n_versions`` (distinct rows of their key) and
    ``status``: 'accounts' for a key with one version, 'quarantine' otherwise.

    One plan yields both sides of a deduplication, so a job writes them in a
    single pass (for example as two partitions of one table).
    """
    v = versions(df)
    counts = v.groupBy(key).agg(F.count(F.lit(1)).alias("n_versions"))
    status = F.when(F.col("n_versions") == 1, F.lit("accounts")).otherwise(F.lit("quarantine"))
    return v.join(counts, key, "inner").select(*df.columns, "n_versions", status.alias("status"))


def dedupe(df: DataFrame, key: str = "ID") -> tuple[DataFrame, DataFrame]:
    """Split an extract into one row per clean key and a quarantine.

    Returns ``(deduplicated, quarantined)``: keys with exactly one distinct row
    keep it; every distinct row of a key with two or more goes to quarantine.
    No value is changed.
    """
    c = classify_versions(df, key)
    clean = c.where(F.col("status") == "accounts").select(*df.columns)
    quarantined = c.where(F.col("status") == "quarantine").select(*df.columns)
    return clean, quarantined


def conflicting_versions(df: DataFrame, key: str = "ID") -> DataFrame:
    """Which columns disagree between the versions of each conflicted key.

    One row per key with two or more versions and column whose values are not
    all equal: ``(key, column_name, n_versions, n_values)``, NULL counting as a
    value.
    """
    v = versions(df)
    counts = v.groupBy(key).agg(F.count(F.lit(1)).alias("n_versions")).where(F.col("n_versions") > 1)
    conflicted = v.join(counts, key, "inner")
    others = [c for c in df.columns if c != key]
    long = unpivot_columns(conflicted, [key, "n_versions"], others, "bigint")
    per_column = long.groupBy(key, "column_name").agg(
        F.first("n_versions").alias("n_versions"),
        (F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))).alias("n_values"),
    )
    return per_column.where(F.col("n_values") > 1).select(
        F.col(key).cast("bigint").alias(key), "column_name",
        F.col("n_versions").cast("bigint").alias("n_versions"),
        F.col("n_values").cast("bigint").alias("n_values"))


def replaced_by_lines(accounts: DataFrame, lines: DataFrame, columns: list[str], key: str = "ID") -> DataFrame:
    """One row per account: its latest export line, or its row in ``accounts``
    if it has none.

    The latest line has the greatest file name, then the greatest line number;
    it replaces the row as a whole, NULLs included.  ``accounts`` holds one row per key.
    """
    latest = lines.groupBy(key).agg(F.max_by(F.struct(*columns), F.struct("file_name", "line_no")).alias("_line"))
    stored = accounts.select(key, F.struct(*columns).alias("_row"))
    return (stored.join(latest, key, "full_outer")
            .select(key, F.coalesce("_line", "_row").alias("_now")).select(key, "_now.*"))


def version_history(lines: DataFrame, columns: list[str], key: str = "ID") -> DataFrame:
    """Which values each account had, from which export line to which.

    ``lines`` holds ``file_name``, ``line_no``, ``key`` and ``columns``.  An
    account's lines are taken by file name, then line number; neighbouring lines that
    agree in all ``columns`` (NULL equals NULL) form one version, and values
    that return after a change form a new one.

    All lines are compared with their neighbours in one order over the whole
    table, so an account with very many lines is spread like any others.
    """
    values = F.struct(*columns)

    def borders(window):
        same = lambda other: F.coalesce(other(F.struct(values)).over(window).eqNullSafe(F.struct(values)), F.lit(False))
        return {"_starts": ~same(F.lag), "_ends": ~same(F.lead), "_last": F.lead(F.lit(1)).over(window).isNull()}

    compared = beside_neighbours(lines, [F.col(key), F.col("file_name"), F.col("line_no")], borders, 1, 1, [key])
    # Versions that an account starts in earlier slices: one row per account and slice.
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = compared.groupBy(key, "_slice").agg(F.count_if("_starts").alias("_n")).select(
        key, "_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    so_far = Window.partitionBy("_slice", key).orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    edges = (compared.withColumn("_version", F.sum(F.col("_starts").cast("int")).over(so_far))
             .where("_starts OR _ends").join(before, [key, "_slice"])
             .withColumn("version", (F.col("_version") + F.col("_before")).cast("int")))
    # A version has one first and one last line, which may be the same.
    of = lambda flag, column: F.max(F.when(F.col(flag), F.col(column)))
    return edges.groupBy(key, "version").agg(
        of("_starts", "file_name").alias("first_file"), of("_starts", "line_no").alias("first_line"),
        of("_ends", "file_name").alias("last_file"), of("_ends", "line_no").alias("last_line"),
        (F.max("_at") - F.min("_at") + 1).alias("n_lines"), F.max("_last").alias("is_current"),
        F.max(values).alias("_values")).select(
        key, "version", "first_file", "first_line", "last_file", "last_line", "n_lines", "is_current", "_values.*")


def history_to_long(df: DataFrame, key: str = "ID") -> DataFrame:
    """One row per account row and statement month from the wide monthly
    columns: ``(key, statement_month, pay_status, bill_amt, pay_amt)``.

    A pure per-row generator: no shuffle, NULLs kept.
    """
    months = F.array(*[
        F.struct(F.lit(month).alias("statement_month"),
                 F.col(pay).alias("pay_status"),
                 F.col(bill).alias("bill_amt"),
                 F.col(paid).alias("pay_amt"))
        for month, pay, bill, paid in MONTH_COLUMNS
    ])
    return df.select(key, F.inline(months))
