"""Whether a model treats groups of accounts alike."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def agreed_values(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per ``key`` with the value that all its rows share in each column,
    NULL where they differ.  NULL differs from any value."""
    shared = lambda c: F.when((F.min(c) == F.max(c)) & (F.count(c) == F.count(F.lit(1))), F.min(c))
    return rows.groupBy(key).agg(*[shared(c).alias(c) for c in columns])


def group_errors(scorings: DataFrame, groups: DataFrame, key: str, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Flag rate and errors of every model in ``by`` per value of each group column.

    ``scorings`` holds ``key``, ``by``, ``label`` (0 or 1) and ``prediction``;
    ``groups`` one row per key.  Returns ``n``, ``n_default``, ``flag_rate``,
    ``recall`` and ``false_alarm_rate``.  Scorings are counted per account before
    they meet the groups, so an account scored very often is one small row.
    """
    counts = {"n": F.lit(True), "n_default": F.col("label") == 1, "n_flagged": F.col("prediction") == 1,
              "n_caught": (F.col("label") == 1) & (F.col("prediction") == 1)}
    per_account = scorings.groupBy(*by, key).agg(*[F.count_if(test).alias(name) for name, test in counts.items()])
    known = per_account.join(groups.select(key, *columns), key, "left")
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("value")) for c in columns]))
    total = known.select(*by, *counts, values).groupBy(*by, "column_name", "value").agg(*[F.sum(n).alias(n) for n in counts])
    return total.select(*by, "column_name", "value", "n", "n_default",
                        F.expr("try_divide(n_flagged, n)").alias("flag_rate"), F.expr("try_divide(n_caught, n_default)").alias("recall"),
                        F.expr("try_divide(n_flagged - n_caught, n - n_default)").alias("false_alarm_rate"))
