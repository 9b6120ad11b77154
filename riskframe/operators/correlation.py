"""Pearson correlations in long form.

Every correlation drops incomplete pairs and is NULL (never an error) for a
constant column or fewer than two complete pairs.  NaN counts as missing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskframe.functions.expressions import pearson, value_or_null_if_nan
from riskframe.session import resolve


def _numeric(df: DataFrame, cols: Iterable[str] | None) -> list[str]:
    types = {f.name: f.dataType for f in df.schema.fields}
    names = list(df.columns) if cols is None else [resolve(df, c) for c in cols]
    return [c for c in names if isinstance(types[c], NumericType)]


def _values(df: DataFrame, names: list[str]) -> dict[str, Column]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return {c: value_or_null_if_nan(c, types[c]) for c in names}


def correlate_with(df: DataFrame, target: str, pairs: dict[str, Column],
                   target_value: Column | None = None) -> DataFrame:
    """Correlation of each named expression with ``target``, as
    ``(column_name, corr)``: the table is read once in long form and grouped
    by column, a narrow aggregate combined map-side."""
    from riskframe.operators.profile import long_values

    types = {f.name: f.dataType for f in df.schema.fields}
    t = target_value if target_value is not None else value_or_null_if_nan(target, types[target])
    long = long_values(df.withColumn("_target", t), pairs, {"target": F.col("_target")})
    return long.groupBy("column_name").agg(
        pearson(F.col("target"), F.col("value")).cast("double").alias("corr"))


def pair_correlation(df: DataFrame, a: str, bs: Iterable[str]) -> DataFrame:
    """Correlation of column ``a`` with each column of ``bs``:
    ``(col_a, col_b, corr)``, one row per pair."""
    ca = resolve(df, a)
    names = [resolve(df, b) for b in bs]
    out = correlate_with(df, ca, _values(df, names))
    return out.select(F.lit(ca).alias("col_a"), F.col("column_name").alias("col_b"), "corr")


def target_correlations(df: DataFrame, label: str, cols: Iterable[str] | None = None) -> DataFrame:
    """Correlation of every numeric column with the label, the label included.

    Numeric columns are chosen from the schema, not from values.
    """
    lab = resolve(df, label)
    names = _numeric(df, cols)
    return correlate_with(df, lab, _values(df, names))


def correlation_matrix(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Correlation of every ordered pair of numeric columns, in long form.

    Each row is expanded into its column pairs ``i <= j`` inside one
    generated-code stage and aggregated map-side per pair, so only one partial
    state per pair and partition is shuffled.  The mirror half is copied from
    the computed half, so the matrix is exactly symmetric.
    """
    names = _numeric(df, cols)
    vals = _values(df, names)
    arr = F.array(*[vals[c] for c in names])
    pairs = (df.select(arr.alias("_v"))
             .select(F.posexplode("_v").alias("i", "a"), "_v")
             .select("i", "a", F.posexplode(F.slice("_v", F.col("i") + 1, len(names))).alias("k", "b"))
             .select("i", (F.col("i") + F.col("k")).alias("j"), "a", "b"))
    # One pair without values each, so that an empty table still gives every pair.
    every = F.sequence(F.lit(0), F.lit(len(names) - 1))
    none = (df.sparkSession.range(1, numPartitions=1).select(F.explode(every).alias("i"))
            .select("i", F.explode(F.sequence("i", F.lit(len(names) - 1))).alias("j")))
    pairs = pairs.unionByName(none, allowMissingColumns=True)
    upper = pairs.groupBy("i", "j").agg(pearson(F.col("a"), F.col("b")).alias("corr"))
    mirrored = upper.where(F.col("i") < F.col("j")).select(
        F.col("j").alias("i"), F.col("i").alias("j"), "corr")
    index = F.array(*[F.lit(c) for c in names])
    return upper.unionByName(mirrored).select(
        F.element_at(index, F.col("i") + 1).alias("col_a"),
        F.element_at(index, F.col("j") + 1).alias("col_b"),
        F.col("corr").cast("double").alias("corr"),
    )


def correlations_before_after(raw: DataFrame, cleaned_exprs: dict[str, Column],
                              label: str) -> DataFrame:
    """Correlation of each column with the label before and after cleaning.

    ``cleaned_exprs`` maps a column to its cleaned expression (columns not
    listed are unchanged); both sides come from one aggregate.
    """
    lab = resolve(raw, label)
    names = _numeric(raw, None)
    types = {f.name: f.dataType for f in raw.schema.fields}
    vals = _values(raw, names)
    clean_vals = {c: (cleaned_exprs[c].cast("double") if c in cleaned_exprs else vals[c]) for c in names}
    t_raw = value_or_null_if_nan(lab, types[lab])
    t_clean = cleaned_exprs[lab].cast("double") if lab in cleaned_exprs else t_raw
    from riskframe.operators.profile import long_values

    base = raw.withColumn("_t_raw", t_raw).withColumn("_t_clean", t_clean)
    long = long_values(base, vals, {"clean": lambda c: clean_vals[c],
                                    "t_raw": F.col("_t_raw"), "t_clean": F.col("_t_clean")})
    return long.groupBy("column_name").agg(
        pearson(F.col("t_raw"), F.col("value")).cast("double").alias("corr_raw"),
        pearson(F.col("t_clean"), F.col("clean")).cast("double").alias("corr_clean"),
    )
