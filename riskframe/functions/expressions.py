"""Column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def recode(column: str | Column, mapping: Mapping, data_type: DataType | None = None) -> Column:
    """Replace values by ``mapping`` and keep every other value, NULL included.

    All replacements are decided on the original value at once, so
    ``{1: 2, 2: 1}`` swaps the two codes.  When ``data_type`` is given the
    result is cast back to it, so a recode never changes a column's type.
    """
    c = F.col(column) if isinstance(column, str) else column
    if not mapping:
        return c
    expr = None
    for old, new in mapping.items():
        expr = (F.when(c == F.lit(old), F.lit(new)) if expr is None
                else expr.when(c == F.lit(old), F.lit(new)))
    out = expr.otherwise(c)
    return out.cast(data_type) if data_type is not None else out


def is_float_type(data_type: DataType) -> bool:
    return isinstance(data_type, (DoubleType, FloatType))


def is_missing(column: str, data_type: DataType) -> Column:
    """NULL test, extended by NaN for floating-point columns only."""
    c = F.col(column)
    if is_float_type(data_type):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def value_or_null_if_nan(column: str, data_type: DataType) -> Column:
    """The value as a double, with NaN read as missing."""
    c = F.col(column)
    if is_float_type(data_type):
        return F.when(~F.isnan(c), c.cast("double"))
    return c.cast("double")


def pearson(a: Column, b: Column) -> Column:
    """Pearson correlation over the rows where both values are non-NULL.

    Built from the regression aggregates, which skip incomplete pairs.  It is
    NULL when fewer than two pairs exist or either side is constant, and never
    raises a division error under ANSI mode.
    """
    return F.try_divide(
        F.regr_sxy(a, b), F.sqrt(F.regr_sxx(a, b) * F.regr_syy(a, b))
    )


def hash_bucket(key: str | Column, seed_text: str, buckets: int) -> Column:
    """Repeatable bucket of a key: the first eight hex digits of
    ``md5(seed_text + key)`` read as an integer, modulo ``buckets``.

    It depends on nothing but the key, so any engine, partitioning or row
    order gives the same bucket.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(seed_text), k.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def unpivot_columns(df: DataFrame, ids: list[str], columns: list[str], value_type: str,
                    name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Long form of ``columns``: one row per input row and column."""
    return df.select(
        *ids,
        F.explode(F.array(*[
            F.struct(F.lit(c).alias(name_col), F.col(c).cast(value_type).alias(value_col))
            for c in columns
        ])).alias("_kv"),
    ).select(*ids, f"_kv.{name_col}", f"_kv.{value_col}")
