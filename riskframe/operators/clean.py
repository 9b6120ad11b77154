"""Projection and recoding operators.

Each recode is one projection, so chained recodes collapse into a single
generated-code stage and never shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskframe.functions.expressions import recode
from riskframe.session import resolve


def project(df: DataFrame, cols: Iterable[str], rename: Mapping[str, str] | None = None) -> DataFrame:
    """Select columns by case-insensitive name, optionally renaming them.

    ``rename`` maps a requested name (any case) to its output name.
    """
    rename = {k.lower(): v for k, v in (rename or {}).items()}
    out = []
    for name in cols:
        actual = resolve(df, name)
        out.append(F.col(actual).alias(rename.get(name.lower(), actual)))
    return df.select(*out)


def select_numeric(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Keep the numeric columns (integer, decimal, floating point) in table order.

    Types come from the schema, never from values.
    """
    skip = {c.lower() for c in exclude}
    keep = [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name.lower() not in skip]
    return df.select(*keep)


def recode_values(df: DataFrame, column: str, mapping: Mapping) -> DataFrame:
    """Replace codes of one column by ``mapping``; other values and NULL stay."""
    return recode_columns(df, [column], mapping)


def collapse_categories(df: DataFrame, column: str, values: Iterable, into) -> DataFrame:
    """Merge several codes of one column into one code."""
    return recode_columns(df, [column], {v: into for v in values})


def recode_columns(df: DataFrame, columns: Iterable[str], mapping: Mapping) -> DataFrame:
    """Apply one recode to a family of columns, keeping column order and types.

    It is a lookup, not a clamp: values absent from ``mapping`` stay as they are.
    """
    return apply_recodes(df, {c: mapping for c in columns})


def apply_recodes(df: DataFrame, rules: Mapping[str, Mapping]) -> DataFrame:
    """Apply per-column recode rules in one projection."""
    types = {f.name: f.dataType for f in df.schema.fields}
    changes = {}
    for name, mapping in rules.items():
        actual = resolve(df, name)
        changes[actual] = recode(actual, mapping, types[actual])
    return df.withColumns(changes)
