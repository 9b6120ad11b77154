"""Reusable Column expressions; all stay inside Spark's generated code."""

from riskframe.functions.expressions import (
    hash_bucket,
    is_missing,
    pearson,
    recode,
    value_or_null_if_nan,
)

__all__ = ["hash_bucket", "is_missing", "pearson", "recode", "value_or_null_if_nan"]
