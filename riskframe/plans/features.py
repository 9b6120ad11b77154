"""Feature preparation: cleaning for models, seeded splits and folds, class
weights, feature arrays and standard scaling.

Splits and folds hash the account key, so they are repeatable in any engine
and independent of partitioning and row order, and every copy of an account
lands on the same side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.expressions import hash_bucket
from riskframe.operators.accounts import versions
from riskframe.operators.clean import apply_recodes
from riskframe.schema import (
    CLASS_WEIGHT_RATIO,
    FEATURES,
    HASH_BUCKETS,
    KEY,
    LABEL,
    N_FOLDS,
    SPLIT_SEED,
    TRAIN_BUCKETS,
    cleaning_rules,
)


def split_of(key: str = KEY, seed: int = SPLIT_SEED, train_buckets: int = TRAIN_BUCKETS,
             buckets: int = HASH_BUCKETS) -> Column:
    """'train' when ``md5('<seed>:<key>')`` falls in the first ``train_buckets``
    of ``buckets``, else 'test'."""
    bucket = hash_bucket(key, f"{seed}:", buckets)
    return F.when(bucket < F.lit(train_buckets), F.lit("train")).otherwise(F.lit("test"))


def fold_of(key: str = KEY, seed: int = SPLIT_SEED, folds: int = N_FOLDS) -> Column:
    """Cross-validation fold 0..folds-1 from ``md5('fold:<seed>:<key>')``,
    independent of the train/test split."""
    return hash_bucket(key, f"fold:{seed}:", folds)


def train_test_split(df: DataFrame, key: str = KEY, seed: int = SPLIT_SEED,
                     weights: tuple[float, float] = (0.8, 0.2)) -> tuple[DataFrame, DataFrame]:
    """Seeded, disjoint split by a hash of ``key`` with the given weights."""
    train_buckets = round(HASH_BUCKETS * weights[0] / sum(weights))
    side = split_of(key, seed, train_buckets)
    return df.where(side == "train"), df.where(side == "test")


def class_weight(label: str = LABEL, ratio: float = CLASS_WEIGHT_RATIO) -> Column:
    """``ratio`` for label 1, ``1 - ratio`` for any other label, NULL for NULL."""
    lab = F.col(label)
    return (F.when(lab.isNull(), F.lit(None).cast("double"))
            .when(lab == 1, F.lit(float(ratio)))
            .otherwise(F.lit(round(1 - float(ratio), 12))))


def class_weights(df: DataFrame, label: str = LABEL, ratio: float = CLASS_WEIGHT_RATIO,
                  output: str = "weight") -> DataFrame:
    """Add a class-weight column; the ratio is a constant, not learned."""
    return df.withColumn(output, class_weight(label, ratio))


def feature_array(features: Sequence[str] = FEATURES) -> Column:
    """The feature columns as one ``array<double>`` in the given order."""
    return F.array(*[F.col(c).cast("double") for c in features])


def complete(features: Sequence[str] = FEATURES, extra: Sequence[str] = ()) -> Column:
    cond = F.lit(True)
    for c in list(features) + list(extra):
        cond = cond & F.col(c).isNotNull()
    return cond


def clean_accounts(df: DataFrame, rules: Mapping[str, Mapping] | None = None) -> DataFrame:
    """Account table with undocumented codes recoded; every row kept."""
    return apply_recodes(df, cleaning_rules() if rules is None else rules)


def model_rows(accounts: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL,
               key: str = KEY, require_label: bool = True, dedupe: bool = True) -> DataFrame:
    """Rows a model learns from: distinct, cleaned, complete.

    Returns ``(ID, split, fold, label, raw)`` where ``raw`` is the unscaled
    feature array.  With ``require_label`` a NULL label removes the row.
    """
    base = versions(accounts) if dedupe else accounts
    cleaned = clean_accounts(base)
    keep = complete(features, [label] if require_label else [])
    return cleaned.where(keep).select(
        F.col(key).alias(key),
        split_of(key).alias("split"),
        fold_of(key).alias("fold"),
        F.col(label).alias("label"),
        feature_array(features).alias("raw"),
    )


def scaler_stats(rows: DataFrame, features: Sequence[str] = FEATURES, array_col: str = "raw") -> DataFrame:
    """Mean and sample deviation of each feature position, grouped in long form:
    ``(position, feature, mean, std)``."""
    names = F.array(*[F.lit(name) for name in features])
    long = rows.select(F.posexplode(array_col).alias("i", "v"))
    none = rows.sparkSession.range(len(features), numPartitions=1).select(F.col("id").cast("int").alias("i"))
    return (long.unionByName(none, allowMissingColumns=True).groupBy("i")
            .agg(F.avg("v").cast("double").alias("mean"), F.stddev_samp("v").cast("double").alias("std"))
            .select((F.col("i") + 1).alias("position"), F.element_at(names, F.col("i") + 1).alias("feature"), "mean", "std"))


def collect_stats(stats: DataFrame) -> list[tuple[float | None, float | None]]:
    """Bring the per-feature statistics to the driver: one row per feature."""
    rows = sorted(stats.collect(), key=lambda r: r["position"])
    return [(r["mean"], r["std"]) for r in rows]


def scaled_array(stats: list[tuple[float | None, float | None]], array_col: str = "raw") -> Column:
    """``(value - mean) / std`` per position, 0 where the deviation is 0 or
    undefined."""
    out = []
    for i, (mean, std) in enumerate(stats):
        v = F.col(array_col)[i]
        if std is None or std == 0 or mean is None:
            out.append(F.lit(0.0))
        else:
            out.append((v - F.lit(float(mean))) / F.lit(float(std)))
    return F.array(*out)


def assemble_features(df: DataFrame, cols: Sequence[str], output: str = "features",
                      keep: Sequence[str] = ()) -> DataFrame:
    """Pack numeric columns, in the order given, into one ``array<double>``
    column; rows with a NULL in any of them are left out."""
    return df.where(complete(cols)).select(*keep, feature_array(cols).alias(output))
