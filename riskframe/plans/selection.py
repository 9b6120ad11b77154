"""Cross-validation, tuning and model comparison.

Folds come from a hash of the account key, so they do not depend on
partitioning, row order or the train/test split.  Fits for different
settings and folds are submitted from a small thread pool so the cluster
runs several at once; every fold is scored in one pass by the models of all
settings, and one grouped exact-AUC job evaluates the scores.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import product

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.plans import metrics
from riskframe.plans.models import depth_votes, fit, fits_at_once, score_all, score_depths

def grid(**axes: Sequence) -> list[dict]:
    """Every combination of the given parameter values, first axis slowest."""
    names = list(axes)
    return [dict(zip(names, values)) for values in product(*[axes[n] for n in names])]


def cross_validate(rows: DataFrame, make: Callable[..., Pipeline], settings: list[dict],
                   folds: int, fold_col: str = "fold", depth: str | None = None) -> DataFrame:
    """Validation AUC of every setting on every fold.

    ``rows`` is a laid-out training frame with a fold column; it should be
    persisted by the caller.  For each setting and fold a model is fitted on
    the other folds and scored on the fold.  Returns one row per setting and
    fold: the setting's parameters, ``fold``, ``n_fit``, ``n_valid`` and ``auc``
    (by probability, ties one half).

    ``depth`` names the parameter of a forest that limits its depth.  A forest holds the shallower ones
    of otherwise equal settings, so these are fitted once, to the greatest depth.
    """
    sizes = {r[fold_col]: r["n"] for r in rows.groupBy(fold_col).count().withColumnRenamed("count", "n").collect()}
    total = sum(sizes.values())
    alike: dict[tuple, list[int]] = {}
    for i, setting in enumerate(settings):
        alike.setdefault(tuple(v for p, v in setting.items() if p != depth), []).append(i)
    groups = list(alike.values())

    def run(task):
        g, k = task
        training = rows.where(F.col(fold_col) != k)
        if depth is None:
            return task, fit(make(**settings[groups[g][0]]), training)
        depths = [settings[i][depth] for i in groups[g]]
        model = fit(make(**{**settings[groups[g][0]], depth: max(depths)}), training)
        return task, (model, depth_votes(model, depths))

    with ThreadPoolExecutor(max_workers=fits_at_once(rows.sparkSession, total)) as pool:
        models = dict(pool.map(run, [(g, k) for g in range(len(groups)) for k in range(folds)]))

    # Each fold is read once and scored by all of its models; one grouped job
    # evaluates all validation scores.
    score = score_all if depth is None else score_depths
    scored = reduce(DataFrame.unionByName, [
        score([models[(g, k)] for g in range(len(groups))], rows.where(F.col(fold_col) == k)).withColumn("fold", F.lit(k))
        for k in range(folds)])
    places = [i for group in groups for i in group]
    aucs = {(places[r["_setting"]], r["fold"]): r["auc"] for r in metrics.roc_auc(scored, ["_setting", "fold"]).collect()}
    results = []
    for i, setting in enumerate(settings):
        for k in range(folds):
            n_valid = sizes.get(k, 0)
            results.append({**setting, "fold": k, "n_fit": total - n_valid,
                            "n_valid": n_valid, "auc": aucs.get((i, k))})
    return rows.sparkSession.createDataFrame(results)


def summarise(fold_metrics: DataFrame, params: Sequence[str]) -> DataFrame:
    """Mean and sample deviation of fold AUC per setting, with ``is_best``
    marking the highest mean (ties to the smaller parameter values, in the
    order given)."""
    from pyspark.sql import Window

    per = fold_metrics.groupBy(*params).agg(
        F.avg("auc").alias("mean_auc"), F.stddev_samp("auc").alias("std_auc"))
    # One row per setting: the ranking window runs over the grid only.
    order = Window.orderBy(F.col("mean_auc").desc_nulls_last(), *[F.col(p).asc() for p in params])
    return per.withColumn("is_best", F.row_number().over(order) == 1)


def best_setting(summary: DataFrame, params: Sequence[str]) -> dict:
    row = summary.where("is_best").first()
    return {p: row[p] for p in params}


def refit(make: Callable[..., Pipeline], setting: dict, rows: DataFrame) -> PipelineModel:
    """Fit the chosen setting on all training rows."""
    return fit(make(**setting), rows)


def evaluate(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """``(*by, n, auc, accuracy)`` of scored rows, in one pass per metric."""
    auc = metrics.roc_auc(scored, by).select(*by, "auc")
    acc = metrics.accuracy(scored, by)
    return acc.join(auc, list(by), "left").select(*by, "n", "auc", "accuracy")


def narrow_scores(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Scored rows reduced to ``(*by, label, score, prediction)`` and
    persisted, so several metrics read them without re-running the models.
    The caller unpersists."""
    return scored.select(*by, "label", "score", "prediction").persist(StorageLevel.MEMORY_AND_DISK)
