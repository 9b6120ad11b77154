"""How close predicted probabilities come to the real risk.

Nobody sees the real default risk of an account, only whether it defaulted.
Ordered by predicted probability, though, neighbouring accounts have about the
same risk, so the share of defaults among a row's neighbours estimates it.  A
model whose probabilities are right puts these shares on a straight line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.ordered import beside_neighbours

# Rows on either side that a row's risk is averaged with.
NEIGHBOURS = 50


def smoothed_risk(scored: DataFrame, ties: list[str], neighbours: int = NEIGHBOURS) -> DataFrame:
    """``scored`` (``model``, ``score``, ``label``, ...) with ``risk``: the mean
    label of each row and of the ``neighbours`` rows before and after it, or as
    many as the model has, by score, then by ``ties``."""
    near = lambda w: {"risk": F.avg("label").over(w.rowsBetween(-neighbours, neighbours))}
    order = [F.col(c) for c in ("model", "score", *ties)]
    return beside_neighbours(scored, order, near, neighbours, neighbours, ["model"]).select(*scored.columns, "risk")


def fit_to_risk(smoothed: DataFrame, models: list[str]) -> DataFrame:
    """Per model the least-squares line from probability to risk: ``n``,
    ``intercept``, ``slope``, ``r2`` and whether its fit is the best.

    Equal probabilities have no line, and equal risks no ``r2``; ties of the
    best fit go to the first name.  Models without rows have ``n`` 0.
    """
    varies = lambda c: F.min(c) < F.max(c)
    lines = smoothed.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.when(varies("score"), F.regr_intercept("risk", "score")).alias("intercept"),
        F.when(varies("score"), F.regr_slope("risk", "score")).alias("slope"),
        F.when(varies("score") & varies("risk"), F.least(F.regr_r2("risk", "score"), F.lit(1.0))).alias("r2"))
    names = smoothed.sparkSession.createDataFrame([(m,) for m in models], "model string")
    # One row per model: the window ranks only the fits.
    best = F.row_number().over(Window.orderBy(F.desc_nulls_last("r2"), "model")) == 1
    return names.join(lines, "model", "left").select(
        "model", F.coalesce("n", F.lit(0)).alias("n"), "intercept", "slope", "r2", (best & F.col("r2").isNotNull()).alias("is_best"))
