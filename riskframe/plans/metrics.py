"""Evaluation metrics over any scored table.

A scored table has a label (1 positive, 0 negative), a numeric ``score``
and optionally a ``prediction``.  Metrics are computed per group (model,
version, month, split, ...).

Exact ROC statistics never sort a whole group in one task.  Rows are first
reduced to one row per distinct score (map-side) and written once, distinct
scores are cut into score ranges at approximate quantiles, the small table of per-range
totals gives each range its offset, and only then are running sums taken
inside each range.  A group holding a third of all rows is therefore spread
over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import bounded_broadcast, checkpointed

# Distinct scores ranked by one task, about.
SCORES_PER_RANGE = 100_000
MIN_RANGES = 16


def usable(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Rows with a label and a score that is neither NULL nor NaN."""
    s = F.col(score)
    return scored.where(F.col(label).isNotNull() & s.isNotNull() & ~F.isnan(s))


def _with_group(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return df, list(by)
    return df.withColumn("_all", F.lit(0)), ["_all"]


def score_counts(scored: DataFrame, by: Sequence[str], score: str = "score",
                 label: str = "label") -> DataFrame:
    """Positives ``p`` and negatives ``n`` per group and distinct score."""
    return scored.groupBy(*by, F.col(score).cast("double").alias("score")).agg(
        F.count_if(F.col(label) == 1).cast("double").alias("p"),
        F.count_if(F.col(label) == 0).cast("double").alias("n"),
    )


def ranked_scores(scored: DataFrame, by: Sequence[str], score: str = "score",
                  label: str = "label") -> DataFrame:
    """Per group and distinct score: ``p``, ``n``, the positives and negatives
    scoring strictly lower (``p_below``, ``n_below``) and group totals
    ``tot_pos``, ``tot_neg``.  The number of ranges follows the number of scores.
    """
    counts = checkpointed(score_counts(scored, by, score, label))
    ranges = max(MIN_RANGES, -(-counts.count() // SCORES_PER_RANGE))
    probs = [i / ranges for i in range(1, ranges)]
    # Bounds only spread the work: any bounds give exact results.  There is one
    # row per group, so the scores stay where they are.
    bounds = counts.groupBy(*by).agg(F.percentile_approx("score", probs, 10 * ranges).alias("_b"))
    cut = counts.join(bounded_broadcast(bounds), list(by), "inner").withColumn(
        "_r", F.size(F.filter("_b", lambda b: b < F.col("score")))).drop("_b")
    per_range = cut.groupBy(*by, "_r").agg(F.sum("p").alias("_pr"), F.sum("n").alias("_nr"))
    # One row per group and range: the prefix sums run over a bounded table.
    group = Window.partitionBy(*by)
    before = group.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        *by, "_r",
        F.coalesce(F.sum("_pr").over(before), F.lit(0.0)).alias("_p_off"),
        F.coalesce(F.sum("_nr").over(before), F.lit(0.0)).alias("_n_off"),
        F.sum("_pr").over(group).alias("tot_pos"),
        F.sum("_nr").over(group).alias("tot_neg"),
    )
    inside = Window.partitionBy(*by, "_r").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    return cut.join(offsets, list(by) + ["_r"], "inner").select(
        *by, "score", "p", "n", "tot_pos", "tot_neg",
        (F.col("_p_off") + F.coalesce(F.sum("p").over(inside), F.lit(0.0))).alias("p_below"),
        (F.col("_n_off") + F.coalesce(F.sum("n").over(inside), F.lit(0.0))).alias("n_below"),
    )


def _auc_from_ranked(ranked: DataFrame, by: Sequence[str]) -> DataFrame:
    agg = ranked.groupBy(*by).agg(
        F.sum(F.col("p") * (F.col("n_below") + F.col("n") / 2)).alias("_u"),
        F.first("tot_pos").alias("tot_pos"),
        F.first("tot_neg").alias("tot_neg"),
    )
    pos, neg = F.col("tot_pos"), F.col("tot_neg")
    auc = F.when((pos > 0) & (neg > 0), F.col("_u") / (pos * neg))
    return agg.select(*by, pos.cast("bigint").alias("n_pos"),
                      neg.cast("bigint").alias("n_neg"), auc.cast("double").alias("auc"))


def roc_auc(scored: DataFrame, by: Sequence[str] = (), score: str = "score",
            label: str = "label") -> DataFrame:
    """Exact tie-aware AUC per group: ``(*by, n_pos, n_neg, auc)``.

    AUC is the probability that a random positive outscores a random
    negative, ties counting one half; NULL without both classes.  Labels other
    than 0 and 1 are not counted.
    """
    df, keys = _with_group(usable(scored, score, label), by)
    out = _auc_from_ranked(ranked_scores(df, keys, score, label), keys)
    return out.drop("_all") if not by else out


def roc_curve(scored: DataFrame, by: Sequence[str] = (), score: str = "score",
              label: str = "label") -> DataFrame:
    """Exact ROC points per group: ``(*by, threshold, fpr, tpr)``.

    A start point ``(NULL, 0, 0)``, then one point per distinct score ``t``
    predicting positive at ``score >= t``.  ``tpr`` is NULL without positives
    and ``fpr`` NULL without negatives.
    """
    df, keys = _with_group(usable(scored, score, label), by)
    ranked = ranked_scores(df, keys, score, label)
    points = ranked.select(
        *keys, F.col("score").alias("threshold"),
        F.try_divide(F.col("tot_neg") - F.col("n_below"), F.col("tot_neg")).alias("fpr"),
        F.try_divide(F.col("tot_pos") - F.col("p_below"), F.col("tot_pos")).alias("tpr"),
    )
    starts = df.select(*keys).distinct().select(
        *keys, F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    out = starts.unionByName(points).select(
        *keys, F.col("threshold").cast("double"), F.col("fpr").cast("double"),
        F.col("tpr").cast("double"))
    return out.drop("_all") if not by else out


def ks_statistic(scored: DataFrame, by: Sequence[str] = (), score: str = "score",
                 label: str = "label") -> DataFrame:
    """Kolmogorov-Smirnov separation per group: ``(*by, n_pos, n_neg, ks,
    threshold)``.

    ``ks`` is the largest distance between the score distributions of
    positives and negatives, ``max |tpr - fpr|`` over the thresholds
    ``score >= t`` at every distinct score ``t``; ``threshold`` is the score
    where it is reached (the highest such score on ties).  Both are NULL for
    a group without positives or without negatives.  The maximum is a
    grouped aggregate over the ranked distinct scores, combined map-side.
    """
    df, keys = _with_group(usable(scored, score, label), by)
    ranked = ranked_scores(df, keys, score, label)
    pos, neg = F.col("tot_pos"), F.col("tot_neg")
    tpr = (pos - F.col("p_below")) / pos
    fpr = (neg - F.col("n_below")) / neg
    gap = F.when((pos > 0) & (neg > 0), F.abs(tpr - fpr))
    agg = ranked.groupBy(*keys).agg(
        F.max(F.struct(gap.alias("ks"), F.col("score").alias("threshold"))).alias("_best"),
        F.first(pos).alias("tot_pos"), F.first(neg).alias("tot_neg"),
    )
    out = agg.select(*keys, pos.cast("bigint").alias("n_pos"), neg.cast("bigint").alias("n_neg"),
                     F.col("_best.ks").cast("double").alias("ks"),
                     F.when(F.col("_best.ks").isNotNull(), F.col("_best.threshold")).cast("double")
                     .alias("threshold"))
    return out.drop("_all") if not by else out


def approx_roc_auc(scored: DataFrame, by: Sequence[str] = (), score: str = "score",
                   label: str = "label", points: int = 500) -> DataFrame:
    """Sketched AUC per group: ``(*by, auc_approx)``.

    One map-side aggregate sketches the score quantiles of the positives and of
    the negatives, ``points`` each; the share of pairs of these in which the
    positive is higher, ties counting half, is the estimate.  Scores may have
    any range.  NULL without both classes.
    """
    df, keys = _with_group(usable(scored, score, label), by)
    probs = [(i + 0.5) / points for i in range(points)]
    of = lambda value: F.percentile_approx(F.when(F.col(label) == value, F.col(score).cast("double")), probs, 20 * points)
    wins = F.aggregate("_pos", F.lit(0.0), lambda total, p: total + F.aggregate(
        "_neg", F.lit(0.0), lambda t, n: t + F.when(n < p, 1.0).when(n == p, 0.5).otherwise(0.0)))
    out = df.groupBy(*keys).agg(of(1).alias("_pos"), of(0).alias("_neg")).select(
        *keys, (wins / (F.size("_pos") * F.size("_neg"))).alias("auc_approx"))
    return out.drop("_all") if not by else out


def calibration(scored: DataFrame, by: Sequence[str] = (), groups: int = 10, score: str = "score",
                label: str = "label") -> DataFrame:
    """Observed positive rate against mean score per score quantile group:
    ``(*by, decile, n, n_default, min_score, max_score, mean_score,
    default_rate)``.

    A row's group is ``floor(groups * below / total)``, where ``below`` counts
    the group's rows scoring strictly lower, so tied scores always share a
    group and the groups are exact.  The counts come from the distributed
    ranking of distinct scores, never from a sort of a whole group.  Labels
    other than 0 and 1 are not counted.
    """
    df, keys = _with_group(usable(scored, score, label), by)
    ranked = ranked_scores(df, keys, score, label)
    rows = F.col("p") + F.col("n")
    below = F.col("p_below") + F.col("n_below")
    total = F.col("tot_pos") + F.col("tot_neg")
    cut = ranked.where(rows > 0).withColumn(
        "decile", F.least(F.floor(F.lit(groups) * below / total), F.lit(groups - 1)).cast("int"))
    out = cut.groupBy(*keys, "decile").agg(
        F.sum(rows).cast("bigint").alias("n"),
        F.sum("p").cast("bigint").alias("n_default"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        (F.sum(F.col("score") * rows) / F.sum(rows)).alias("mean_score"),
    ).withColumn("default_rate", (F.col("n_default") / F.col("n")).cast("double"))
    return out.drop("_all") if not by else out


def gains(scored: DataFrame, by: Sequence[str] = (), groups: int = 10, score: str = "score",
          label: str = "label") -> DataFrame:
    """Cumulative gains and lift per score quantile group, highest scores
    first: ``(*by, decile, n, n_default, min_score, max_score, default_rate,
    lift, cum_n, cum_default, cum_share, capture_rate, cum_lift)``.

    Decile 1 holds the highest scores.  A row's group is ``floor(groups *
    above / total) + 1``, where ``above`` counts the group's rows scoring
    strictly higher, so tied scores share a group.  ``capture_rate`` is the
    share of all positives found by reviewing this and every higher group;
    ``lift`` compares a group's positive rate with the overall rate.  The
    cumulative sums run over at most ``groups`` rows per group.
    """
    df, keys = _with_group(usable(scored, score, label), by)
    ranked = ranked_scores(df, keys, score, label)
    rows = F.col("p") + F.col("n")
    total = F.col("tot_pos") + F.col("tot_neg")
    above = total - F.col("p_below") - F.col("n_below") - rows
    cut = ranked.where(rows > 0).withColumn(
        "decile", (F.least(F.floor(F.lit(groups) * above / total), F.lit(groups - 1)) + 1).cast("int"))
    per = cut.groupBy(*keys, "decile").agg(
        F.sum(rows).cast("bigint").alias("n"),
        F.sum("p").cast("bigint").alias("n_default"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.first("tot_pos").alias("_tot_pos"),
        F.first(total).alias("_total"),
    )
    upto = Window.partitionBy(*keys).orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    rate = F.col("n_default") / F.col("n")
    overall = F.col("_tot_pos") / F.col("_total")
    out = (per
           .withColumn("cum_n", F.sum("n").over(upto))
           .withColumn("cum_default", F.sum("n_default").over(upto))
           .select(*keys, "decile", "n", "n_default", "min_score", "max_score",
                   rate.cast("double").alias("default_rate"),
                   F.when(F.col("_tot_pos") > 0, rate / overall).cast("double").alias("lift"),
                   "cum_n", "cum_default",
                   (F.col("cum_n") / F.col("_total")).cast("double").alias("cum_share"),
                   F.when(F.col("_tot_pos") > 0, F.col("cum_default") / F.col("_tot_pos"))
                   .cast("double").alias("capture_rate"),
                   F.when(F.col("_tot_pos") > 0,
                          F.col("cum_default") / F.col("cum_n") / overall)
                   .cast("double").alias("cum_lift")))
    return out.drop("_all") if not by else out


def confusion_matrix(scored: DataFrame, by: Sequence[str] = (), label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Counts of actual by predicted class per group; empty cells omitted and
    rows without a prediction left out."""
    return (scored.where(F.col(prediction).isNotNull())
            .groupBy(*by, F.col(label).alias("label"), F.col(prediction).alias("prediction"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n")))


def accuracy(scored: DataFrame, by: Sequence[str] = (), label: str = "label",
             prediction: str = "prediction") -> DataFrame:
    """Share of rows whose prediction equals the label, per group, over rows
    with a prediction: ``(*by, n, accuracy)``."""
    return (scored.where(F.col(prediction).isNotNull())
            .groupBy(*by)
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                 F.avg((F.col(prediction) == F.col(label)).cast("double")).alias("accuracy")))


def recall(scored: DataFrame, by: Sequence[str] = (), label: str = "label",
           prediction: str = "prediction") -> DataFrame:
    """Share of positives predicted positive, per group."""
    return (scored.where(F.col(label) == 1)
            .groupBy(*by)
            .agg(F.avg((F.col(prediction) == 1).cast("double")).alias("recall")))
