"""As-of aggregation: what was known about a key at a moment.

Facts become known over time, and every question (a key and a moment) sees only
the facts known by then.  Both tables are merged on one time line per key and
running maxima carry the best fact forward, so the cost is that of a sort,
however many questions and facts a key has.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The time line is cut into slices so that no task sorts all rows of a busy key.
ROWS_PER_SLICE = 10_000_000
MIN_SLICES, MAX_SLICES = 16, 4096


def latest_known(questions: DataFrame, facts: DataFrame, key: str, asked_at: str, known_at: str,
                 measures: Mapping[str, Column]) -> DataFrame:
    """``questions`` with, per measure, its greatest value among the facts of the
    same ``key`` whose ``known_at`` is at or before ``asked_at``.

    Measures are expressions over ``facts``; NULL ones are ignored and a
    measure without any value is NULL.  Lead a struct with a timestamp to get
    the latest fact.  A repeated fact changes nothing.  Questions or
    facts without a key or time find, or are found by, none.
    """
    names = [f"_m{i}" for i in range(len(measures))]
    micros = lambda name: F.unix_micros(F.col(name).cast("timestamp")).cast("double")
    told = facts.where(F.col(key).isNotNull() & F.col(known_at).isNotNull()).select(
        F.col(key).alias("_key"), micros(known_at).alias("_at"), F.lit(0).alias("_turn"),
        *[m.alias(n) for m, n in zip(measures.values(), names)])
    asked = questions.select(F.col(key).alias("_key"), micros(asked_at).alias("_at"), F.lit(1).alias("_turn"),
                             F.struct(*questions.columns).alias("_question"))
    line = _sliced(told.unionByName(asked, allowMissingColumns=True))

    # Slices before a row's own count as a whole: one row per key and slice.
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = line.groupBy("_key", "_slice").agg(*[F.max(n).alias(n) for n in names]).select(
        "_key", "_slice", *[F.max(n).over(earlier).alias(f"{n}_before") for n in names])
    # No question falls into slice 0, so its facts are never needed one by one.
    so_far = Window.partitionBy("_key", "_slice").orderBy("_at", "_turn").rowsBetween(Window.unboundedPreceding, 0)
    inside = (line.where((F.col("_slice") > 0) | (F.col("_turn") == 1))
              .select("_key", "_slice", "_turn", "_question", *[F.max(n).over(so_far).alias(n) for n in names])
              .where("_turn = 1"))
    return inside.join(before, ["_key", "_slice"], "left").select(
        "_question.*", *[F.greatest(n, f"{n}_before").alias(name) for n, name in zip(names, measures)])


def _sliced(line: DataFrame) -> DataFrame:
    """``line`` with ``_slice``: 0 before the first question, then ranges of time with about equally many rows."""
    found = line.agg(F.count("_at").alias("n"), F.min(F.when(F.col("_turn") == 1, F.col("_at"))).alias("first")).first()
    if found["first"] is None:
        return line.withColumn("_slice", F.lit(0.0))
    slices = min(MAX_SLICES, max(MIN_SLICES, found["n"] // ROWS_PER_SLICE))
    cuts = line.where(F.col("_at") > found["first"]).agg(
        F.percentile_approx("_at", [i / slices for i in range(1, slices)], 10 * slices)).first()[0] or []
    edges = [-float("inf"), *sorted({found["first"], *cuts}), float("inf")]
    cut = Bucketizer(splits=edges, inputCol="_at", outputCol="_slice", handleInvalid="keep")
    # Rows without a time sort before all others, where nothing is known.
    return cut.transform(line).withColumn("_slice", F.when(F.col("_at").isNull(), -1.0).otherwise(F.col("_slice")))
