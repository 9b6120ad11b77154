"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(column):
    """Lower-case A-Z only; other letters keep their case."""
    return F.translate(column, ASCII_UPPER, ASCII_UPPER.lower())


def slice_count(spark: SparkSession) -> int:
    """Slices into which one key's rows are dealt: a few per shuffle partition,
    so a key that holds a third of all rows still spreads over every task."""
    return max(64, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))


# Slices of about equal size into which all rows are cut to number them in a given order.
ORDERED_SLICES = 64


def numbered_within(rows: DataFrame, key: str, row_id: str, name: str, order: str | None = None) -> DataFrame:
    """``rows`` with ``name`` = 0, 1, 2, ... without gaps inside each ``key``.

    The order is pseudo-random but repeatable: by a hash of ``row_id``, then by
    ``row_id``, or by the number in the column ``order`` if given.  Rows are numbered inside slices of a key and shifted by the
    sizes of the slices before, so no task holds a whole key.  ``key`` must
    not be NULL; rows repeating a ``row_id`` get numbers of their own.
    """
    columns = rows.columns
    if order is None:
        part = F.pmod(F.xxhash64(F.lit("slice"), row_id), F.lit(slice_count(rows.sparkSession))).cast("int")
    else:
        cuts = [i / ORDERED_SLICES for i in range(1, ORDERED_SLICES)]
        edges = rows.agg(F.percentile_approx(order, cuts)).first()[0] or []
        part = sum(((F.col(order) >= e).cast("int") for e in sorted(set(edges))), F.lit(0))
    sliced = rows.withColumn("_slice", part)
    sizes = sliced.groupBy(key, "_slice").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(key, "_slice", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(key, "_slice").orderBy(*filter(None, (order, row_id)))) - 1
    return (sliced.withColumn("_inside", inside)
            .join(offsets, [key, "_slice"])
            .select(*columns, (F.col("_before") + F.col("_inside")).alias(name)))
