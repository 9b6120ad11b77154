"""Windows over one order of a whole table.

A window without a partition key would bring all rows into one task.  Here the
table is numbered in its order and cut into slices of neighbouring rows.  Each
slice also borrows the few rows beyond its borders that its own rows look
at, so results are the same as in one window over everything.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskframe.operators.profile import numbered

ROWS_PER_SLICE = 1_000_000
MIN_SLICES = 64


def beside_neighbours(df: DataFrame, order: list[Column], columns: Callable[[WindowSpec], dict[str, Column]],
                      before: int = 0, after: int = 0, by: Sequence[str] = ()) -> DataFrame:
    """``df`` with window ``columns``, and with its place in the order as
    ``_at`` (from 1) and the number of its slice as ``_slice``.

    ``columns`` gets a window that is ordered and restricted to rows with equal
    ``by``.  Its expressions may look back ``before`` rows and ahead ``after``
    rows.  ``order`` must be total, and rows with equal ``by`` must stand together in it.
    """
    ranked = numbered(df, order, "_at")
    rows = ranked.agg(F.max("_at")).first()[0] or 0
    size = max(1, before, after, -(-rows // max(MIN_SLICES, rows // ROWS_PER_SLICE)))
    home = F.floor((F.col("_at") - 1) / size).cast("int")
    place = F.pmod(F.col("_at") - 1, F.lit(size))
    # A slice is at least as long as the borrowed stretches, so only the next slices on either side see a row.
    seen_in = F.array_compact(F.array(home, F.when(place >= size - before, home + 1), F.when(place < after, home - 1)))
    dealt = ranked.withColumn("_home", home).withColumn("_slice", F.explode(seen_in))
    window = Window.partitionBy("_slice", *by).orderBy("_at")
    return (dealt.select("*", *[c.alias(name) for name, c in columns(window).items()])
            .where("_slice = _home").drop("_home"))
