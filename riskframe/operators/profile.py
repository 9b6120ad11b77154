"""Profiling operators: counts, summaries, distinct values and audits.

Wide summaries are computed as ONE aggregate over the table (partial
aggregation on every partition, then a single-row merge) and transposed
afterwards, so the table is scanned once however many columns it has.
Grouped counts pre-aggregate on the map side before any shuffle, so a hot
value never sends its raw rows to one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskframe.functions.expressions import (
    is_missing,
    recode,
    unpivot_columns,
    value_or_null_if_nan,
)
from riskframe.session import resolve, work_root

def _columns(df: DataFrame, cols: Iterable[str] | None) -> list[str]:
    return list(df.columns) if cols is None else [resolve(df, c) for c in cols]


def _transpose(row_df: DataFrame, per_column: dict[str, list[tuple[str, object]]]) -> DataFrame:
    """Turn a one-row frame of ``<i>_<stat>`` columns into one row per column."""
    structs = []
    for i, (name, stats) in enumerate(per_column.items()):
        fields = [F.lit(name).alias("column_name")]
        fields += [F.col(f"c{i}_{stat}").cast(dtype).alias(stat) for stat, dtype in stats]
        structs.append(F.struct(*fields))
    return row_df.select(F.inline(F.array(*structs)))


def row_count(df: DataFrame) -> DataFrame:
    """Number of stored rows, repeats and NULL rows included."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def long_values(df: DataFrame, values: dict[str, Column], extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per input row and named column: ``(column_name, value, *extra)``.

    Grouping this long form by ``column_name`` sketches every column in one
    scan with a narrow aggregate that stays in generated code; one wide
    aggregate over many columns is several times slower.  The expansion
    happens inside the scan's stage and is combined map-side, so only one
    partial state per column and partition is shuffled.
    """
    extra = extra or {}
    structs = [F.struct(F.lit(name).alias("column_name"), v.alias("value"),
                        *[e(name).alias(k) if callable(e) else e.alias(k) for k, e in extra.items()])
               for name, v in values.items()]
    long = df.select(F.explode(F.array(*structs)).alias("_kv")).select("_kv.*")
    # One row without values per column, so that an empty table still reports every column.
    none = df.sparkSession.range(1, numPartitions=1).select(F.explode(F.array(*[F.lit(n) for n in values])).alias("column_name"))
    return long.unionByName(none, allowMissingColumns=True) if values else long


def describe(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min and max of numeric columns.

    One row per column: ``(column_name, n, mean, stddev, min, max)``.  NaN in
    a floating-point column counts as missing.  The deviation is NULL below
    two values; mean, min and max are NULL without values.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    names = [c for c in _columns(df, cols) if isinstance(types[c], NumericType)]
    long = long_values(df, {c: value_or_null_if_nan(c, types[c]) for c in names})
    v = F.col("value")
    return long.groupBy("column_name").agg(
        F.count(v).cast("bigint").alias("n"),
        F.avg(v).cast("double").alias("mean"),
        F.stddev_samp(v).cast("double").alias("stddev"),
        F.min(v).cast("double").alias("min"),
        F.max(v).cast("double").alias("max"),
    )


def missing_counts(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """NULL count per column (NULL or NaN for floating-point columns), one pass.

    Zero counts are reported.  Text, integer and time columns count NULL only,
    so the audit never fails on a non-numeric type.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    names = _columns(df, cols)
    aggs = [F.count_if(is_missing(c, types[c])).alias(f"c{i}_n_missing")
            for i, c in enumerate(names)]
    return _transpose(df.agg(*aggs), {c: [("n_missing", "bigint")] for c in names})


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """Rows per label class with each class's share of all rows.

    NULL labels form their own class; shares sum to one.
    """
    lab = resolve(df, label)
    counts = df.groupBy(F.col(lab).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    # The window runs over the grouped result: one row per class.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("label", "n", (F.col("n") / total).cast("double").alias("share"))


def numbered(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... following ``order``, which must be a
    total order (ties broken) for the numbers to repeat.

    The table is range-partitioned on the order into contiguous slices, sorted
    inside each slice and checkpointed, so every later read sees the same
    slices; a row's number is its position in its slice plus the sizes of the
    slices before it, taken from a table of one row per slice.  No task holds
    more than its slice.
    """
    spark = df.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    work_root(spark)
    # The id holds the partition index in its upper bits and the row's
    # position inside the partition in its lower 33 bits.
    ided = (df.repartitionByRange(slices, *order).sortWithinPartitions(*order)
            .withColumn("_id", F.monotonically_increasing_id())
            .checkpoint())
    pos = ided.select(*df.columns, F.shiftright("_id", 33).alias("_slice"),
                      (F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1).alias("_i"))
    sizes = pos.groupBy("_slice").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_slice")) - F.col("_size")
    offsets = sizes.select("_slice", before.alias("_offset"))
    return (pos.join(F.broadcast(offsets), "_slice")
            .select(*df.columns, (F.col("_i") + F.col("_offset")).cast("bigint").alias(name)))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each value, NULL included, ranked by count descending,
    then by value ascending with NULL last.

    The grouping combines map-side; ranking the distinct values is exact and
    splits into range slices when there are many of them.
    """
    c = resolve(df, column)
    counts = df.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranked = numbered(counts, [F.col("n").desc(), F.col("value").asc_nulls_last()])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "value", "n")


def crosstab_counts(df: DataFrame, label: str, cols: Iterable[str]) -> DataFrame:
    """Counts of label by each of several columns, in one long table.

    The table is first reduced to counts per full combination of the columns
    and the label (a map-side combined aggregate), and only that small result
    is unpivoted, so the wide table is scanned once and never multiplied.
    """
    lab = resolve(df, label)
    names = [resolve(df, c) for c in cols]
    combos = df.groupBy(*names, lab).agg(F.count(F.lit(1)).alias("_n"))
    long = combos.select(
        F.col(lab).alias("label"),
        F.col("_n"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in names
        ])).alias("_kv"),
    )
    return (long.groupBy("_kv.column_name", "_kv.value", "label")
            .agg(F.sum("_n").cast("bigint").alias("n"))
            .select("column_name", "value", "label", "n"))


def _distinct_values(df: DataFrame, names: list[str]) -> DataFrame:
    """Distinct non-NULL ``(column_name, value)`` pairs of the given columns."""
    long = unpivot_columns(df, [], names, "double")
    return long.where(F.col("value").isNotNull()).distinct()


def distinct_counts(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Exact distinct non-NULL values per column; NaN counts once."""
    names = [resolve(df, c) for c in cols]
    return (_distinct_values(df, names).groupBy("column_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_distinct"))
            .join(_names_frame(df, names), "column_name", "right")
            .select("column_name", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct")))


def _names_frame(df: DataFrame, names: list[str]) -> DataFrame:
    return df.sparkSession.createDataFrame([(n,) for n in names], "column_name string")


def distinct_counts_before_after(df: DataFrame, rules: Mapping[str, Mapping]) -> DataFrame:
    """Exact distinct counts of recoded columns before and after recoding.

    The cleaned value is a function of the raw value, so both counts come
    from the same distinct raw values: one scan and one small shuffle.
    """
    names = [resolve(df, c) for c in rules]
    raw = _distinct_values(df, names)
    cleaned = None
    for name, mapping in rules.items():
        actual = resolve(df, name)
        expr = recode(F.col("value"), {float(k): float(v) for k, v in mapping.items()})
        cleaned = (F.when(F.col("column_name") == actual, expr) if cleaned is None
                   else cleaned.when(F.col("column_name") == actual, expr))
    cleaned = cleaned.otherwise(F.col("value"))
    return (raw.withColumn("clean", cleaned).groupBy("column_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_raw"),
                 F.count_distinct("clean").cast("bigint").alias("n_clean"))
            .join(_names_frame(df, names), "column_name", "right")
            .select("column_name",
                    F.coalesce("n_raw", F.lit(0)).cast("bigint").alias("n_raw"),
                    F.coalesce("n_clean", F.lit(0)).cast("bigint").alias("n_clean")))


def domain_violations(df: DataFrame, domains: DataFrame) -> DataFrame:
    """Codes outside the documented domain, per coded column, with row counts.

    ``domains`` has ``(column_name, code)``.  The table is reduced to counts
    per ``(column, value)`` first; only that small result meets the
    dictionary in an anti join.  NULL values are ignored.
    """
    dom = domains.select(F.upper(F.trim("column_name")).alias("column_name"),
                         F.col("code").cast("bigint").alias("code"))
    # The dictionary lists one entry per documented code: its column names are
    # bounded by the table's width.
    listed = [r["column_name"] for r in dom.select("column_name").distinct().collect()]
    by_upper = {c.upper(): c for c in df.columns}
    names = [by_upper[c] for c in sorted(listed) if c in by_upper]
    if not names:
        return df.sparkSession.createDataFrame([], "column_name string, value int, n bigint")
    long = unpivot_columns(df, [], names, "bigint")
    counts = (long.where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("n")))
    bad = counts.alias("c").join(
        dom.alias("d"),
        (F.upper(F.col("c.column_name")) == F.col("d.column_name")) & (F.col("c.value") == F.col("d.code")),
        "left_anti",
    )
    return bad.select("column_name", F.col("value").cast("int").alias("value"), "n")


def approx_distinct_counts(df: DataFrame, cols: Iterable[str] | None = None,
                           rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values per column.

    The table is unpivoted to ``(column_name, value)`` and sketched per
    column: every partition keeps one small sketch per column and only the
    sketches are shuffled.  (One wide aggregate of many sketches is far
    slower: its buffer is too wide for generated code.)  ``rsd`` is the
    relative standard deviation of each estimate.
    """
    names = _columns(df, cols)
    long = unpivot_columns(df, [], names, "string")
    est = long.groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).cast("bigint").alias("n_distinct_approx"))
    return (est.join(_names_frame(df, names), "column_name", "right")
            .select("column_name",
                    F.coalesce("n_distinct_approx", F.lit(0)).cast("bigint").alias("n_distinct_approx")))


def approx_quantiles(df: DataFrame, cols: Iterable[str] | None = None,
                     probabilities: tuple[float, ...] = (0.25, 0.5, 0.75),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of numeric columns from mergeable summaries.

    Each result is a value of the column whose rank is within
    ``n / accuracy`` of the exact rank.  NaN counts as missing.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    names = [c for c in _columns(df, cols) if isinstance(types[c], NumericType)]
    labels = [f"p{round(p * 100)}" for p in probabilities]
    long = long_values(df, {c: value_or_null_if_nan(c, types[c]) for c in names})
    q = long.groupBy("column_name").agg(
        F.percentile_approx("value", list(probabilities), accuracy).alias("_q"))
    return q.select("column_name", *[F.col("_q")[j].cast("double").alias(lab)
                                     for j, lab in enumerate(labels)])


def top_values(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-NULL values with their counts.

    Counts are exact: a map-side combined grouping reduces every partition to
    its distinct values before the shuffle, and a per-partition top-k keeps
    the final step small.  Ties rank by value ascending.
    """
    c = resolve(df, column)
    counts = (df.where(F.col(c).isNotNull())
              .groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n")))
    top = counts.orderBy(F.col("n").desc(), F.col("value").asc()).limit(k)
    order = Window.orderBy(F.col("n").desc(), F.col("value").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "value", "n")


def profile_long(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """One long profile: rows, missing, distinct, mean, stddev, min and max
    per column as ``(column_name, metric, value)``, from one scan.

    ``missing`` counts NULL; ``distinct`` counts distinct non-NULL values
    exactly; the statistics skip NULL (and NaN) and apply to numeric columns.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    names = _columns(df, cols)
    numeric = {c: isinstance(types[c], NumericType) for c in names}
    long = long_values(
        df,
        {c: F.col(c).cast("string") for c in names},
        {"num": lambda c: (value_or_null_if_nan(c, types[c]) if numeric[c] else F.lit(None).cast("double")),
         "missing": lambda c: F.col(c).isNull()},
    )
    stats = long.groupBy("column_name").agg(
        F.count("missing").cast("double").alias("rows"),  # set for every row of the table
        F.count_if("missing").cast("double").alias("missing"),
        F.count_distinct("value").cast("double").alias("distinct"),
        F.avg("num").cast("double").alias("mean"),
        F.stddev_samp("num").cast("double").alias("stddev"),
        F.min("num").cast("double").alias("min"),
        F.max("num").cast("double").alias("max"),
    )
    metrics = ["rows", "missing", "distinct", "mean", "stddev", "min", "max"]
    return stats.select("column_name", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics])))


def segment_default_rates(df: DataFrame, label: str, cols: Iterable[str]) -> DataFrame:
    """Rows, labelled rows, defaults and default rate per value of each column.

    Like :func:`crosstab_counts`, the table is reduced to counts per full
    combination of the columns first and only that result is unpivoted.
    """
    lab = resolve(df, label)
    names = [resolve(df, c) for c in cols]
    combos = df.groupBy(*names).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.col(lab)).alias("_labelled"),
        F.count_if(F.col(lab) == 1).alias("_default"),
    )
    long = combos.select(
        "_n", "_labelled", "_default",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("value"))
            for c in names
        ])).alias("_kv"),
    )
    out = long.groupBy("_kv.column_name", "_kv.value").agg(
        F.sum("_n").cast("bigint").alias("n"),
        F.sum("_labelled").cast("bigint").alias("n_labelled"),
        F.sum("_default").cast("bigint").alias("n_default"),
    )
    return out.select(
        "column_name", "value", "n", "n_labelled", "n_default",
        F.try_divide(F.col("n_default").cast("double"), F.col("n_labelled").cast("double")).alias("default_rate"),
    )


def worst_status_default_rates(df: DataFrame, label: str, statuses: Iterable[str]) -> DataFrame:
    """Rows, labelled rows, defaults and default rate per worst (greatest)
    value of the status columns: ``(worst_status, n, n_labelled, n_default,
    default_rate)``.  Unknown statuses are skipped; ``worst_status`` is NULL
    when every status is unknown.  A low-cardinality aggregate, combined
    map-side before its shuffle.
    """
    lab = F.col(resolve(df, label))
    return (df.groupBy(F.greatest(*[F.col(resolve(df, c)) for c in statuses]).cast("int").alias("worst_status"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                 F.count(lab).cast("bigint").alias("n_labelled"),
                 F.count_if(lab == 1).cast("bigint").alias("n_default"))
            .withColumn("default_rate",
                        F.try_divide(F.col("n_default").cast("double"), F.col("n_labelled").cast("double"))))


def segment_utilisation(df: DataFrame, limit: str, balances: Iterable[tuple[object, str]],
                        cols: Iterable[str]) -> DataFrame:
    """Credit utilisation per statement month and value of each segment column.

    ``balances`` pairs each month with the column holding that month's
    statement balance.  A row counts for a month when its balance is known
    and its limit is positive.  Returns ``(statement_month, column_name,
    value, n, total_balance, total_limit, utilisation, mean_utilisation,
    over_limit_share)``: ``utilisation`` is total balance over total limit,
    ``mean_utilisation`` the average of the rows' own ratios and
    ``over_limit_share`` the share of rows whose balance exceeds the limit.

    One aggregate per full combination of the segment columns carries every
    month's sums; only that small result is unpivoted into months and
    segments and summed again.
    """
    lim = F.col(resolve(df, limit))
    names = [resolve(df, c) for c in cols]
    months = [(m, resolve(df, b)) for m, b in balances]
    aggs = []
    for i, (_m, bal) in enumerate(months):
        b = F.col(bal)
        ok = b.isNotNull() & (lim > 0)
        aggs += [
            F.count_if(ok).alias(f"_n{i}"),
            F.sum(F.when(ok, b.cast("bigint"))).alias(f"_b{i}"),
            F.sum(F.when(ok, lim.cast("bigint"))).alias(f"_l{i}"),
            F.sum(F.when(ok, b.cast("double") / lim.cast("double"))).alias(f"_r{i}"),
            F.count_if(ok & (b > lim)).alias(f"_o{i}"),
        ]
    combos = df.groupBy(*names).agg(*aggs)
    cells = combos.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("statement_month"), F.lit(c).alias("column_name"),
                 F.col(c).cast("int").alias("value"),
                 F.col(f"_n{i}").alias("n"), F.col(f"_b{i}").alias("b"), F.col(f"_l{i}").alias("l"),
                 F.col(f"_r{i}").alias("r"), F.col(f"_o{i}").alias("o"))
        for i, (m, _bal) in enumerate(months) for c in names
    ])))
    out = (cells.groupBy("statement_month", "column_name", "value")
           .agg(F.sum("n").cast("bigint").alias("n"),
                F.sum("b").cast("bigint").alias("total_balance"),
                F.sum("l").cast("bigint").alias("total_limit"),
                F.sum("r").alias("_r"), F.sum("o").alias("_o"))
           .where(F.col("n") > 0))
    return out.select(
        "statement_month", "column_name", "value", "n", "total_balance", "total_limit",
        (F.col("total_balance") / F.col("total_limit")).cast("double").alias("utilisation"),
        (F.col("_r") / F.col("n")).cast("double").alias("mean_utilisation"),
        (F.col("_o") / F.col("n")).cast("double").alias("over_limit_share"),
    )


def information_value(df: DataFrame, label: str, cols: Iterable[str], empty_cell: float = 0.5) -> DataFrame:
    """Weight of evidence per value and information value per coded column.

    Over rows labelled 0 or 1, for each value of each column: ``n`` rows,
    ``n_default`` of them with label 1, ``woe = ln(share of non-defaulters /
    share of defaulters)`` (positive for values safer than average),
    ``iv_part = (share of non-defaulters - share of defaulters) * woe`` and
    the column's ``iv`` (sum of its parts).  A value without defaulters or
    without non-defaulters counts ``empty_cell`` of them, so its weight
    stays finite.  NULL forms its own value.

    Each row is expanded into its (column, value) cells inside the scan and
    counted map-side, so only one partial count per cell and partition is
    shuffled; the per-column totals run over those cells, one row per value,
    which suits coded or binned columns.
    """
    lab = resolve(df, label)
    names = [resolve(df, c) for c in cols]
    labelled = df.where(F.col(lab).isin(0, 1))
    long = labelled.select(F.col(lab).alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("value")) for c in names
    ])).alias("_kv"))
    cells = long.groupBy("_kv.column_name", "_kv.value").agg(
        F.count_if(F.col("_y") == 1).alias("n_default"),
        F.count_if(F.col("_y") == 0).alias("_good"),
    )
    per_column = Window.partitionBy("column_name")

    def share(count: str) -> Column:
        c = F.col(count).cast("double")
        adjusted = F.when(c == 0, F.lit(empty_cell)).otherwise(c)
        return F.try_divide(adjusted, F.sum(c).over(per_column))

    shares = cells.select("column_name", "value", "n_default", "_good",
                          share("_good").alias("_sg"), share("n_default").alias("_sb"))
    woe = F.ln(F.col("_sg") / F.col("_sb"))
    parts = shares.select(
        "column_name", "value", (F.col("n_default") + F.col("_good")).cast("bigint").alias("n"),
        F.col("n_default").cast("bigint"), woe.cast("double").alias("woe"),
        ((F.col("_sg") - F.col("_sb")) * woe).cast("double").alias("iv_part"),
    )
    return parts.withColumn("iv", F.sum("iv_part").over(per_column))


def rising_streaks(df: DataFrame, keys: Iterable[str], period: str, measure: str,
                   periods: list, carry: Iterable[str] = ()) -> DataFrame:
    """Groups whose ``measure`` rose from each period to the next, ranked by
    the total rise.

    ``df`` is a summary table with one row per group (``keys``) and period.
    ``periods`` lists the periods to look at, oldest first; a group qualifies
    when it has a row for every one of them and each value is strictly above
    the one before.  Returns ``keys`` plus ``from_period``, ``to_period``,
    ``value_from``, ``value_to``, ``rise`` (last minus first value) and
    ``rise_rank`` (1 for the largest rise; ties broken by the keys), with the
    ``carry`` columns of the group's row for the last period before the rank.

    The lags run in one window per group; the rank runs over the qualifying
    groups only, one row each, so it is meant for segment-level tables.
    """
    names = [resolve(df, k) for k in keys]
    t, v = resolve(df, period), resolve(df, measure)
    kept = [resolve(df, c) for c in carry]
    steps = len(periods) - 1
    w = Window.partitionBy(*names).orderBy(t)
    # Rows of the listed periods only: a missing period leaves the oldest lag
    # short of periods[0], so that group drops out below.
    lagged = df.where(F.col(t).isin(list(periods))).select(
        *names, t, v, *kept,
        *[F.lag(v, k).over(w).alias(f"_v{k}") for k in range(1, steps + 1)],
        F.lag(t, steps).over(w).alias("_t0"),
    )
    chain = [F.col(v)] + [F.col(f"_v{k}") for k in range(1, steps + 1)]
    rising = F.lit(True)
    for newer, older in zip(chain, chain[1:]):
        rising = rising & (newer > older)
    hits = lagged.where((F.col(t) == F.lit(periods[-1])) & (F.col("_t0") == F.lit(periods[0])) & rising)
    out = hits.select(
        *names,
        F.col("_t0").alias("from_period"), F.col(t).alias("to_period"),
        F.col(f"_v{steps}").alias("value_from"), F.col(v).alias("value_to"),
        (F.col(v) - F.col(f"_v{steps}")).alias("rise"),
        *kept,
    )
    order = Window.orderBy(F.col("rise").desc(), *[F.col(n).asc_nulls_first() for n in names])
    return out.withColumn("rise_rank", F.row_number().over(order))


def preview(df: DataFrame, n: int = 5, order_by: Iterable[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in a defined order when ``order_by`` is given
    (ascending, NULL first).  Ordered previews run as a per-partition top-n."""
    if order_by is None:
        return df.limit(n)
    return df.orderBy(*[F.col(resolve(df, c)).asc_nulls_first() for c in order_by]).limit(n)
