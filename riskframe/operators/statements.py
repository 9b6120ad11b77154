"""Statement-feed operators.

The feed delivers one event per account statement; a later ``event_ts`` for
the same account and month is a correction, and events may be re-delivered,
late, or outside the six-month window.  Whatever the arrival order, the
current statement of an ``(ID, month)`` is the event with the greatest
``(event_ts, event_id)``.  A maximum is idempotent and order-free, so
re-delivered and late events cannot change it, and it is computed with
map-side partial aggregation: an account replayed millions of times is
reduced on every partition before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.asof import latest_known
from riskframe.schema import MONTH_COLUMNS, STATEMENT_MONTHS, WINDOW_END, WINDOW_START

_VALUES = ["pay_status", "bill_amt", "pay_amt"]


def in_window(month: str | Column = "statement_month") -> Column:
    m = F.col(month) if isinstance(month, str) else month
    return m.between(F.lit(WINDOW_START), F.lit(WINDOW_END))


def normalise_source(column: str = "source") -> Column:
    """Producing system trimmed of spaces and lower-cased."""
    return F.lower(F.trim(F.col(column)))


def lag_seconds(ingest: str = "ingest_ts", event: str = "event_ts") -> Column:
    """Whole seconds from production to landing, rounded toward minus infinity."""
    micros = F.unix_micros(F.col(ingest)) - F.unix_micros(F.col(event))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def lag_exact_seconds(ingest: str = "ingest_ts", event: str = "event_ts") -> Column:
    """Seconds from production to landing, with the fraction kept."""
    micros = F.unix_micros(F.col(ingest)) - F.unix_micros(F.col(event))
    return (micros / F.lit(1_000_000.0)).cast("double")


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id: re-delivered copies are identical rows."""
    return events.dropDuplicates(["event_id"])


def latest_struct() -> Column:
    """An event's values behind what decides between two events of a month."""
    return F.struct("event_ts", "event_id", *_VALUES)


def current_statements(events: DataFrame) -> DataFrame:
    """Winning event per ``(ID, statement_month)`` inside the window.

    Returns ``(ID, statement_month, pay_status, bill_amt, pay_amt)``.
    """
    win = (events.where(in_window())
           .groupBy("ID", "statement_month")
           .agg(F.max(latest_struct()).alias("_w")))
    return win.select("ID", "statement_month", *[F.col(f"_w.{v}").alias(v) for v in _VALUES])


def wide_history(events: DataFrame) -> DataFrame:
    """Current six months of each account as one wide row.

    ``(ID, PAY_0..PAY_6, BILL_AMT1..6, PAY_AMT1..6)``; months without a counted
    event are NULL.  One grouped aggregate with a conditional maximum per
    month, combined map-side.
    """
    ev = events.where(in_window())
    aggs = [F.max(F.when(F.col("statement_month") == F.lit(month), latest_struct())).alias(f"_m{i}")
            for i, (month, *_cols) in enumerate(MONTH_COLUMNS)]
    return ev.groupBy("ID").agg(*aggs).select("ID", *wide_columns_from_months())


def wide_columns_from_months(prefix: str = "_m") -> list[Column]:
    pays, bills, paid = [], [], []
    for i, (_month, pay, bill, amt) in enumerate(MONTH_COLUMNS):
        pays.append(F.col(f"{prefix}{i}.pay_status").cast("int").alias(pay))
        bills.append(F.col(f"{prefix}{i}.bill_amt").cast("int").alias(bill))
        paid.append(F.col(f"{prefix}{i}.pay_amt").cast("int").alias(amt))
    return pays + bills + paid


def history_at_scoring(scorings: DataFrame, events: DataFrame) -> DataFrame:
    """``scorings`` with the six months of statements known when each was made.

    An event is known from ``ingest_ts`` on.  Of the known events of a month
    the one with the greatest ``(event_ts, event_id)`` counts, so events that
    land after a scoring never change its row.
    """
    months = {f"_m{i}": F.when(F.col("statement_month") == F.lit(month), latest_struct())
              for i, (month, *_cols) in enumerate(MONTH_COLUMNS)}
    known = latest_known(scorings, events.where(in_window()), "ID", "scored_at", "ingest_ts", months)
    return known.select(*scorings.columns, *wide_columns_from_months())


def merge_into_accounts(accounts: DataFrame, quarantined_ids: DataFrame, events: DataFrame,
                        columns: list[str]) -> DataFrame:
    """Upsert current statements into one-row-per-ID accounts.

    ``accounts`` holds one row per clean ID; IDs in ``quarantined_ids`` are
    dropped from both sides.  For each month with a winning event, its three
    columns take the event's values (NULL included); otherwise the account's
    values stay.  Feed-only IDs are inserted with NULL elsewhere.  Both sides
    are one row per ID, so the full outer join is evenly keyed.
    """
    ev = events.where(in_window())
    aggs = [F.max(F.when(F.col("statement_month") == F.lit(month), latest_struct())).alias(f"_m{i}")
            for i, (month, *_cols) in enumerate(MONTH_COLUMNS)]
    feed = (ev.groupBy("ID").agg(*aggs)
            .join(quarantined_ids, "ID", "left_anti"))
    merged = accounts.alias("a").join(feed.alias("f"), "ID", "full_outer")
    out = {}
    month_of = {}
    for i, (_m, pay, bill, amt) in enumerate(MONTH_COLUMNS):
        month_of[pay] = (i, "pay_status")
        month_of[bill] = (i, "bill_amt")
        month_of[amt] = (i, "pay_amt")
    types = {f.name: f.dataType for f in accounts.schema.fields}
    for c in columns:
        if c == "ID":
            out[c] = F.col("ID")
        elif c in month_of:
            i, field = month_of[c]
            out[c] = F.when(F.col(f"f._m{i}").isNotNull(), F.col(f"f._m{i}.{field}")) \
                .otherwise(F.col(f"a.{c}")).cast(types[c])
        else:
            out[c] = F.col(f"a.{c}")
    return merged.select(*[e.alias(c) for c, e in out.items()])


# Account months compared by one task, about: every difference is held in memory to tell repeats.
MONTHS_PER_TASK = 500_000


def reconcile(account_versions: DataFrame, current: DataFrame, n_rows: int) -> DataFrame:
    """Month values where an account row disagrees with the feed's current
    statement: ``(ID, statement_month, field, account_value, feed_value)``.

    NULL equals NULL; NULL against a value is a difference.  ``n_rows`` is about the number of months on the
    larger side; the number of tasks follows it, so a task's memory does not grow with the tables.
    """
    from riskframe.operators.accounts import history_to_long

    keys = ["ID", "statement_month"]
    tasks = max(1, -(-n_rows // MONTHS_PER_TASK))
    long = history_to_long(account_versions).repartition(tasks, *keys)
    joined = long.alias("a").join(current.repartition(tasks, *keys).alias("f"), keys, "inner")
    diffs = joined.select(
        "ID", "statement_month",
        F.inline(F.array(*[
            F.struct(F.lit(v).alias("field"),
                     F.col(f"a.{v}").cast("int").alias("account_value"),
                     F.col(f"f.{v}").cast("int").alias("feed_value"))
            for v in _VALUES
        ])),
    )
    return (diffs.where(~F.col("account_value").eqNullSafe(F.col("feed_value")))
            .distinct())


def missing_statements(account_ids: DataFrame, events: DataFrame) -> DataFrame:
    """Account-months of the window with no delivered event at all.

    Both sides are reduced to distinct keys first (map-side), so a replayed
    account shuffles one row per month, not one per replay.
    """
    months = F.array(*[F.lit(m) for m in sorted(STATEMENT_MONTHS)])
    expected = account_ids.distinct().select("ID", F.explode(months).alias("statement_month"))
    delivered = events.where(in_window()).select("ID", "statement_month").distinct()
    return expected.join(delivered, ["ID", "statement_month"], "left_anti")


def busiest_accounts(events: DataFrame, k: int = 10) -> DataFrame:
    """Accounts with the most distinct events: ``(rank, ID, n_events, n_months)``.

    Distinct counts are planned as an aggregate keyed by ``(ID, value)`` before
    the per-ID merge, so a replay-storm account is spread over many tasks.
    """
    from pyspark.sql import Window

    counts = events.groupBy("ID").agg(
        F.count_distinct("event_id").cast("bigint").alias("n_events"),
        F.count_distinct("statement_month").cast("bigint").alias("n_months"),
    )
    top = counts.orderBy(F.col("n_events").desc(), F.col("ID").asc()).limit(k)
    # Ranking runs over the k rows kept by the per-partition top-k.
    order = Window.orderBy(F.col("n_events").desc(), F.col("ID").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "ID", "n_events", "n_months")


def status_violations(events: DataFrame, documented_codes: DataFrame) -> DataFrame:
    """Undocumented repayment-status codes per statement month.

    ``documented_codes`` has one column ``code``.  Rows with documented or
    NULL statuses are dropped before deduplication, so only the rare
    violating events are shuffled.
    """
    candidates = (events.where(F.col("pay_status").isNotNull())
                  .join(documented_codes.withColumnRenamed("code", "pay_status"),
                        "pay_status", "left_anti"))
    return (distinct_events(candidates)
            .groupBy("statement_month", F.col("pay_status").alias("value"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
            .select("statement_month", F.col("value").cast("int").alias("value"), "n"))


def lag_quantiles(events: DataFrame, probabilities=(0.25, 0.5, 0.75), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of arrival delay per normalised source.

    ``(source, n, p25, p50, p75)``.  Quantile summaries merge map-side, so the
    dominant source is summarised on every partition, not in one task.
    """
    ev = distinct_events(events).select(normalise_source().alias("source"),
                                        lag_exact_seconds().alias("lag"))
    labels = [f"p{round(p * 100)}" for p in probabilities]
    agg = ev.groupBy("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("lag", list(probabilities), accuracy).alias("_q"),
    )
    return agg.select("source", "n", *[F.col("_q")[i].cast("double").alias(lab)
                                       for i, lab in enumerate(labels)])


CLEAN_EVENT_COLUMNS = ["event_id", "ID", "statement_month", "pay_status", "bill_amt", "pay_amt",
                       "source", "event_ts", "ingest_ts", "lag_seconds"]


def classify_events(events: DataFrame) -> DataFrame:
    """Every event with its source normalised, ``lag_seconds`` added, the
    delivered source kept as ``raw_source`` and ``status`` 'clean' for events
    inside the six-month window or 'quarantine' otherwise.  Works on batch and
    streaming frames; deduplication is left to the caller."""
    status = F.when(in_window(), F.lit("clean")).otherwise(F.lit("quarantine"))
    return events.select(
        "event_id", "ID", "statement_month", "pay_status", "bill_amt", "pay_amt",
        normalise_source().alias("source"), "event_ts", "ingest_ts",
        lag_seconds().alias("lag_seconds"), F.col("source").alias("raw_source"),
        status.alias("status"))


def clean_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)`` events: see :func:`classify_events`."""
    c = classify_events(events)
    clean = c.where(F.col("status") == "clean").select(*CLEAN_EVENT_COLUMNS)
    quarantined = c.where(F.col("status") == "quarantine").select(
        *[F.col("raw_source").alias("source") if x == "source" else F.col(x)
          for x in events.columns])
    return clean, quarantined
