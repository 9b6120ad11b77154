"""Streaming jobs over the statement feed, the score log and export lines.

Sources are Parquet files watched by Spark's file source: ``files`` is a file, a
folder, or a pattern of them, such as ``/data/score_log.parquet*``, which fits a
single file as well as a folder of part files and finds files added later.
Each function runs the stream until it has caught up with the files present,
then returns the table it maintains.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from riskframe.operators import statements as st
from riskframe.plans.metrics import usable
from riskframe.sources import export_lines
from riskframe.streaming.compacted import CompactedTable
from riskframe.streaming.sinks import (BATCH, batch_writer, read_appended, read_whole, run_until_caught_up, without_stored,
                                       without_stored_ids, write_batch, write_whole)

FILES_PER_TRIGGER = 64

LINE_SCHEMA = StructType().add("file_name", StringType()).add("line_no", LongType()).add("line", StringType())


def watch(spark: SparkSession, files: str, schema: StructType) -> DataFrame:
    """A stream of the rows of Parquet files landing under ``files``."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_TRIGGER).parquet(files)


def clean_statement_events(spark: SparkSession, files: str, out: str) -> DataFrame:
    """Stream the feed into a clean event table.

    One row per event: re-delivered events dropped, source normalised,
    ``lag_seconds`` added; events outside the six-month window go to a
    quarantine table instead.  Copies are found in the written table, so
    the stream keeps no state.  Returns the clean table.
    """
    classified = st.classify_events(watch(spark, files, spark.read.parquet(files).schema))
    schema = classified.schema

    def run(batch: DataFrame, batch_id: int) -> None:
        stored = read_appended(batch.sparkSession, f"{out}/events", schema, before=batch_id)
        # Clean and quarantined events are written in one pass, as two
        # status partitions of the same folder.
        write_batch(without_stored_ids(batch, stored, "event_id"), f"{out}/events", batch_id, partition_by="status")

    run_until_caught_up(classified.writeStream.foreachBatch(run), f"{out}/_checkpoint")
    table = read_appended(spark, f"{out}/events", schema)
    return table.where(F.col("status") == "clean").select(*st.CLEAN_EVENT_COLUMNS)


def statement_history(spark: SparkSession, files: str, out: str) -> DataFrame:
    """Stream the feed into an upserted wide history: each account's current
    six months.

    The current statements are kept in a compacted table (see
    ``current_statements``), so late and repeated events converge to the same
    history.  Out-of-window events are appended to a
    quarantine table, once each, by a second query over the same files.
    """
    current = current_statements(spark, files, f"{out}/statements")
    schema = spark.read.parquet(files).schema
    outside = watch(spark, files, schema).where(~st.in_window() | F.col("statement_month").isNull())

    def run(batch: DataFrame, batch_id: int) -> None:
        stored = read_appended(batch.sparkSession, f"{out}/quarantine", schema, before=batch_id)
        write_batch(without_stored_ids(batch, stored, "event_id"), f"{out}/quarantine", batch_id)

    run_until_caught_up(outside.writeStream.foreachBatch(run), f"{out}/_checkpoint_quarantine")
    return st.wide_history(current)


def current_statements(spark: SparkSession, files: str, out: str) -> DataFrame:
    """Stream the feed into a compacted table of the current statement of every
    account and month, then compact it.

    Returns ``(ID, statement_month, event_id, event_ts, pay_status, bill_amt,
    pay_amt)`` of the event with the greatest ``(event_ts, event_id)``.  The
    stream keeps no state, and reading takes as long after many runs as after one.
    """
    schema = spark.read.parquet(files).schema
    row = st.latest_struct()
    stored = StructType([schema["ID"], schema["statement_month"]]).add(
        "row", StructType([schema[c] for c in ("event_ts", "event_id", "pay_status", "bill_amt", "pay_amt")]))
    table = CompactedTable(spark, out, stored, ["ID", "statement_month"])
    events = watch(spark, files, schema).where(st.in_window()).select("ID", "statement_month", row.alias("row"))
    run_until_caught_up(events.writeStream.foreachBatch(table.add), f"{out}/_checkpoint")
    table.compact()
    return table.read().select("ID", "statement_month", *[F.col(f"row.{c}") for c in ("event_id", "event_ts", "pay_status", "bill_amt", "pay_amt")])


def score_confusion(spark: SparkSession, files: str, out: str) -> DataFrame:
    """Running confusion counts per model version as scores stream in.

    Only usable rows (label, prediction and a real score) are counted.  Every
    batch appends the scorings that are not stored yet and adds them
    to the counts of the batch before, so re-delivered scorings and repeated
    batches count once and the stream keeps no state.
    """
    keys = ["model_name", "model_version", "label", "prediction"]
    schema = spark.read.parquet(files).schema
    ready = usable(watch(spark, files, schema)).where(F.col("prediction").isNotNull()).select("score_id", *keys)
    counted = StructType([schema[k] for k in keys]).add("n", LongType())

    def run(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        stored = read_appended(session, f"{out}/scores", ready.schema, before=batch_id)
        write_batch(without_stored_ids(batch, stored, "score_id"), f"{out}/scores", batch_id)
        new = session.read.schema(ready.schema).parquet(f"{out}/scores/{BATCH}={batch_id}").withColumn("n", F.lit(1).cast("bigint"))
        before = read_whole(session, f"{out}/counts", counted, batch_id - 1)
        totals = before.unionByName(new.drop("score_id")).groupBy(*keys).agg(F.sum("n").alias("n"))
        write_whole(totals, f"{out}/counts", batch_id)

    run_until_caught_up(ready.writeStream.foreachBatch(run), f"{out}/_checkpoint")
    return read_whole(spark, f"{out}/counts", counted)


def ingest_exports(spark: SparkSession, files: str, out: str, account_schema: StructType) -> DataFrame:
    """Parse export lines as their files land.

    Lines are parsed independently (no state) and appended in one table
    where good rows have a NULL ``reason`` and quarantined lines keep their
    text and a reason.  The file
    source remembers processed files, so a restart skips them; reading the
    table keeps one row per ``(file_name, line_no)``, so a re-delivered file
    adds nothing.
    """
    lines = watch(spark, files, LINE_SCHEMA)

    parsed = export_lines.parse_lines(lines, account_schema)
    run_until_caught_up(
        parsed.writeStream.foreachBatch(batch_writer(lambda b: {f"{out}/lines": b})),
        f"{out}/_checkpoint")
    schema = export_lines.parse_lines(spark.createDataFrame([], LINE_SCHEMA), account_schema).schema
    table = read_appended(spark, f"{out}/lines", schema).dropDuplicates(["file_name", "line_no"])
    good, _ = export_lines.split_parsed(table, account_schema)
    return good


def score_exports(spark: SparkSession, files: str, out: str, account_schema: StructType,
                  score: Callable[[DataFrame], DataFrame], score_schema: StructType) -> DataFrame:
    """Score accounts as their export files land.

    Every batch first appends its parsed lines, good ones and quarantined
    ones with a reason, and then the ``score`` of the good lines.  Lines
    already stored are skipped, so a file delivered again adds nothing.  A batch
    stopped at any point is repeated and replaces what it wrote, so nothing
    is lost or doubled.  Returns the score table.
    """
    parsed = export_lines.parse_lines(watch(spark, files, LINE_SCHEMA), account_schema)
    schema = parsed.schema

    def run(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        stored = read_appended(session, f"{out}/lines", schema, before=batch_id)
        write_batch(without_stored(batch, stored, "file_name", ["file_name", "line_no"]), f"{out}/lines", batch_id)
        written = session.read.schema(schema).parquet(f"{out}/lines/{BATCH}={batch_id}")
        good, _ = export_lines.split_parsed(written, account_schema)
        write_batch(score(good), f"{out}/scores", batch_id)

    run_until_caught_up(parsed.writeStream.foreachBatch(run), f"{out}/_checkpoint")
    return read_appended(spark, f"{out}/scores", score_schema)
