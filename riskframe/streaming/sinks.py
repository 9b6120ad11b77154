"""Idempotent micro-batch sinks and readers for the tables they build."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from riskframe.session import bounded_broadcast

BATCH = "batch_id"


def write_batch(df: DataFrame, folder: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write one micro-batch to ``folder/batch_id=<id>``, replacing it if the
    batch is replayed."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{folder}/{BATCH}={batch_id}")


def batch_writer(outputs: Callable[[DataFrame], dict[str, DataFrame]]):
    """A ``foreachBatch`` function writing each named output of a batch."""
    def run(batch: DataFrame, batch_id: int) -> None:
        for folder, frame in outputs(batch).items():
            write_batch(frame, folder, batch_id)
    return run


def _written(read: Callable[[], DataFrame]) -> DataFrame | None:
    """The table, or None before its first batch; any other failure is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_appended(spark: SparkSession, folder: str, schema: StructType, before: int | None = None,
                  after: int | None = None) -> DataFrame:
    """All batches of an append-only table, or those ``before`` or ``after`` one, without the batch column."""
    full = StructType(list(schema.fields)).add(BATCH, LongType())
    df = _written(lambda: spark.read.schema(full).option("basePath", folder).parquet(folder))
    if df is None:
        return spark.createDataFrame([], schema)
    if before is not None:
        df = df.where(F.col(BATCH) < before)
    if after is not None:
        df = df.where(F.col(BATCH) > after)
    return df.select(*[f.name for f in schema.fields])


def without_stored(batch: DataFrame, stored: DataFrame, part: str, key: Sequence[str]) -> DataFrame:
    """Rows of a micro-batch whose ``key`` the stored table doesn't hold yet, once each.

    Copies are found in the table itself, so no state has to remember every
    key.  Only stored rows that share a ``part`` (one column of the key,
    such as a file name) with the batch are compared.
    """
    parts = bounded_broadcast(batch.select(part).distinct())
    return batch.dropDuplicates(key).join(stored.join(parts, part, "left_semi").select(*key), list(key), "left_anti")


def without_stored_ids(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Rows of a micro-batch whose numeric ``key`` the stored table doesn't hold yet, once each.

    Only the stored keys between the batch's smallest and greatest are read.  Ids
    mostly grow with time, so Parquet statistics skip the older files.
    """
    ends = batch.agg(F.min(key).alias("low"), F.max(key).alias("high")).first()
    known = stored.where(F.col(key).between(ends["low"], ends["high"]) | F.col(key).isNull()).select(F.col(key).alias("_known"))
    return batch.dropDuplicates([key]).join(known, F.col(key).eqNullSafe(F.col("_known")), "left_anti")


# Tables that every batch writes whole take turns between this many folders.
WHOLE_FOLDERS = 2


def write_whole(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write a small table as it stands after a micro-batch; the one before it stays readable."""
    write_batch(df.withColumn("batch", F.lit(batch_id).cast("bigint")), folder, batch_id % WHOLE_FOLDERS)


def read_whole(spark: SparkSession, folder: str, schema: StructType, batch_id: int | None = None) -> DataFrame:
    """The table as ``write_whole`` left it after ``batch_id``, or after the last batch."""
    listed = StructType([*schema.fields]).add("batch", LongType())
    if batch_id is None:
        batch_id = read_appended(spark, folder, listed).agg(F.max("batch")).first()[0]
    found = None if batch_id is None else _written(
        lambda: spark.read.schema(listed).parquet(f"{folder}/{BATCH}={batch_id % WHOLE_FOLDERS}"))
    if found is None:
        return spark.createDataFrame([], schema)
    return found.where(F.col("batch") == batch_id).drop("batch")


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
