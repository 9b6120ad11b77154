"""A streamed table that stays fast to read: one snapshot plus the changes since.

Every micro-batch adds its best row per key to a list of changes.  Compaction folds
all changes into a new snapshot while readers and the stream go on.  What
readers see is decided by the last line of a small log, which is written when a
snapshot is complete: before that they see the old snapshot and all changes,
after it the new one and the changes that it lacks.  A compaction stopped
at any point leaves the old state, and the next one starts anew.

Of two rows with a key the greater ``row`` stays, so rows that are repeated,
late or folded in twice change nothing.

Space is freed by writing over it: snapshots take turns between two folders
and changes between three, so a reader may finish with the snapshot before the current one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from riskframe.streaming.sinks import BATCH, read_appended, write_batch

SNAPSHOT_FOLDERS, CHANGE_FOLDERS = 2, 3

LOG = StructType([StructField("generation", LongType()), StructField("last_batch", LongType())])


@dataclass
class CompactedTable:
    """One row per key under ``folder``: ``keys`` and ``row``, a struct led by what decides between two rows."""

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]

    def _best(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(F.max("row").alias("row"))

    def _state(self) -> tuple[int, int]:
        """Number of the current snapshot, 0 if there is none, and the last batch in it."""
        last = read_appended(self.spark, f"{self.folder}/log", LOG).agg(F.max(F.struct(*LOG.names)).alias("s")).first()["s"]
        return (last["generation"], last["last_batch"]) if last else (0, -1)

    def _changes(self, after: int) -> DataFrame:
        """Changes of the batches ``after`` one, with their batch."""
        listed = StructType([*self.schema.fields, StructField("batch", LongType())])
        found = [read_appended(self.spark, f"{self.folder}/changes/{i}", listed, after=after) for i in range(CHANGE_FOLDERS)]
        return found[0].unionByName(found[1]).unionByName(found[2])

    def _snapshot(self, generation: int) -> DataFrame:
        if not generation:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/snapshots/{generation % SNAPSHOT_FOLDERS}")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Add a micro-batch of ``keys`` and ``row``; a repeated batch replaces or repeats itself."""
        generation, _ = self._state()
        write_batch(self._best(batch).withColumn("batch", F.lit(batch_id).cast("bigint")),
                    f"{self.folder}/changes/{generation % CHANGE_FOLDERS}", batch_id)

    def read(self) -> DataFrame:
        """The current rows."""
        generation, last = self._state()
        return self._best(self._snapshot(generation).unionByName(self._changes(last).drop("batch")))

    def compact(self) -> None:
        """Fold the snapshot and the changes since into a new snapshot."""
        generation, last = self._state()
        changes = self._changes(last)
        newest = changes.agg(F.max("batch")).first()[0]
        if newest is None:
            return
        following = generation + 1
        # Batches that land from here on stay changes.
        folded = self._snapshot(generation).unionByName(changes.where(F.col("batch") <= newest).drop("batch"))
        self._best(folded).write.mode("overwrite").parquet(f"{self.folder}/snapshots/{following % SNAPSHOT_FOLDERS}")
        state = self.spark.createDataFrame([(following, newest)], LOG)
        write_batch(state, f"{self.folder}/log", following)
        # The stream left this folder one snapshot ago, so all its changes are in the new one.
        unused = self.spark.createDataFrame([], StructType([*self.schema.fields, StructField(BATCH, LongType())]))
        unused.write.mode("overwrite").partitionBy(BATCH).parquet(f"{self.folder}/changes/{(following + 1) % CHANGE_FOLDERS}")
