"""From raw documents to the shards of a training corpus.

Every stage takes (spark, docs, tables_dir), works on all documents that the
stage before kept, and returns documents again; the last one adds each
document's shard and slot.  Results are written as Parquet between stages, so a
lost executor never repeats more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import numbered_within
from riskframe.llm.decontamination import contamination
from riskframe.llm.language import UNKNOWN, identify_languages, learn_filters
from riskframe.llm.mixing import mix_sources
from riskframe.llm.sharding import shard_documents
from riskframe.llm.simhash import near_duplicates
from riskframe.session import bounded_broadcast, checkpointed, output_path, read_table

# Texts with a smaller share of n-grams known from any language are no prose.
MIN_LANGUAGE_SCORE = 0.2


def told_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_key``: the id as text, or for documents without one a hash of their text."""
    return docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.xxhash64("text").cast("string"))))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents written in one of the languages that ``lang`` names; the rest go."""
    found = identify_languages(docs, learn_filters(docs))
    return found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Of repeated rows one stays.  Documents without an id are told apart by text.
    """
    copies = checkpointed(near_duplicates(docs).filter("doc_id != component_id").select(F.col("doc_id").cast("string").alias("_key")))
    return (told_apart(docs).join(bounded_broadcast(copies), "_key", "left_anti")
            .dropDuplicates(["_key"]).select(*docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no passage with the ``benchmark`` table."""
    keyed = told_apart(docs)
    found = contamination(keyed.select(F.col("_key").alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    hit = checkpointed(found.filter("n_hit > 0").select(F.col("doc_id").alias("_key")))
    return keyed.join(bounded_broadcast(hit), "_key", "left_anti").select(*docs.columns)


def order_by_mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The same documents, laid out so that reading the files in order mixes the sources at their weights."""
    places = mix_sources(docs).groupBy("doc_id").agg(F.min("position").alias("_position"))
    return (docs.join(places.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")))
            .repartitionByRange("_position").sortWithinPartitions("_position").select(*docs.columns))


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with ``shard`` and ``slot``.  Rows that repeat an id share a place.

    Slots follow the mixed order, so reading any shard slot by slot mixes the sources at their weights.
    """
    shards = shard_documents(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.min("shard").alias("shard"))
    order = mix_sources(docs).groupBy("doc_id").agg(F.min("position").alias("_position"))
    placed = checkpointed(shards.join(order, F.col("doc_id").eqNullSafe(F.col("_id"))).select("_id", "shard", "_position"))
    places = numbered_within(placed, "shard", "_id", "slot", order="_position")
    return docs.join(places, F.col("doc_id").eqNullSafe(F.col("_id"))).select(*docs.columns, places["shard"], places["slot"])


STAGES = [
    ("identify languages", keep_known_languages),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark passages", drop_contaminated),
    ("mix sources", order_by_mixture),
    ("assign shards", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Each run writes to a folder of its own.  A stage's documents are written over
    with an empty table once the next stage has read them.
    """
    folder = f"{output_path(spark, 'corpus', tables_dir)}/{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            spark.createDataFrame([], docs.schema).write.mode("overwrite").parquet(f"{folder}/{number - 1}")
    return docs
