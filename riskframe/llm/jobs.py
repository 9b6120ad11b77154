"""Corpus jobs over a folder of tables: ``job(spark, tables_dir) -> DataFrame``.

They apply the operators of this package to the whole ``documents``, ``pages``
or ``embeddings`` table and reduce texts, spans and item lists to counts and digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.decontamination import contamination
from riskframe.llm.extraction import extract_main_text
from riskframe.llm.language import identify_languages, learn_filters
from riskframe.llm.line_quality import COUNTS, quality_report
from riskframe.llm.mixing import mix_sources
from riskframe.llm.neighbours import nearest_neighbours
from riskframe.llm.personal_data import KINDS, personal_data
from riskframe.llm.sharding import shard_documents
from riskframe.llm.simhash import near_duplicates
from riskframe.llm.url_rules import judge_urls
from riskframe.session import read_table

URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]

# Kinds of personal data that plain patterns define; the others are found by cues.
PATTERN_KINDS = KINDS[:4]

HELD_OUT_FOLDS = 5

# One vector in so many is searched.
SEARCHED_VECTORS = 20


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL, with the rule or template that decides."""
    return judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document; the shards' counts are at most one apart."""
    placed = shard_documents(read_table(spark, tables_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in a passage of a benchmark item."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document.

    A fifth of the documents, by a checksum of their ids, is held out from
    learning and shows the accuracy on unseen texts.
    """
    docs = read_table(spark, tables_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS
    filters = learn_filters(docs.filter(fold != 0))
    return identify_languages(docs.select("doc_id", "text"), filters).select(
        "doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, without its host's template."""
    found = extract_main_text(read_table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the pattern kinds and all spans."""
    found = personal_data(read_table(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[F.size(of(k)).cast("bigint").alias(f"n_{k}") for k in PATTERN_KINDS],
                        F.sha2(listed(of(*PATTERN_KINDS)), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document when sources are interleaved at tempered weights."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts and verdict of every document."""
    report = quality_report(read_table(spark, tables_dir, "documents"))
    return report.select("doc_id", *COUNTS, "base_failed", "kept")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors.filter(F.col("vec_id") % SEARCHED_VECTORS == 0), vectors)
