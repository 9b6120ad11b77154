"""Stages on documents without ids, and the storage that a whole run leaves."""

from __future__ import annotations

import tempfile

import corpus_pipeline
from riskframe.session import output_path, read_table
from tests.llm.rows import prose


def test_documents_without_ids_are_told_apart(spark):
    tables, passage = tempfile.mkdtemp(prefix="tables-"), prose(3, 40)
    spark.createDataFrame([("x", passage)], "item_id string, text string").write.parquet(f"{tables}/benchmark.parquet")
    rows = [(None, f"before {passage}"), (None, prose(4, 60)), (None, None), (1, passage), (2, prose(5, 60))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, tables).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[1], rows[2], rows[4]]))


def test_only_the_last_stage_is_stored(spark, small_dir):
    found = corpus_pipeline.run(spark, small_dir)
    assert 0 < found.count() <= read_table(spark, small_dir, "documents").count()
    folder = found.inputFiles()[0].rpartition("/")[0].rpartition("/")[0]
    assert output_path(spark, "corpus", small_dir) in folder
    sizes = [spark.read.parquet(f"{folder}/{i}").count() for i in range(len(corpus_pipeline.STAGES))]
    assert sizes == [0] * 4 + [found.count()]
