"""Benchmark passages against a plain search for every window."""

from __future__ import annotations

import re

import pytest

from riskframe.llm import decontamination
from riskframe.llm.decontamination import contamination
from riskframe.llm.jobs import benchmark_contamination
from tests.llm.rows import documents, odd_texts, prose


def words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def searched(docs, items):
    """n_words, n_hit and item ids by looking up every window of every item."""
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(len(w) - 10, 0) + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    found = {}
    for doc, text in docs:
        w, hit, ids = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if items_here := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    ids |= items_here
        found[doc] = (len(w), len(hit), sorted(ids))
    return found


def result(df):
    return {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in df.collect()}


@pytest.mark.parametrize("broadcast_rows", [100_000, 0])
def test_made_up_passages(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(decontamination, "bounded_broadcast",
                        lambda df: __import__("riskframe.session", fromlist=["x"]).bounded_broadcast(df, broadcast_rows))
    passage = prose(50, 40)
    cut = passage.split()
    items = [(1, passage), (2, prose(51, 12)), (3, "ti x9 ra"), (4, "lone"), (5, None), (6, "..."), (7, "la la la " * 8), (8, prose(52, 7))]
    texts = odd_texts() + [
        passage, " ".join(cut[3:13]), " ".join(cut[3:12]), prose(60, 30) + " ".join(cut[5:20]) + " " + prose(61, 30),
        prose(51, 12).upper(), "so TI x9, ra! and lone", "la " * 50, " ".join(cut[:12]) + " zz " + " ".join(cut[12:]),
        prose(62, 5) + prose(52, 7), passage + passage]
    rows = [(i, t) for i, t in enumerate(texts)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    assert result(contamination(documents(spark, texts), benchmark)) == searched(rows, items)


def test_tables(spark, medium_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{medium_dir}/benchmark.parquet").select("item_id", "text").collect()]
    expected = searched(docs, items)
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"]) for r in benchmark_contamination(spark, medium_dir).collect()}
    assert found == {d: (n, h, len(i)) for d, (n, h, i) in expected.items()}
    assert any(h for _, h, _ in found.values())


def test_empty_tables(spark):
    docs, items = documents(spark, ["some text"]), spark.createDataFrame([], "item_id bigint, text string")
    assert result(contamination(docs, items)) == {0: (2, 0, [])}
    assert contamination(docs.limit(0), items).count() == 0


def test_long_repetitive_texts(spark):
    """Texts of one phrase over and over share every place with each other, yet are compared in time."""
    docs = spark.createDataFrame([(1, "a " * 100_000), (2, "b c b " * 20_000), (3, "c " * 9)], "doc_id bigint, text string")
    items = spark.createDataFrame([("x", "a " * 10_000), ("y", "b c b " * 2_000)], "item_id string, text string")
    found = {r["doc_id"]: tuple(r)[1:] for r in contamination(docs, items).collect()}
    assert found == {1: (100_000, 100_000, ["x"]), 2: (60_000, 60_000, ["y"]), 3: (9, 0, [])}
