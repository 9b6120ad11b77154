"""Periodic runs against a comparison of all periods at all places."""

from __future__ import annotations

import random

import numpy as np

from riskframe.llm.periodic import SquareCatcher, periodic_runs, split_words, word_runs
from tests.llm.rows import documents, odd_texts


def plain_runs(words):
    """Every stretch of at least 6 words and 4 periods, by its smallest period."""
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            stretch = words[start:end]
            if end - start >= max(6, 4 * period) and not any(stretch[q:] == stretch[:-q] for q in range(1, period)):
                found.append((start, end - start, period))
            start = max(start + 1, end - period + 1) if end > start + period else start + 1
    return sorted(set(found))


def repetitive(draw):
    """Few different words, with stretches that repeat and some of their words changed."""
    n, kinds = draw.randrange(90), draw.choice([1, 2, 2, 3, 5])
    words = [draw.randrange(kinds) for _ in range(n)]
    for _ in range(draw.randrange(3) if n > 8 else 0):
        start = draw.randrange(n)
        period = draw.randrange(1, (n - start) // 4 + 2)
        words[start:] = [words[start + i % period] for i in range(n - start)]
        for _ in range(draw.randrange(3)):
            words[draw.randrange(n)] = draw.randrange(kinds)
    return words


def test_runs_equal_a_comparison_of_all_periods():
    draw = random.Random(5)
    for _ in range(1500):
        words = repetitive(draw)
        assert word_runs([b"%d" % w for w in words]) == plain_runs(words), words


def test_appending_piece_by_piece_finds_the_same_runs():
    draw = random.Random(6)
    for _ in range(500):
        words, catcher, at = repetitive(draw), SquareCatcher(), 0
        while at < len(words):
            step = draw.choice([1, 2, 7, 20])
            catcher.append(np.array(words[at:at + step]))
            at += step
            assert catcher.runs() == plain_runs(words[:at])


def test_long_repetitive_texts():
    assert word_runs([b"a"] * 300_000) == [(0, 300_000, 1)]
    blocks = ([b"a"] * 500 + [b"b"]) * 400
    assert word_runs(blocks) == sorted([(0, len(blocks), 501)] + [(501 * i, 500, 1) for i in range(400)])


def test_documents(spark):
    texts = [*odd_texts(), "one two " * 5 + "three", "x y " * 6, "same"]
    rows = documents(spark, texts)
    found = {r["doc_id"]: r for r in periodic_runs(rows.unionByName(rows.filter("doc_id = 3"))).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = split_words(text)
        want = plain_runs(words) if len(words) < 1000 else []
        assert [tuple(r) for r in found[i]["runs"]] == want
        kept = [w for j, w in enumerate(words) if not any(s + p <= j < s + n for s, n, p in want)]
        assert found[i]["collapsed"] == b" ".join(kept).decode()
    assert found[len(odd_texts())]["collapsed"] == "one two three"
    assert periodic_runs(rows.filter("doc_id < 0")).count() == 0
