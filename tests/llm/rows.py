"""Small tables for the corpus tests; all texts are made up."""

from __future__ import annotations

import random

WORDS = [f"{a}{b}{c}" for a in ("ra", "mo", "ti", "Su", "ké") for b in ("lo", "ven", "x1") for c in ("", "r", "mi")]


def prose(seed: int, words: int, vocabulary: list[str] = WORDS) -> str:
    """Repeatable words with punctuation and line breaks."""
    draw = random.Random(seed)
    return "".join(draw.choice(vocabulary) + draw.choice([" ", " ", " ", ", ", ".\n", "  "]) for _ in range(words))


def odd_texts() -> list[str | None]:
    """NULL, empty, blank, symbols only, one word, other scripts, control characters, repeated lines and a long text."""
    return [None, "", "   \n\t ", "### ... !!!", "word", "Ωμέγα ελλάδα 世界  next", "a\x00b\x1cc\x85d",
            "same line\n" * 60, prose(1, 30_000), "A-B_C d'E 12.5 É é"]


def documents(spark, texts, extra: bool = True):
    """``doc_id``, ``text``, ``source`` and, with ``extra``, columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 7 == 3 else f"s{i % 3}", "x", 1, 2, 3) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string, host string, n bigint, shard int, key int")
    return df if extra else df.select("doc_id", "text", "source")
