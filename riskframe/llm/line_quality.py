"""Quality rules: repetition inside documents and lines repeated across them.

Lines are compared after lower-casing, with digits and white space levelled.  A
line that stands in more than a set number of a host's documents is
boilerplate; documents that keep too little besides boilerplate are rejected.
Documents with equal texts count once, so a text is not taken for boilerplate
because it was crawled often.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import bounded_broadcast, checkpointed

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW = 3
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"

# A line is boilerplate beyond this many different documents of a host.
LINE_DOCUMENTS = 20

# A document is depleted if fewer words than this share are left.
KEPT_SHARE = 0.3

DIGITS = re.compile(rb"[0-9]+")


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of WINDOW words that occur at least twice."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    keys = ids[:n]
    for i in range(1, WINDOW):
        keys = keys * len(numbers) + ids[i:i + n]
        if i < WINDOW - 1 and len(numbers) > 2_000_000:  # the next product might not fit into 64 bits
            keys = np.unique(keys, return_inverse=True)[1]
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(n, bool)
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    inside = np.zeros(len(words), bool)
    for i in range(WINDOW):
        inside[i:i + n] |= twice
    return int(np.count_nonzero(inside))


def line_key(line: bytes) -> int:
    """Hash of a line without regard to case, numbers and white space."""
    return xxhash.xxh64_intdigest(DIGITS.sub(b"0", b" ".join(line.lower().split())))


def describe(text: str | None) -> tuple:
    """Counts and hash of one text, and the key, words and place of each of its lines with a word."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    seen, repeated, lines, sizes, places = set(), 0, [], [], []
    for place, line in enumerate(raw.split(b"\n")):
        if n := len(line.split()):
            repeated += line in seen
            seen.add(line)
            lines.append(line)
            sizes.append(n)
            places.append(place)
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), repeated,
            repeated_words(words), xxhash.xxh64_intdigest(raw) - (1 << 63),
            np.array([*map(line_key, lines)], np.uint64).view(np.int64), sizes, places)


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, the counts and hash of each text and its lines' keys, words and places."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [describe(text) for text in batch["text"]]
            found = pd.DataFrame(rows, columns=[*COUNTS, "content", "keys", "sizes", "places"])
            yield pd.concat([batch[["doc_id", "source"]].reset_index(drop=True), found], axis=1)

    kinds = {f.name: f.dataType.simpleString() for f in docs.select("doc_id", "source").schema}
    return docs.select("doc_id", "source", "text").mapInPandas(
        run, f"doc_id {kinds['doc_id']}, source {kinds['source']}, " + ", ".join(f"{c} bigint" for c in [*COUNTS, "content"])
        + ", keys array<bigint>, sizes array<int>, places array<int>")


def quality_report(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every document.

    Reads ``doc_id``, ``source`` (the host) and ``text``; other columns are
    ignored.  Returns the counts, ``base_failed`` (under MIN_WORDS words, or more
    than MAX_REPEATED_PERCENT per cent of them in repeated windows),
    ``boilerplate`` (places of lines to remove, from 0), ``n_left`` (words in the
    other lines) and ``kept``.  A NULL text counts as empty and fails; a NULL
    source is a host of its own.  Rows with equal texts are judged one by one and
    count as one document for line frequencies.  An empty table gives no rows.
    """
    host = F.coalesce(F.concat(F.lit("host:"), F.col("source")), F.lit("no host"))
    row = F.monotonically_increasing_id()
    facts = checkpointed(text_statistics(docs).withColumn("host", host).withColumn("row", row))
    lines = facts.select("host", "content", F.explode("keys").alias("key")).distinct()
    common = (lines.groupBy("host", "key").agg(F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") > LINE_DOCUMENTS).select("host", "key"))
    placed = facts.select("row", "host", F.explode(F.arrays_zip("keys", "sizes", "places")).alias("line")).select(
        "row", "host", F.col("line.keys").alias("key"), F.col("line.sizes").alias("size"), F.col("line.places").alias("place"))
    removed = placed.join(bounded_broadcast(checkpointed(common)), ["host", "key"]).groupBy("row").agg(
        F.sum("size").alias("removed"), F.sort_array(F.collect_list("place")).alias("boilerplate"))
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (facts.join(removed, "row", "left")
            .select("doc_id", "source", *COUNTS, failed.alias("base_failed"),
                    F.coalesce("boilerplate", F.array().cast("array<int>")).alias("boilerplate"),
                    left.alias("n_left"), (~failed & (left >= KEPT_SHARE * F.col("n_words"))).alias("kept")))


def remove_boilerplate(docs: DataFrame, report: DataFrame) -> DataFrame:
    """The kept documents, all columns, with boilerplate lines taken out of ``text``.

    ``report`` is ``quality_report`` of ``docs``, whose ids must be distinct.
    """
    lines = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("boilerplate", i))
    chosen = report.filter("kept").select("doc_id", "boilerplate")
    return docs.join(chosen, "doc_id").withColumn("text", F.array_join(lines, "\n")).select(*docs.columns)
