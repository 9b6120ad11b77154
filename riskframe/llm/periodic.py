"""Find periodic runs of words and collapse them to one period.

A run is a stretch of words that repeats itself at least four times over, such
as a line that a template or a broken crawler printed again and again.  The
search is online: words are appended to a text, and every completed block of
2, 4, 8, ... words becomes a catcher that waits for its own copy one to two
block lengths later.  An appended word completes one suffix of each length, and
only the catcher due at that place has to be compared with it.  Two catches in
a row at one distance make a square, and squares of one period merge into a run,
which grows as long as the next words repeat.  Finding all runs of n words takes
on the order of n log n comparisons, also in texts of one repeated word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

MIN_LENGTH = 6  # words in a run
MIN_PERIODS = 4  # repetitions in a run

RUN = "struct<start: bigint, length: bigint, period: bigint>"

# Odd 64-bit multipliers that mix the prints of two half blocks.
MIX_LEFT, MIX_BOTH = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class SquareCatcher:
    """Runs of a growing sequence of word numbers."""

    def __init__(self) -> None:
        self.words = np.empty(0, np.uint64)
        # By level: the prints of windows of 2 ** level words, and where the first of them starts.
        self.prints: list[tuple[np.ndarray, int]] = [(self.words, 0)]
        self.found: list[list[int]] = []  # [start, end, period]

    def append(self, words: np.ndarray) -> None:
        """Add words to the end and catch the squares that they complete."""
        before = len(self.words)
        self.words = np.concatenate([self.words, words.astype(np.uint64)])
        for run in self.found:
            if run[1] == before:
                run[1] = self._forward(before, run[2])
        level = 0
        while MIN_PERIODS << level <= len(self.words):
            self._print(level)
            self._catch(level, before)
            level += 1
        for level, (prints, base) in enumerate(self.prints):
            surplus = max(0, len(prints) - (8 << level))  # later suffixes and longer blocks need no earlier ones
            self.prints[level] = (prints[surplus:], base + surplus)

    def _print(self, level: int) -> None:
        """Print the windows of ``2 ** level`` words that the new words complete."""
        if level == 0:
            prints, base = self.prints[0]
            self.prints[0] = (np.concatenate([prints, self.words[base + len(prints):]]), base)
            return
        if level == len(self.prints):
            self.prints.append((np.empty(0, np.uint64), 0))
        half, (below, below_base), (prints, base) = 1 << level - 1, self.prints[level - 1], self.prints[level]
        left = below[base + len(prints) - below_base:]
        mixed = (left[:-half] * MIX_LEFT + left[half:]) * MIX_BOTH
        self.prints[level] = (np.concatenate([prints, mixed ^ mixed >> np.uint64(29)]), base)

    def _catch(self, level: int, before: int) -> None:
        """Compare new suffixes of ``size`` words with the block that waits for them."""
        size, (prints, base) = 1 << level, self.prints[level]
        copies = np.arange(max(size, before - 2 * size + 1), base + len(prints))
        blocks = (copies // size - 1) * size
        caught = prints[copies - base] == prints[blocks - base]
        hits = np.flatnonzero(caught[:-size] & caught[size:])
        if not len(hits):
            return
        starts, periods = blocks[hits], copies[hits] - blocks[hits]
        ends = copies[hits] + 2 * size
        # A square inside a known run repeats that run's period.
        known = sorted(run for run in self.found if run[2] < 2 * size)
        if known:
            reach = np.maximum.accumulate([end for _, end, _ in known])
            place = np.searchsorted([start for start, _, _ in known], starts, "right") - 1
            new = (place < 0) | (reach[place] < ends)
            starts, periods, ends = starts[new], periods[new], ends[new]
        order = np.lexsort((starts, periods))
        last = (0, 0)  # period and end of the run found last
        for start, end, period in zip(starts[order].tolist(), ends[order].tolist(), periods[order].tolist()):
            if last[0] == period and end <= last[1]:
                continue
            run = [self._backward(end, period), self._forward(start + period, period), period]
            if run[0] <= start and run[1] >= end:  # not so if only the prints agree
                self.found.append(run)
                last = (period, run[1])

    def _forward(self, at: int, period: int) -> int:
        """First place from ``at`` on whose word differs from the one a period before."""
        step = 64
        while at < len(self.words):
            ahead = self.words[at:at + step]
            differs = ahead != self.words[at - period:at - period + len(ahead)]
            if differs.any():
                return at + int(differs.argmax())
            at, step = at + len(ahead), step * 2
        return len(self.words)

    def _backward(self, end: int, period: int) -> int:
        """Start of the stretch before ``end`` whose words repeat with ``period``."""
        at, step = end - period, 64  # words before ``at`` are still to be compared
        while at > 0:
            low = max(0, at - step)
            differs = self.words[low:at] != self.words[low + period:at + period]
            if differs.any():
                return at - int(differs[::-1].argmax())
            at, step = low, step * 2
        return 0

    def runs(self) -> list[tuple[int, int, int]]:
        """``(start, length, period)`` of every run so far, by start, then period."""
        return sorted((start, end - start, period) for start, end, period in self.found
                      if end - start >= max(MIN_LENGTH, MIN_PERIODS * period))


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def word_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of ``words``."""
    numbers = defaultdict(count().__next__)
    catcher = SquareCatcher()
    catcher.append(np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words)))
    return catcher.runs()


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by single spaces, each run cut to its first period."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words).decode("utf-8", "surrogatepass")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (start, length and period in words) and ``collapsed``
    (the text with every run cut to its first period) for every document.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Whole texts are
    searched, one at a time.  NULL, empty and blank texts have no runs and
    collapse to an empty text.  Repeated rows are searched one by one; an empty
    table gives no rows.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs, collapsed = [], []
            for text in batch["text"]:
                words = split_words(text)
                found = word_runs(words)
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                collapsed.append(collapse(words, found))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "runs": runs, "collapsed": collapsed})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        search, f"doc_id {kind}, runs array<{RUN}>, collapsed string")
