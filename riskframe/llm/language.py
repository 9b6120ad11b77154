"""Language identification with bit-sliced Bloom filters of letter n-grams.

One table of slots serves all languages: bit l of a slot belongs to the Bloom
filter of language l.  Combining an n-gram's slots with AND gives, in a few
memory reads, a mask of all languages that contain it.  A text is given the
language whose bit is set most often, after subtracting the hits that the
filter's false-positive rate explains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import checkpointed


GRAM = 4
HASHES = 2
SLOT_BITS = 21
WORD_BITS = 63  # languages in one mask; more languages take more masks

# Documents per language, about, from which the filters are learned.
SAMPLE_PER_LANGUAGE = 2_000

# An n-gram belongs to a language if it occurs at least MIN_COUNT times in its
# sample and not less than TYPICAL times as often as in any other language.
MIN_COUNT = 3
TYPICAL = 0.2

# Letters are processed in pieces of this length, so memory is bounded.
PIECE = 500_000
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def grams(text: str | None) -> Iterator[np.ndarray]:
    """Hashes of a text's n-grams of lower-cased letters, where anything else is a blank.

    The text is padded with blanks and n-grams of mostly blanks are left out.
    """
    text = text or ""
    for at in range(0, len(text), PIECE):
        piece = f" {text[at:at + PIECE].lower()} "
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[codes]
        codes = np.where(letter, codes, 32).astype(np.uint64)
        n = len(codes) - GRAM + 1
        if n < 1:
            codes, letter, n = np.append(codes, np.uint64(32)), np.append(letter, False), 1
        mixed = np.zeros(n, np.uint64)
        filled = np.zeros(n, np.uint8)
        for i in range(GRAM):
            mixed = mixed * np.uint64(0x100000001B3) + codes[i:i + n]
            filled += letter[i:i + n]
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        yield (mixed ^ (mixed >> np.uint64(29)))[filled >= GRAM - 2]


def slots(hashes: np.ndarray) -> list[np.ndarray]:
    """The slots of each n-gram, one array for each hash function."""
    spread = hashes * np.uint64(0xBF58476D1CE4E5B9)
    return [(spread >> np.uint64(64 - SLOT_BITS * (i + 1))).astype(np.int64) & ((1 << SLOT_BITS) - 1) for i in range(HASHES)]


@dataclass
class LanguageFilters:
    """``table[w, slot]`` holds the bits of languages w * WORD_BITS onwards."""

    languages: list[str]
    table: np.ndarray

    def shares(self, text: str | None) -> np.ndarray:
        """For each language, the share of the text's n-grams it contains, corrected
        for false positives."""
        hits, total = np.zeros(len(self.languages)), 0
        for hashes in grams(text):
            total += len(hashes)
            where = slots(hashes)
            for w, words in enumerate(self.table):
                mask = words[where[0]]
                for slot in where[1:]:
                    mask = mask & words[slot]
                first = w * WORD_BITS
                for i in range(len(self.languages[first:first + WORD_BITS])):
                    hits[first + i] += np.count_nonzero(mask & np.int64(1 << i))
        chance = self._false_positives()
        return np.clip((hits - total * chance) / (max(total, 1) * (1 - chance)), 0, 1)

    def _false_positives(self) -> np.ndarray:
        if not hasattr(self, "_chance"):
            filled = [np.count_nonzero(self.table[i // WORD_BITS] & np.int64(1 << i % WORD_BITS)) / (1 << SLOT_BITS)
                      for i in range(len(self.languages))]
            self._chance = np.minimum(np.array(filled) ** HASHES, 0.99)
        return self._chance

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score; ``und`` and 0 for a text without letters."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        shares = self.shares(text)
        best = int(np.argmax(shares))
        return self.languages[best], float(shares[best])


def learn_filters(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageFilters:
    """Filters from ``doc_id``, ``text`` and ``lang``; rows with a NULL language are left out.

    A sample of about ``per_language`` documents of each language, drawn by a
    hash of the id, is cut into n-grams, which are counted and put into the
    filters on the cluster; the driver receives the used slots only, whose
    number is bounded.
    """
    known = labelled.filter(F.col("lang").isNotNull())
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(counts)
    masks = -(-max(len(languages), 1) // WORD_BITS)
    table = np.zeros((masks, 1 << SLOT_BITS), np.int64)
    if not languages:
        return LanguageFilters([], table)
    number = {name: i for i, name in enumerate(languages)}
    limit = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, per_language / counts[name]))])
    drawn = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20)) < F.element_at(limit, F.col("lang")) * (1 << 20)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found = [g for text in texts for g in grams(text)]
                values, n = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_counts=True)
                yield pd.DataFrame({"gram": values.view(np.int64), "lang": number[lang], "n": n})

    counted = checkpointed(known.filter(drawn).select("lang", "text").mapInPandas(count, "gram bigint, lang int, n bigint")
                           .groupBy("gram", "lang").agg(F.sum("n").alias("n")))
    totals = {r["lang"]: r["n"] for r in counted.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    size = F.create_map(*[F.lit(x) for i in range(len(languages)) for x in (i, float(totals.get(i, 1)))])
    rates = (counted.groupBy("gram").agg(F.collect_list(F.struct(
                 "lang", "n", (F.col("n") / F.element_at(size, F.col("lang"))).alias("rate"))).alias("all"))
             .select("gram", "all", F.array_max(F.col("all.rate")).alias("most")))
    typical = (rates.select("gram", "most", F.inline("all"))
               .filter((F.col("n") >= MIN_COUNT) & (F.col("rate") >= TYPICAL * F.col("most"))))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lang = batch["lang"].to_numpy(np.int64)
            for slot in slots(batch["gram"].to_numpy(np.int64).view(np.uint64)):
                yield pd.DataFrame({"word": lang // WORD_BITS, "slot": slot, "mask": np.int64(1) << lang % WORD_BITS})

    used = (typical.select("gram", "lang").mapInPandas(place, "word bigint, slot bigint, mask bigint")
            .groupBy("word", "slot").agg(F.bit_or("mask").alias("mask")).toPandas())
    table[used["word"], used["slot"]] = used["mask"]
    return LanguageFilters(languages, table)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; columns of these names are replaced.

    Only ``text`` decides; whole texts are read.  ``score`` is the share of the
    text's n-grams that the predicted language contains, from 0 to 1.  A NULL
    text or one without letters gives ``und`` and 0, as does everything if no
    language was learned.  Equal shares go to the language first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        return pd.DataFrame([model.predict(text) for text in texts], columns=["lang_pred", "score"])

    found = docs.withColumn("_found", predict("text"))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")
