"""Find benchmark passages in documents by winnowing.

Texts are read as lower-cased words.  Of every six consecutive five-word grams
the one with the smallest hash is kept as a fingerprint, so any ten words that
a document shares with a benchmark item carry a common fingerprint.  Shared
fingerprints are extended word by word to both sides, and spans that reach ten
words are hits.  An item of fewer than ten words must occur whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.common import ascii_lower
from riskframe.session import bounded_broadcast, checkpointed

GRAM = 5
SPAN = 10
REACH = SPAN - GRAM

# Everything between words: ASCII other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_hashes(text: Column) -> Column:
    """64-bit hashes of a text's words, in order; NULL has none."""
    words = F.filter(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def winnowed(words: str) -> str:
    """SQL for the 1-based starts of the fingerprints of a word-hash array."""
    window = SPAN - GRAM + 1
    grams = f"transform(sequence(1, size({words}) - {GRAM - 1}), i -> xxhash64(slice({words}, i, {GRAM})))"
    return f"""CASE WHEN size({words}) >= {SPAN} THEN
        transform(array({grams}), g -> array_distinct(transform(
            sequence(1, size(g) - {window - 1}),
            i -> cast(i - 1 + array_position(slice(g, i, {window}), array_min(slice(g, i, {window}))) AS int))))[0]
        ELSE array() END"""


def short_grams(words: str, lengths: list[int]) -> str:
    """SQL for the starts and lengths of all grams of the given lengths."""
    parts = [f"""CASE WHEN size({words}) >= {n} THEN transform(sequence(1, size({words}) - {n - 1}),
             i -> named_struct('at', i, 'n', {n})) ELSE array() END""" for n in lengths]
    return "".join(f", {part}" for part in parts)


def context(words: str) -> str:
    """SQL for the gram of ``n`` words at ``at`` with up to REACH words on both sides."""
    return f"slice({words}, greatest(1, at - {REACH}), least(at - 1, {REACH}) + n + {REACH})"


def item_grams(items: DataFrame) -> DataFrame:
    """Fingerprints of benchmark items: ``gram``, ``item_id``, the ``item_words``
    around the gram and ``item_lead``, how many of them stand before it.

    Places of an item that look alike that far around are one row, so an item
    that repeats itself meets a repetitive document only a few times per word.
    """
    words = items.select("item_id", word_hashes(F.col("text")).alias("w")).filter("size(w) > 0")
    marks = F.expr(f"""CASE WHEN size(w) >= {SPAN}
        THEN transform({winnowed('w')}, i -> named_struct('at', i, 'n', {GRAM}))
        ELSE array(named_struct('at', 1, 'n', size(w))) END""")
    return (words.select("item_id", "w", F.inline(marks))
            .select(F.expr("xxhash64(n, slice(w, at, n))").alias("gram"), "item_id",
                    F.expr(context("w")).alias("item_words"),
                    F.expr(f"least(at - 1, {REACH})").alias("item_lead")).distinct())


def benchmark_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Word counts and hit spans of every document.

    Returns rows of ``doc_id``, ``n_words``, ``item_id``, ``start`` and ``end``
    (word positions, end exclusive): one row with only ``n_words`` for each
    document, and one for each extended hit.  The corpus is read once.
    Fingerprints are joined by broadcast if the benchmark's are few, otherwise by
    a shuffle; each carries the words next to it, so no hit has to go back to
    its document.
    """
    known = checkpointed(item_grams(items))
    # Only items of under SPAN words have so few words around a gram.
    short = [r["n"] for r in known.select(F.size("item_words").alias("n")).filter(f"n < {SPAN}").distinct().collect()]
    words = docs.select("doc_id", word_hashes(F.col("text")).alias("w"))
    marks = F.expr(f"""concat(array(named_struct('at', 0, 'n', 0)),
        transform({winnowed('w')}, i -> named_struct('at', i, 'n', {GRAM})){short_grams('w', sorted(short))})""")
    grams = (words.select("doc_id", "w", F.inline(marks))
             .select("doc_id", "at", "n",
                     F.expr("CASE WHEN n > 0 THEN xxhash64(n, slice(w, at, n)) END").alias("gram"),
                     F.expr("CASE WHEN n = 0 THEN size(w) END").alias("n_words"),
                     F.expr(f"CASE WHEN n > 0 THEN {context('w')} END").alias("doc_words"),
                     F.expr(f"least(at - 1, {REACH})").alias("lead")))
    met = grams.join(bounded_broadcast(known), "gram", "left").filter("n = 0 OR item_id IS NOT NULL")
    before = F.expr(f"""aggregate(sequence(1, {REACH}), 0, (a, i) -> IF(
        a = i - 1 AND i <= lead AND i <= item_lead
        AND doc_words[lead - i] = item_words[item_lead - i], i, a))""")
    after = F.expr(f"""aggregate(sequence(1, {REACH}), 0, (a, i) -> IF(
        a = i - 1 AND lead + n + i <= size(doc_words) AND item_lead + n + i <= size(item_words)
        AND doc_words[lead + n + i - 1] = item_words[item_lead + n + i - 1], i, a))""")
    return (met.withColumn("before", before).withColumn("after", after)
            .filter(f"n = 0 OR before + n + after >= {SPAN} OR size(item_words) = n")
            .select("doc_id", "n_words", "item_id",
                    F.expr("CASE WHEN n > 0 THEN at - 1 - before END").alias("start"),
                    F.expr("CASE WHEN n > 0 THEN at - 1 + n + after END").alias("end")))


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of each document stands in benchmark items.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of
    ``items``; other columns are ignored.  Returns ``doc_id``, ``n_words``,
    ``n_hit`` (words inside a shared span) and ``item_ids`` (items with a shared
    span, as sorted strings).  NULL and empty texts have no words and no hits;
    an item without words never occurs.  Rows that repeat a ``doc_id`` count as
    one document, hit where any of them is.  Empty tables are allowed.
    """
    earlier = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.col("start")))
    return (benchmark_hits(docs, items)
            .withColumn("covered", F.greatest(F.lit(0), covered))
            .groupBy("doc_id")
            .agg(F.coalesce(F.max("n_words"), F.lit(0)).cast("bigint").alias("n_words"),
                 F.coalesce(F.sum(F.when(F.col("start").isNotNull(), F.col("covered"))), F.lit(0)).cast("bigint").alias("n_hit"),
                 F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
