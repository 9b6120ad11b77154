"""Near duplicates by SimHash and the generalised pigeonhole principle.

A document's 64-bit fingerprint is the majority vote of its shingles' hashes.
To find all pairs of fingerprints within D bits without comparing all pairs,
the bits are split into m parts with thresholds t_1..t_m that sum to
D - m + 1: two fingerprints within D bits are then within t_i bits in at least
one part i.  Bits that vary together go into the same part, and the thresholds
come from a dynamic programme over the estimated number of candidates, so
skewed bits get little weight.  Fingerprints that agree in a part but for t_i
masked bits meet in a bucket and are verified there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import bounded_broadcast, checkpointed

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

# Fingerprints compared at once in one bucket; larger buckets are cut into
# chunks, and every pair of chunks is compared on its own.
CHUNK = 2_000

# Cost of sending one fingerprint to one bucket, in comparisons.
SEND_COST = 300.0


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of one text; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = (ends + 1 - lengths).tolist()
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    votes, n = np.zeros(BITS, np.int64), len(ends)
    for i in range(0, n, 100_000):
        hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in zip(starts[i:i + 100_000], ends[i:i + 100_000])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "print": values.view(np.int64)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, print bigint")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and how many have bits i and j both set, over all of them."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch["print"].to_numpy(np.int64).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
            n += len(bits)
        i, j = np.triu_indices(BITS)
        yield pd.DataFrame({"i": np.append(i, -1), "j": np.append(j, -1), "n": np.append(both[i, j], n).astype(np.int64)})

    rows = prints.select("print").mapInPandas(run, "i int, j int, n bigint").groupBy("i", "j").agg(F.sum("n").alias("n"))
    both, n = np.zeros((BITS, BITS)), 0
    for r in rows.collect():
        if r["i"] < 0:
            n = r["n"]
        else:
            both[r["i"], r["j"]] = both[r["j"], r["i"]] = r["n"]
    return n, both


def group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into parts of equal size; each part grows by the bit most
    correlated with those in it."""
    mean = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    related = np.abs(both / max(n, 1) - np.outer(mean, mean)) / np.outer(spread, spread)
    left, found = set(range(BITS)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        first = max(left, key=lambda b: (related[b, list(left)].sum(), -b))
        part = [first]
        left.remove(first)
        while len(part) < size:
            best = max(left, key=lambda b: (related[b, part].sum(), -b))
            part.append(best)
            left.remove(best)
        found.append(sorted(part))
    return found


def _costs(part: list[int], n: int, mean: np.ndarray, most: int) -> list[float]:
    """Estimated cost of thresholds -1..most: rows sent and pairs compared."""
    differ = 2 * mean[part] * (1 - mean[part])
    within = np.zeros(most + 2)
    within[0] = 1.0  # chance of exactly k differing bits, the last entry for more
    for d in differ:
        moved = within * d
        within = within * (1 - d)
        within[1:] += moved[:-1]
    costs = [0.0]
    for t in range(most + 1):
        # Pairs that differ in fewer than t bits meet in several buckets.
        pairs = sum(within[k] * math.comb(len(part) - k, t - k) for k in range(t + 1)) * n * n / 2
        costs.append(SEND_COST * n * math.comb(len(part), t) + pairs)
    return costs


def plan_parts(n: int, both: np.ndarray, max_bits: int) -> list[tuple[list[int], int]]:
    """The cheapest parts and thresholds that miss no pair within ``max_bits``.

    For every number of parts m, dynamic programming spreads the thresholds,
    which sum to max_bits - m + 1; a threshold of -1 skips the part.
    """
    mean = np.diag(both) / max(n, 1)
    best: tuple[float, list[tuple[list[int], int]]] = (math.inf, [])
    for m in range(1, max_bits + 3):
        table = {0: (0.0, [])}  # sum of (threshold + 1) so far -> cost and choice
        for part in group_bits(n, both, m):
            costs, grown = _costs(part, n, mean, max_bits), {}
            for used, (cost, chosen) in table.items():
                for t in range(-1, max_bits + 1):
                    if (to := used + t + 1) <= max_bits + 1 and (to not in grown or cost + costs[t + 1] < grown[to][0]):
                        grown[to] = (cost + costs[t + 1], [*chosen, (part, t)])
            table = grown
        if max_bits + 1 in table and table[max_bits + 1][0] < best[0]:
            best = table[max_bits + 1]
    return [(part, t) for part, t in best[1] if t >= 0]


def bucket_masks(parts: list[tuple[list[int], int]]) -> list[int]:
    """A 64-bit mask for each bucket family: a part without t of its bits."""
    signed = lambda v: v - (1 << BITS) if v >> (BITS - 1) else v
    return [signed(sum(1 << b for b in part if b not in left_out))
            for part, t in parts for left_out in combinations(part, t)]


def _forest(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all unsigned values connected by steps of at most ``max_bits`` bits."""
    links, rest = [], values
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            node = queue.pop()
            near = np.bitwise_count(rest ^ node) <= max_bits
            if near.any():
                found = rest[near]
                links += [(node, x) for x in found]
                queue += list(found)
                rest = rest[~near]
    return links


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``-``b`` between distinct fingerprints within ``max_bits`` bits.

    Not every such pair is returned, but all that are connected through pairs
    within ``max_bits`` are connected through the links.  ``prints`` holds each
    fingerprint once.
    """
    masks = bucket_masks(plan_parts(*bit_statistics(prints), max_bits))
    table = F.array(*[F.lit(m) for m in masks])
    keyed = prints.select("print", F.posexplode(table).alias("part", "mask")).select(
        "print", "part", F.col("print").bitwiseAND(F.col("mask")).alias("key"))
    sizes = keyed.groupBy("part", "key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > CHUNK)
    chunks = F.coalesce(F.ceil(F.col("n") / CHUNK), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("chunks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1),
                        lambda other: F.struct(F.least("own", other).alias("x"), F.greatest("own", other).alias("y")))
    dealt = (keyed.join(bounded_broadcast(sizes), ["part", "key"], "left")
             .withColumn("chunks", chunks).withColumn("own", own)
             .select("print", "part", "key", F.inline(pairs)))
    buckets = (dealt.groupBy("part", "key", "x", "y").agg(F.collect_list("print").alias("prints"))
               .filter(F.size("prints") > 1).select("prints"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = [link for values in batch["prints"]
                     for link in _forest(np.asarray(values, np.int64).view(np.uint64), max_bits)]
            found = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})

    return buckets.mapInPandas(run, "a bigint, b bigint").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for all ids in ``links`` (``a``, ``b``).

    Alternates two contractions until nothing changes: every node hangs its
    larger neighbours, then its smaller ones, under the smallest.  Each keeps
    components connected, and the depth shrinks fast, also for long chains.
    """
    edges = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .filter("a != b").distinct())
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(low.select("a", F.col("m").alias("b"))).filter("a != b").distinct())
        edges = checkpointed(small)
        state = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen:
            break
        seen = state
    roots = edges.groupBy("a").agg(F.min("b").alias("component"))
    return roots.select(F.col("a").alias("id"), "component").unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Words are runs of
    anything but ASCII white space, with A-Z lower-cased.  A text of fewer words
    than a shingle is one shingle; without words (or NULL) the fingerprint is 0.
    ``component_id`` is the smallest ``doc_id`` that can be reached over pairs of
    fingerprints at most ``max_bits`` bits apart.  Repeated rows stay and share
    their group; an empty table gives an empty result.
    """
    printed = checkpointed(fingerprints(docs, shingle))
    distinct = checkpointed(printed.groupBy("print").agg(F.min("doc_id").alias("first")))
    links = checkpointed(near_links(distinct.select("print"), max_bits))
    groups = connected(links)
    joined = distinct.join(groups, distinct["print"] == groups["id"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    lowest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    merged = joined.join(lowest, "component").select("print", "component_id")
    return printed.join(merged, "print").select("doc_id", "print", "component_id")
