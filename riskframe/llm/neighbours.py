"""Nearest neighbours by inner product, searched with one-bit codes.

Each vector is taken relative to the centre of its block, turned by a random
rotation and cut to the signs of its coordinates, packed into 64-bit words.  Two
scalars per vector correct what the signs lose: its length and how well the
signs stand for its direction.  Counting common bits then estimates an inner
product and bounds the error of the estimate.  Only vectors whose upper bound
reaches the best scores found so far are compared exactly.

Queries and candidates meet in blocks of bounded size.  Every pair of a query
block and a candidate block is one group of work, so the search spreads over a
cluster and a lost task repeats one pair only.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NEIGHBOURS = 20

# Signs per vector; shorter vectors are rotated into this many dimensions, which narrows the bounds.
CODE_BITS = 256
# Bits of each rotated query coordinate.
QUERY_BITS = 4
# Width of the error bounds, in standard deviations of the estimate.
BOUND = 2.5

# Numbers in a block of candidates and rows in a block of queries; small tables are cut into MIN_BLOCKS.
BLOCK_NUMBERS = 4_000_000
QUERY_ROWS = 16_384
MIN_BLOCKS = 8

ROTATION_SEED = 20


@cache
def rotation(dimensions: int) -> np.ndarray:
    """A random matrix with orthonormal columns that turns vectors into code space."""
    bits = -(-max(dimensions, CODE_BITS) // 64) * 64
    turned, _ = np.linalg.qr(np.random.default_rng(ROTATION_SEED).standard_normal((bits, dimensions)))
    return turned


def packed(signs: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    return np.ascontiguousarray(np.packbits(signs, axis=-1)).view(np.uint64)


class CodedBlock:
    """One-bit codes of a block of vectors, with what is needed to correct estimates."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self.centre = vectors.mean(axis=0)
        from_centre = vectors - self.centre
        self.length = np.linalg.norm(from_centre, axis=1)
        turned = from_centre @ rotation(vectors.shape[1]).T
        self.bits = turned.shape[1]
        self.words = np.ascontiguousarray(packed(turned > 0).T)
        self.ones = np.bitwise_count(self.words).sum(axis=0, dtype=np.int64)
        # Inner product of a vector's direction with that of its signs; 1 for a vector at the centre, which needs no estimate.
        with np.errstate(invalid="ignore", divide="ignore"):
            fit = np.abs(turned).sum(axis=1) / (self.length * np.sqrt(self.bits))
        self.fit = np.where(self.length > 0, fit, 1.0)
        self.spread = np.sqrt(np.maximum(0, 1 - self.fit ** 2) / (self.bits - 1))

    def estimate(self, query: np.ndarray, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products of ``query`` with all vectors, and the width of their errors.

        ``turned`` is the rotated query.
        """
        low = turned.min()
        step = (turned.max() - low) / (2 ** QUERY_BITS - 1) or 1.0
        levels = np.rint((turned - low) / step).astype(np.uint8)
        planes = packed(levels >> np.arange(QUERY_BITS, dtype=np.uint8)[:, None] & 1)
        counts = np.bitwise_count(self.words & planes[:, :, None]).sum(axis=1, dtype=np.uint32)
        common = (counts << np.arange(QUERY_BITS, dtype=np.uint32)[:, None]).sum(axis=0, dtype=np.int64)
        signed = low * (2 * self.ones - self.bits) + step * (2 * common - int(levels.sum()))
        scale = self.length / self.fit
        error = np.linalg.norm(query) * self.spread + step / np.sqrt(12)
        return query @ self.centre + scale * signed / np.sqrt(self.bits), BOUND * scale * error

    def exact(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        # Summed row by row, so equal vectors get equal scores wherever they stand.
        return (self.vectors[rows] * query).sum(axis=1)

    def nearest(self, query: np.ndarray, turned: np.ndarray, ids: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the ``k`` best vectors, without those whose id is ``own``."""
        estimates, errors = self.estimate(query, turned)
        estimates[ids == own] = -np.inf
        rows = np.flatnonzero(ids != own)
        if len(rows) > k:
            first = np.argpartition(estimates, -k)[-k:]
            rows = np.flatnonzero(estimates + errors >= self.exact(query, first).min())
        scores = self.exact(query, rows)
        best = np.lexsort((ids[rows], -scores))[:k]
        return rows[best], scores[best]


def search_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best of a block's candidates for each query of another block."""
    ids, found = candidates["id"].to_numpy(), []
    if len(queries) and len(ids):
        block = CodedBlock(np.stack(candidates["vector"]).astype(np.float64))
        asked = np.stack(queries["vector"]).astype(np.float64)
        for query_id, query, turned in zip(queries["id"], asked, asked @ rotation(asked.shape[1]).T):
            rows, scores = block.nearest(query, turned, ids, query_id, k)
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows], "score": scores}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def usable(vectors: DataFrame, row_id: str, vector: str) -> DataFrame:
    """``id``, ``vector`` and its ``size`` for rows with an id whose vector is neither NULL nor zero and has only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(row_id).cast("bigint").alias("id"), F.col(vector).alias("vector"), F.size(vector).alias("size"))
            .filter(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS,
                       row_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` vectors with the largest inner product per query.

    Scores are exact; which vectors get one depends on the error bounds, so a
    near neighbour can be missed, though rarely.  Ties go to the smaller id.
    Rows with the query's id are not among its candidates.  Rows without an id
    and vectors that are NULL, zero or not finite take no part, and vectors are
    only compared with those of equal length.  Of query rows that share an id the smallest
    vector is searched; repeated candidates count one by one.  Empty tables give no rows.
    """
    candidates = usable(vectors, row_id, vector)
    asked = usable(queries, row_id, vector).groupBy("id").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector"))
    numbers = candidates.agg(F.sum("size")).first()[0] or 0
    blocks = max(MIN_BLOCKS, -(-numbers // BLOCK_NUMBERS))
    query_blocks = max(1, -(-asked.count() // QUERY_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Rows are dealt out in turn, so neither a repeated vector nor a common id fills one block.
    dealt = lambda n: F.pmod(F.monotonically_increasing_id(), F.lit(n)).cast("int")
    left = asked.withColumn("query_block", dealt(query_blocks)).withColumn("block", every(blocks))
    right = candidates.withColumn("block", dealt(blocks)).withColumn("query_block", every(query_blocks))
    keys = ["size", "query_block", "block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        lambda some, others: search_block(some, others, k), "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
