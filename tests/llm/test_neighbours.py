"""Nearest neighbours against a comparison of all vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm.jobs import embedding_neighbours
from riskframe.llm.neighbours import CodedBlock, nearest_neighbours, rotation
from riskframe.session import read_table


def plain_neighbours(rows, searched, k):
    """``query -> [(id, score)]`` over rows (id, vector), best first."""
    found = {}
    for query_id, query in rows:
        if searched(query_id):
            scores = [(-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id and len(v) == len(query)]
            found[query_id] = [(i, -s) for s, i in sorted(scores)[:k]]
    return found


def collected(found):
    got = {}
    for row in found.orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(got[row.query_id])
    return got


def test_recall_on_all_vectors(spark, medium_dir):
    rows = [(r.vec_id, np.array(r.embedding, float).tolist()) for r in read_table(spark, medium_dir, "embeddings").collect()]
    want, got = plain_neighbours(rows, lambda i: i % 20 == 0, 20), collected(embedding_neighbours(spark, medium_dir))
    assert got.keys() == want.keys() and all(len(g) == 20 for g in got.values())
    exact = {(q, i): s for q, all_of in plain_neighbours(rows, lambda i: i % 20 == 0, len(rows)).items() for i, s in all_of}
    assert all(s == pytest.approx(exact[q, i], abs=1e-12) for q, g in got.items() for i, s in g)
    hits = sum(len({i for i, _ in want[q]} & {i for i, _ in got[q]}) for q in want)
    assert hits / (20 * len(want)) >= 0.99


def test_estimates_keep_their_bounds():
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((3000, 96)) * draw.uniform(0.1, 5, (3000, 1)) + 2
    block, misses = CodedBlock(vectors), 0
    for query in draw.standard_normal((20, 96)):
        estimates, errors = block.estimate(query, rotation(96) @ query)
        misses += (abs(estimates - vectors @ query) > errors).mean()
    assert misses / 20 < 0.03


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [0.0, 0.0]), (4, None), (5, [1.0, None]), (6, [nan, 1.0]),
            (7, [inf, 1.0]), (8, [3.0, -1.0]), (9, [1.0, 2.0, 3.0]), (20, [1.0]), (None, [9.0, 9.0]), (40, []), (60, [0.5, 0.5]), (8, [3.0, -1.0])]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id bigint, embedding array<double>, id int, block string")
    searched = table.filter("vec_id % 20 = 0")
    got = collected(nearest_neighbours(searched.unionByName(searched), table, k=4))
    assert got == {0: [(1, 5.0), (2, 5.0), (60, 1.5), (8, 1.0)], 60: [(0, 1.5), (1, 1.5), (2, 1.5), (8, 1.0)]}
    assert nearest_neighbours(searched, table.filter("false")).count() == 0
    assert nearest_neighbours(table.filter("false"), table).count() == 0


def test_one_vector_many_times(spark):
    """Ties go to the smaller ids, also across blocks."""
    same = spark.range(5000).select(F.col("id").alias("vec_id"), F.array(*[F.lit(x) for x in (0.6, 0.8)]).alias("embedding"))
    got = collected(nearest_neighbours(same.filter("vec_id in (0, 4000)"), same, k=5))
    assert {q: [i for i, _ in g] for q, g in got.items()} == {0: [1, 2, 3, 4, 5], 4000: [0, 1, 2, 3, 4]}
