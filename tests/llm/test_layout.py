"""Shards and source mixtures."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from corpus_pipeline import assign_shards
from riskframe.llm.jobs import document_shards, source_mixture
from riskframe.llm.mixing import BLOCK_DOCUMENTS, LONGEST, PERIOD, among_all, block_quotas, mix_sources, schedule
from riskframe.llm.sharding import shard_documents
from tests.llm.rows import documents, odd_texts


def check_shards(rows, shards=16):
    counts = Counter(r["shard"] for r in rows)
    sizes = [counts.get(s, 0) for s in range(shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())


def test_shards_of_tables(spark, medium_dir):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()}
    rows = document_shards(spark, medium_dir).collect()
    check_shards(rows)
    groups = defaultdict(set)
    for r in rows:
        raw = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(raw) + 1, zlib.crc32(raw))
        groups[raw].add(r["shard"])
    assert {r["doc_id"] for r in rows} == set(texts)
    assert all(len(found) == 1 for found in groups.values())


def test_large_groups(spark):
    """One text holds a third of all rows, others nearly fill a shard, some rows are alone."""
    texts = ["hot"] * 400 + [f"group {i % 12}" for i in range(480)] + [f"lone {i}" for i in range(310)] + odd_texts()
    rows = shard_documents(documents(spark, texts)).collect()
    check_shards(rows)
    where = defaultdict(set)
    for r in rows:
        where[texts[r["doc_id"]]].add(r["shard"])
    assert len(where["hot"]) <= 12
    assert sum(len(where[f"group {i}"]) for i in range(12)) <= 30


def test_groups_that_fit_stay_whole(spark):
    """Twelve texts fill over half a shard each; every one finds a shard that holds all its copies."""
    texts = [f"group {i % 12}" for i in range(480)] + [f"lone {i}" for i in range(720)]
    rows = shard_documents(documents(spark, texts)).collect()
    check_shards(rows)
    assert len({(texts[r["doc_id"]], r["shard"]) for r in rows if r["doc_id"] < 480}) == 12


def test_few_and_repeated_rows(spark):
    docs = documents(spark, ["a", "a", None])
    assert shard_documents(docs.limit(0)).count() == 0
    check_shards(shard_documents(docs).collect())
    check_shards(shard_documents(docs.unionByName(docs)).collect())
    check_shards(shard_documents(docs, 1).collect(), 1)


def test_schedule_stays_within_one_block():
    for quotas in ([1, 2, 5, 8, 16], [1] * 7, [37, 1, 1, 1], [9], [13, 11, 7, 5, 3]):
        steps = sorted((step, stream) for stream, _, step in schedule({f"s{i}": q for i, q in enumerate(quotas)}))
        period = sum(quotas)
        assert [s for s, _ in steps] == list(range(period))
        given = Counter()
        for step, stream in steps:
            given[stream] += 1
            for i, q in enumerate(quotas):
                assert abs(given[f"s{i}"] - (step + 1) * q / period) < 1


def check_mixture(rows, shares):
    positions = sorted(r["position"] for r in rows)
    assert len(set(positions)) == len(rows)
    balanced = sorted((r["position"], r["stream"]) for r in rows if r["balanced"])
    assert [p for p, _ in balanced] == list(range(len(balanced)))
    given = Counter()
    for n, (_, stream) in enumerate(balanced, 1):
        given[stream] += 1
        if n % BLOCK_DOCUMENTS == 0:
            assert all(abs(given[s] - n * share) < BLOCK_DOCUMENTS for s, share in shares.items())
    return len(balanced)


def test_weights_are_followed(spark):
    docs = documents(spark, ["t"] * 3_000)
    rows = mix_sources(docs, {"s0": 0.5, "s1": 0.25, "s2": 0.125}).collect()
    assert len(rows) == 3_000
    # Sources without a weight share the smallest stream.
    total = PERIOD + 1
    shares = {"source:s0": 293 / total, "source:s1": 146 / total, "source:s2": 73 / total, "pooled": 1 / total}
    assert check_mixture(rows, shares) > 500


def test_mixture_of_tables(spark, medium_dir):
    rows = source_mixture(spark, medium_dir).collect()
    counts = Counter(r["stream"] for r in rows)
    total = sum(n ** 0.5 for n in counts.values())
    assert len(rows) == spark.read.parquet(f"{medium_dir}/documents.parquet").count()
    assert check_mixture(rows, {s: n ** 0.5 / total for s, n in counts.items()}) > 100


def test_odd_sources(spark):
    docs = documents(spark, odd_texts())
    assert mix_sources(docs.limit(0)).count() == 0
    assert mix_sources(docs).count() == len(odd_texts())
    many = spark.range(2_000).selectExpr("id AS doc_id", "concat('s', id) AS source")
    assert mix_sources(many).select("position").distinct().count() == 2_000


def test_many_small_sources(spark):
    """More sources than PERIOD: each keeps its weight beside a large one."""
    docs = spark.range(16_000).selectExpr("id AS doc_id", "IF(id < 6400, 'large', concat('s', id % 600)) AS source")
    shares = {f"source:s{i}": 1 / 620 for i in range(600)} | {"source:large": 20 / 620}
    assert check_mixture(mix_sources(docs).collect(), shares) >= 620 * BLOCK_DOCUMENTS


def test_a_million_sources_and_tiny_weights_need_a_short_schedule():
    """Quotas and steps stay few, and every level's share is kept."""
    for groups in ({"weight:-1": (1e6, 1_000_000)},
                   {"large": (1.0, 1), "rare": (1e-7, 1)},
                   {"large": (1.0, 1), "rare": (1e-7, 1), "rarer": (1e-14, 1), "pooled": (0.0, 1)}):
        levels = block_quotas(groups)
        assert sum(sum(quotas.values()) for quotas, _ in levels) <= 2 * LONGEST
        assert sorted(g for quotas, _ in levels for g in quotas) == sorted(groups)
        share = 1.0
        for quotas, gap in levels:
            for g, quota in quotas.items():
                given = share * quota / sum(quotas.values()) * (1 - 1 / gap if gap else 1)
                if groups[g][0]:
                    assert abs(given / (groups[g][0] / sum(w for w, _ in groups.values())) - 1) < 0.01
            share /= gap or 1


def test_rare_blocks_leave_no_gaps(spark):
    """Slots of three nested levels together are 0, 1, 2, ..."""
    gaps = [7, 4, 0]
    found = spark.range(2_000).select(*[among_all(F.col("id"), gaps, i).alias(str(i)) for i in range(3)]).collect()
    slots = sorted(slot for row in found for slot in row)
    assert slots[:2_000] == list(range(2_000))
    for level, share in enumerate((6 / 7, 3 / 28, 1 / 28)):
        assert all(abs(n - row[level] * share) < 2 for n, row in enumerate(found))


def test_rare_source_among_many(spark):
    """One source is due one block in ten million; unlike weights share groups."""
    docs = spark.range(40_000).selectExpr("id AS doc_id", "IF(id < 24000, 'large', concat('s', id % 1000)) AS source")
    weights = {"large": 1.0, "s0": 1e-7} | {f"s{i}": 0.001 * (1 + i / 999) for i in range(1, 1000)}
    rows = mix_sources(docs, weights).collect()
    assert len(rows) == len({r["position"] for r in rows}) == 40_000
    assert min(r["slot"] for r in rows if r["source"] == "s0") > 1_000_000
    total = sum(weights.values())
    given = Counter()
    for n, r in enumerate(sorted((r for r in rows if r["balanced"]), key=lambda r: r["position"]), 1):
        given[r["source"]] += 1
        if n % (50 * BLOCK_DOCUMENTS) == 0:
            assert all(abs(given[s] - n * w / total) < 2 * BLOCK_DOCUMENTS for s, w in weights.items())
    assert sum(given.values()) > 1_000 * BLOCK_DOCUMENTS


def test_slots_follow_the_mixture(spark):
    docs = spark.range(4_000).selectExpr("id AS doc_id", "concat('text ', id) AS text", "IF(id < 3600, 'large', 'small') AS source")
    position = {r["doc_id"]: r["position"] for r in mix_sources(docs).collect()}
    rows = assign_shards(spark, docs, "").collect()
    check_shards(rows)
    shards = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["slot"]):
        shards[r["shard"]].append(position[r["doc_id"]])
    assert all(found == sorted(found) for found in shards.values())
