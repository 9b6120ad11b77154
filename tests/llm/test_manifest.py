"""The Merkle manifest against trees built level by level."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from riskframe.llm.manifest import dataset_manifest, fold, leaf_digest, witness_digest
from tests.llm.rows import odd_texts

ROW = "doc_id bigint, source string, lang string, n_chars bigint, text string, tree string, at int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def plain_tree(nodes):
    """The root, and for every node its siblings from the leaf up."""
    siblings, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(0, len(nodes) - 1, 2):
            for side, other in ((i, i + 1), (i + 1, i)):
                for leaf in members[side]:
                    siblings[leaf].append(nodes[other])
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        members = [sum(members[i:i + 2], []) for i in range(0, len(members), 2)]
    return nodes[0], siblings


def rows_of(sizes):
    """``sizes`` rows per language; ids fall while texts vary, and some rows are repeated or lack an id."""
    texts, rows = odd_texts(), []
    for lang, size in sizes.items():
        for i in range(size):
            rows.append((None if i % 11 == 5 else 1000 - i // 2 * 2, None if i % 5 == 0 else "s", lang, i % 3 or None, texts[i % len(texts)], "x", 1))
    return rows


@pytest.mark.parametrize("height", [1, 3, 12])
@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 13, None: 2, "": 3, "é": 8, "z": 1}])
def test_manifest_equals_trees_built_level_by_level(spark, sizes, height):
    rows = rows_of(sizes)
    got = dataset_manifest(spark.createDataFrame(rows, ROW), height=height)
    got = got.withColumns({"folded": fold("leaf", "witness"), "proof": witness_digest("witness")}).collect()
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, plain_leaf(row), row[0]))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: plain_tree([leaf for _, _, leaf, _ in sorted(groups[lang])]) for lang in order}
    root, upper = plain_tree([trees[lang][0] for lang in order])
    want = [(row_id, leaf, trees[lang][0], root, root, digest(*path, *above))
            for lang, above in zip(order, upper) for (_, _, leaf, row_id), path in zip(sorted(groups[lang]), trees[lang][1])]
    key = lambda r: tuple(map(str, r))
    assert sorted([(r.doc_id, r.leaf, r.subroot, r.root, r.folded, r.proof) for r in got], key=key) == sorted(want, key=key)


def test_a_changed_row_no_longer_fits(spark):
    docs = spark.createDataFrame(rows_of({"en": 9, "de": 4}), ROW)
    other = leaf_digest("doc_id", "source", "lang", "n_chars", F.concat(F.coalesce("text", F.lit("")), F.lit("!")))
    got = dataset_manifest(docs, beside=other)
    assert got.filter(fold("beside", "witness") == F.col("root")).count() == 0
    assert dataset_manifest(docs.filter("false")).count() == 0
