"""Merkle manifest of a document table, with a witness for every row.

Every row is a leaf, leaves form one tree per group (such as a language), and
the groups' roots form the tree of the whole table.  Whoever holds the root can
check any single row from the row and its witness, the digests beside its path.

Witnesses grow while leaves are appended.  A leaf opens a subtree of its own;
when two subtrees of a size stand side by side they join, and each one's
digest is added to the witnesses of the other's leaves.  Leaves are appended in aligned
blocks, one block a task.  The roots of the blocks are then appended in the same
way, and so on up to the root, so no task ever holds more than one block.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import checkpointed

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# A task appends two to the power of this many nodes.
BLOCK_HEIGHT = 12

# Steps of a witness: the sibling's digest after its side, or a node without a sibling.
LEFT, RIGHT, ALONE = "L", "R", "-"


def leaf_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values, each with its length, so that no two rows read alike; NULL is ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized), 256)


def fold(leaf: str | Column, witness: str | Column) -> Column:
    """The root that follows from a leaf and its witness."""

    def join(digest: Column, step: Column) -> Column:
        sibling = F.substring(step, 2, 64)
        both = F.when(step.startswith(LEFT), F.concat(sibling, digest)).otherwise(F.concat(digest, sibling))
        return F.sha2(both, 256)  # a lone node's step has no digest: the node is hashed by itself

    return F.aggregate(witness, F.col(leaf) if isinstance(leaf, str) else leaf, join)


def witness_digest(witness: str | Column) -> Column:
    """SHA-256 of a witness's sibling digests, from the leaf up."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.substring(step, 2, 64)), ""), 256)


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


class Appender:
    """Subtrees over appended leaves, largest first, with the partial witness of every leaf."""

    def __init__(self) -> None:
        self.open: list[tuple[int, str, list[list[str]]]] = []  # height, digest, witnesses

    def append(self, leaf: str) -> None:
        self.open.append((0, leaf, [[]]))
        while len(self.open) > 1 and self.open[-2][0] == self.open[-1][0]:
            self._join()

    def _join(self) -> None:
        height, right, after = self.open.pop()
        _, left, before = self.open.pop()
        for witness in before:
            witness.append(RIGHT + right)
        for witness in after:
            witness.append(LEFT + left)
        self.open.append((height + 1, digest(left, right), before + after))

    def close(self, height: int = 0) -> tuple[str, list[list[str]]]:
        """Root and witnesses of a tree at least ``height`` high."""
        while len(self.open) > 1 or self.open[-1][0] < height:
            if len(self.open) > 1 and self.open[-2][0] == self.open[-1][0]:
                self._join()
                continue
            lone, node, witnesses = self.open.pop()
            for witness in witnesses:
                witness.append(ALONE)
            self.open.append((lone + 1, digest(node), witnesses))
        return self.open[0][1], self.open[0][2]


def append_block(nodes: pd.DataFrame) -> tuple[str, list[list[str]]]:
    """Root and witnesses of one block of nodes, in the order of ``nodes``."""
    block = Appender()
    for node in nodes["node"]:
        block.append(node)
    return block.close(int(nodes["height"].iloc[0]))


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``at`` = 0, 1, 2, ... in the given order inside each group, and ``size``, the group's rows.

    Rows are sorted by ranges over all groups together, so a large group, and
    even one row repeated many times, is spread over tasks.  Each range's part of a group
    starts where the ranges before it end.
    """
    ranged = checkpointed(
        rows.withColumn("_copy", F.monotonically_increasing_id())
        .repartitionByRange(group, *order, "_copy").sortWithinPartitions(group, *order, "_copy")
        .drop("_copy").withColumn("_row", F.monotonically_increasing_id()))
    # The upper bits of _row are the range, the lower ones count its rows.
    ranged = ranged.withColumn("_range", F.shiftright("_row", 33))
    parts = ranged.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_from")).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # These windows hold at most one row per range.
    whole = Window.partitionBy("_group")
    before = F.coalesce(F.sum("_n").over(whole.orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select("_group", "_from", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("size"))
    return (ranged.join(starts, (F.col(group) == F.col("_group")) & (F.col("_range") == F.col("_from")))
            .select(*rows.columns, (F.col("_row") + F.col("_shift")).alias("at"), "size"))


def in_blocks(nodes: DataFrame, height: int) -> DataFrame:
    """``nodes`` (``tree``, ``at``, ``size``, ``node``, ...) with their ``block``, the tree's number of
    ``blocks`` and the height to which the block grows, 0 if it is the only one."""
    blocks = F.shiftright(F.col("size") - 1, height) + 1
    return nodes.withColumns({"block": F.shiftright("at", height), "blocks": blocks,
                              "height": F.when(blocks > 1, height).otherwise(0)})


def block_roots(nodes: DataFrame) -> DataFrame:
    """One node per block of ``nodes``, numbered like the blocks."""

    def root(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at")
        return block[["tree", "block", "blocks"]].iloc[:1].assign(node=append_block(block)[0])

    return (nodes.select("tree", "at", "node", "block", "blocks", "height").groupBy("tree", "block")
            .applyInPandas(root, "tree string, block bigint, blocks bigint, node string")
            .withColumnsRenamed({"block": "at", "blocks": "size"}))


def attach(nodes: DataFrame, above: DataFrame, keep: str) -> DataFrame:
    """The columns ``keep`` of ``nodes`` with ``top``, ``root`` and the whole ``witness``.

    ``above`` holds these three for every block (``tree``, ``at``): the block's
    own steps come first, then those of its root.
    """
    names = [column.split()[0] for column in keep.split(", ")]

    def extend(block: pd.DataFrame, upper: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at")
        top, root, further = upper[["top", "root", "witness"]].iloc[0]
        _, witnesses = append_block(block)
        return block[names].assign(top=top, root=root, witness=[[*own, *further] for own in witnesses])

    uppers = above.select(F.col("tree").alias("_tree"), F.col("at").alias("_block"), "top", "root", "witness")
    return (nodes.groupBy("tree", "block").cogroup(uppers.groupBy("_tree", "_block"))
            .applyInPandas(extend, f"{keep}, top string, root string, witness array<string>"))


def tree_levels(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes`` in blocks, then the roots of these blocks in blocks, up to one root per tree."""
    levels = [in_blocks(nodes, height)]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        roots = checkpointed(block_roots(levels[-1]))
        largest = (largest - 1 >> height) + 1
        if largest <= 1:
            return [*levels, roots]
        levels.append(in_blocks(roots, height))


def dataset_manifest(docs: DataFrame, group: str = "lang", order: str = "doc_id",
                     columns: tuple[str, ...] = LEAF_COLUMNS, beside: Column | None = None, height: int = BLOCK_HEIGHT) -> DataFrame:
    """``doc_id`` (the column ``order``), ``leaf``, ``subroot``, ``root`` and ``witness`` of every row.

    Leaves ascend by ``order`` inside their group and groups ascend by value, NULL
    first.  Rows that share an id are ordered by their digests, so equal rows are
    leaves of their own and the root doesn't depend on the order of the input.  NULLs,
    empty and long texts are ordinary values of a leaf.  An empty table gives no rows.
    ``beside``, a digest computed from ``docs``, is carried along as the column ``beside``.
    A task appends up to two to the power of ``height`` nodes; the result doesn't depend on it.
    """
    # NULL groups get a name that sorts before all others.
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = checkpointed(docs.select(name.alias("tree"), F.col(order).alias("row_id"), leaf_digest(*columns).alias("node"),
                                      (F.lit(None).cast("string") if beside is None else beside).alias("beside")))
    levels = tree_levels(checkpointed(numbered(leaves, "tree", "row_id", "node")), height)
    # The groups' roots are the leaves of the last tree.
    groups = levels.pop().select(F.lit("").alias("all"), "tree", "node")
    tops = tree_levels(numbered(groups, "all", "tree").select(F.col("all").alias("tree"), "at", "size", "node", F.col("tree").alias("group")), height)
    empty = F.array().cast("array<string>")
    above = tops.pop().select("tree", "at", F.lit(None).cast("string").alias("top"), F.col("node").alias("root"), empty.alias("witness"))
    for depth in reversed(range(len(tops))):
        above = attach(tops[depth], above, "tree string, at bigint, node string" + (", group string" if depth == 0 else ""))
    above = above.select(F.col("group").alias("tree"), F.lit(0).cast("bigint").alias("at"), F.col("node").alias("top"), "root", "witness")
    for nodes in reversed(levels[1:]):
        above = attach(nodes, above, "tree string, at bigint")
    kind = docs.schema[order].dataType.simpleString()
    return attach(levels[0], above, f"row_id {kind}, node string, beside string").select(
        F.col("row_id").alias(order), F.col("node").alias("leaf"), F.col("top").alias("subroot"), "root", "witness", "beside")
