"""Balanced shards that keep linked documents together.

Documents with equal texts are linked.  Every document starts on a shard drawn
from its id; then balanced label propagation moves linked documents to the
shard most of their neighbours are on, as far as that shard's quota allows.
Documents without links fill the room that is left, so the shards' document
counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from riskframe.llm.common import numbered_within
from riskframe.session import checkpointed

SHARDS = 16
ROUNDS = 12

# A group's members are dealt into this many cells by id.  A group moves as a whole
# and is cut between cells only if no shard can hold it.
CELLS = 64


def document_facts(docs: DataFrame) -> DataFrame:
    """Id, size in bytes plus one, CRC-32 and link group of each document.

    A NULL text counts as empty.  The group is a 64-bit hash of the text; a
    collision would only link two documents more.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
        F.pmod(F.xxhash64(F.lit("cell"), F.col("doc_id")), F.lit(CELLS)).cast("int").alias("cell"),
    )


def _pick(values: list[int], position: Column) -> Column:
    """Index of the span holding ``position`` when spans of these lengths lie end to end."""
    edges, total = [], 0
    for v in values[:-1]:
        total += v
        edges.append(total)
    return sum(((position >= F.lit(e)).cast("int") for e in edges), F.lit(0))


def propagate(units: DataFrame, capacity: list[int], rounds: int = ROUNDS) -> tuple[DataFrame, list[int]]:
    """Settle linked units on shards.

    ``units`` has ``group``, ``piece``, ``parts`` (1 if the group is whole), ``weight``,
    ``wish``, the shard that most of the group's members started on, and ``shard``
    if the unit is settled.  In each round every unsettled unit asks for the
    shard where most of its settled neighbours are or, without any, for
    ``wish``; refused units ask elsewhere, mostly in proportion to the free room.
    Settled pieces ask to join the larger part of their group.  Requests are
    granted largest first while they fit.  They are summed in cells of (shard,
    size class, hash bucket), so the running totals span a table of bounded
    size.  Returns all units and the room left; ``shard`` stays NULL for units that
    fit nowhere whole.
    """
    columns = ["group", "piece", "parts", "weight", "wish", "shard"]

    def room_left(state: DataFrame) -> list[int]:
        load = {r["shard"]: r["w"] for r in state.groupBy("shard").agg(F.sum("weight").alias("w")).collect()}
        return [c - load.get(s, 0) for s, c in enumerate(capacity)]

    state = checkpointed(units.select(*columns))
    room = room_left(state)
    for turn in range(rounds):
        near = (state.filter(F.col("shard").isNotNull() & (F.col("parts") > 1))
                .groupBy("group", "shard").agg(F.sum("weight").alias("w"))
                .groupBy("group").agg(F.max_by("shard", F.struct("w", -F.col("shard"))).alias("near")))
        free = F.array(*[F.lit(r) for r in room])
        fits = lambda c: F.when(F.get(free, c) >= F.col("weight"), c)
        draw = F.xxhash64(F.lit(turn), F.col("group"), F.col("piece"))
        fitting = F.filter(F.array(*[F.lit(s) for s in range(len(room))]), lambda s: F.get(free, s) >= F.col("weight"))
        elsewhere = F.coalesce(fits(_pick(room, F.pmod(draw, F.lit(max(1, sum(room)))))),
                               F.get(fitting, F.pmod(draw, F.greatest(F.lit(1), F.size(fitting))).cast("int")))
        first = fits(F.col("wish")) if turn == 0 else F.lit(None).cast("int")
        ask = F.when(F.col("shard").isNull(), F.coalesce(fits(F.col("near")), first, elsewhere)).when(
            F.col("near") != F.col("shard"), fits(F.col("near")))
        waiting = F.col("shard").isNull() | (F.col("parts") > 1)
        asked = checkpointed(
            state.filter(waiting).join(near, "group", "left").withColumn("ask", ask)
            .withColumn("class", F.floor(F.log2("weight")).cast("int"))
            .withColumn("bucket", F.pmod(F.xxhash64("group", "piece"), F.lit(256)).cast("int")))
        if asked.filter("ask IS NOT NULL").isEmpty():
            break
        order = Window.partitionBy("ask").orderBy(F.desc("class"), "bucket")
        granted = (asked.filter("ask IS NOT NULL").groupBy("ask", "class", "bucket").agg(F.sum("weight").alias("w"))
                   .withColumn("total", F.sum("w").over(order))
                   .filter(F.col("total") <= F.get(free, F.col("ask")))
                   .select("ask", "class", "bucket", F.lit(True).alias("ok")))
        moved = (asked.join(F.broadcast(granted), ["ask", "class", "bucket"], "left")
                 .withColumn("shard", F.when(F.col("ok"), F.col("ask")).otherwise(F.col("shard"))).select(*columns))
        state = checkpointed(state.filter(~waiting).unionByName(moved))
        room = room_left(state)
    return state, room


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Each document's shard and its slot there, with ``size``, ``text_crc32`` and ``group``.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Shard counts
    differ by one at most; slots count from 0 without gaps.  Equal texts share
    a shard unless no shard has room for all of them, when they are dealt in as few
    pieces as fit.  Repeated
    rows are placed one by one; an empty table gives an empty result.
    """
    facts = checkpointed(document_facts(docs))
    total = facts.count()
    capacity = [total // shards + (s < total % shards) for s in range(shards)]
    start = F.pmod(F.xxhash64(F.lit("start"), F.col("cell"), F.col("group")), F.lit(shards)).cast("int")
    cells = facts.groupBy("group", "cell").agg(F.count(F.lit(1)).alias("n")).withColumn("start", start)
    groups = (cells.groupBy("group", "start").agg(F.sum("n").alias("n")).groupBy("group").agg(
        F.sum("n").alias("members"), F.max_by("start", F.struct("n", -F.col("start"))).alias("wish")).filter("members > 1"))
    parts = F.least(F.lit(CELLS), F.ceil(F.col("members") / max(1, *capacity))).cast("int")
    linked = cells.join(groups, "group").select(
        "group", "cell", "n", "wish", parts.alias("parts"), F.lit(None).cast("int").alias("shard"))
    while True:
        linked = checkpointed(linked.withColumn("piece", F.col("cell") % F.col("parts")))
        units = linked.groupBy("group", "piece", "parts").agg(
            F.sum("n").alias("weight"), F.first("wish").alias("wish"), F.first("shard").alias("shard"))
        units, room = propagate(units, capacity)
        linked = checkpointed(linked.drop("shard").join(units.select("group", "piece", "shard"), ["group", "piece"]))
        if linked.filter(F.col("shard").isNull() & (F.col("parts") < CELLS)).isEmpty():
            break
        # Halve the pieces that fit nowhere.
        linked = linked.withColumn("parts", F.when(F.col("shard").isNull(), 2 * F.col("parts")).otherwise(F.col("parts")))
    layout = linked.select("group", "cell", "shard")
    placed = facts.join(layout, ["group", "cell"], "left").select(
        "doc_id", "size", "text_crc32", "group", "shard")
    filling = numbered_within(placed.filter("shard IS NULL").withColumn("all", F.lit(0)), "all", "doc_id", "position")
    filled = filling.withColumn("shard", _pick(room, F.col("position"))).select(*placed.columns)
    return numbered_within(placed.filter("shard IS NOT NULL").unionByName(filled), "shard", "doc_id", "slot")
