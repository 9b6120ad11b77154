"""Interleave sources at target weights.

Each source is cut into blocks of equal size.  Block i of a source with weight
w may start at time floor(i / w) and is due at ceil((i + 1) / w); taking the
released block with the earliest deadline at every step keeps each source
within one block of its target share at all times.  The schedule repeats after
one period, so it is made once, for the weights alone, and applied to any
number of documents with a join.

Neither many sources nor tiny weights make it long.  Light sources of about the
same weight take turns in the blocks of one group, which keeps each of them
inside its own times.  Groups too rare for a period get every so many-th step
for themselves and are scheduled in there in the same way.
"""

from __future__ import annotations

import heapq
import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import numbered_within
from riskframe.session import bounded_broadcast, checkpointed

# Least and greatest number of blocks in one period.  Target weights are rounded to
# multiples of 1/PERIOD or finer.
PERIOD = 512
LONGEST = 65_536
# Sources due less than one block in PERIOD share a group if their weights are
# in the same of this many steps between a weight and its double; each gets the group's mean.
WEIGHT_STEPS = 64
BLOCK_DOCUMENTS = 16
# Shares are raised to this power, so that large sources give way to small ones.
TEMPER = 0.5
POOLED = "pooled"
# Parts into which the documents of one stream are dealt when they look up their group.
PARTS = 16


def stream_groups(counts: DataFrame) -> DataFrame:
    """``group``, ``member`` (from 0) and ``weight`` of every ``stream`` in ``counts``."""
    total = counts.agg(F.sum("weight")).first()[0] or 1.0
    share = F.col("weight") / F.lit(total)
    alone = (F.col("weight") <= 0) | (share * PERIOD >= 1)
    alike = F.concat(F.lit("weight:"), F.floor(F.log2(share) * WEIGHT_STEPS).cast("string"))
    grouped = checkpointed(counts.select("stream", "weight", F.when(alone, F.col("stream")).otherwise(alike).alias("group")))
    return checkpointed(numbered_within(grouped, "group", "stream", "member"))


def block_quotas(groups: dict[str, tuple[float, int]]) -> list[tuple[dict[str, int], int]]:
    """Blocks per period of each group, level by level.

    ``groups`` has the weight and the number of members of each.  The period of a
    level grows until the lightest member is due one block, up to LONGEST.  Groups due
    less than one block in LONGEST form the next level, whose blocks stand at every
    ``gap``-th step; the last level has gap 0.  Quotas are rounded by largest remainder;
    they sum to the period unless the minimum of one block each needs more.
    """
    levels = []
    while groups:
        total = sum(weight for weight, _ in groups.values())
        rare = {g: x for g, x in groups.items() if 0 < x[0] * LONGEST < total}
        common = {g: x for g, x in groups.items() if g not in rare}
        usual = sum(weight for weight, _ in common.values()) or 1.0
        lightest = min((weight / members for weight, members in common.values() if weight > 0), default=usual)
        period = max(PERIOD, min(math.ceil(usual / lightest), LONGEST))
        shares = {g: weight * period / usual for g, (weight, _) in common.items()}
        quotas = {g: max(1, math.floor(share)) for g, share in shares.items()}
        spare = max(0, period - sum(quotas.values()))
        for g in sorted(shares, key=lambda g: (math.floor(shares[g]) - shares[g], g))[:spare]:
            quotas[g] += 1
        gap = max(2, round(total / sum(weight for weight, _ in rare.values()))) if rare else 0
        levels.append((quotas, gap))
        groups = rare
    return levels


def schedule(quotas: dict[str, int]) -> list[tuple[str, int, int]]:
    """Earliest-deadline-first schedule of one period.

    ``quotas`` are blocks per period.  Returns the stream, its turn (which of the
    stream's blocks) and the step (when) for each block of the period.
    """
    streams = sorted(quotas.items())
    period = sum(quotas.values())
    # Next block of each stream by release time, and the released ones by deadline.
    coming = [(0, i) for i in range(len(streams))]
    ready: list[tuple[int, int]] = []
    used = [0] * len(streams)
    taken = []
    for step in range(period):
        while coming and coming[0][0] <= step:
            i = heapq.heappop(coming)[1]
            heapq.heappush(ready, (-(-(used[i] + 1) * period // streams[i][1]), i))
        i = heapq.heappop(ready)[1]
        taken.append((streams[i][0], used[i], step))
        used[i] += 1
        if used[i] < streams[i][1]:
            heapq.heappush(coming, (used[i] * period // streams[i][1], i))
    return taken


def schedules(spark: SparkSession, levels: list[tuple[dict[str, int], int]], sizes: dict[str, int]) -> DataFrame:
    """``steps`` of each group's blocks in a period, with its ``members``, ``quota``, ``period`` and ``level``.

    The table is made from a literal, so no Python worker has to hand it over.
    """
    rows = []
    for level, (quotas, _) in enumerate(levels):
        steps: dict[str, list[int]] = {group: [] for group in quotas}
        for group, _, step in schedule(quotas):
            steps[group].append(step)
        rows += [{"group": group, "members": sizes[group], "quota": quota, "period": sum(quotas.values()), "level": level,
                  "steps": steps[group]} for group, quota in quotas.items()]
    kind = "array<struct<group string, members bigint, quota bigint, period bigint, level int, steps array<bigint>>>"
    return checkpointed(spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), kind))))


def among_all(slot: Column, gaps: list[int], level: int) -> Column:
    """Slot in the whole order of a slot among the blocks of one level.

    The next level's blocks stand in the middle of every ``gap`` steps, and the
    level's own blocks fill the steps between them.
    """
    if gaps[level]:
        gap = gaps[level]
        slot = slot + F.floor((slot + (gap - 1 - gap // 2)) / (gap - 1))
    for gap in reversed(gaps[:level]):
        slot = slot * gap + gap // 2
    return slot


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None,
                block: int = BLOCK_DOCUMENTS) -> DataFrame:
    """Place of every document in the mixed order.

    Reads ``doc_id`` and ``source``; a NULL source is a source of its own.
    The target weight of a source is the one in ``weights``, and all sources without
    one there are pooled into one stream; without ``weights`` it is the number of
    documents to the power TEMPER.  A stream's documents are shuffled by
    a hash of their ids and cut into blocks.  ``slot`` is a block's turn in the
    endless schedule and ``position`` orders all documents.  ``balanced`` marks
    the documents before the first stream runs out: up to there positions have
    no gaps and every stream is less than one block away from its weight, or less than two if
    some group is due less than one block in LONGEST.
    Later on the slots of exhausted streams stay empty and the other streams
    keep their proportions, so no document is dropped or repeated.
    """
    stream = F.coalesce(F.concat(F.lit("source:"), F.col("source")), F.lit("no source"))
    weight = F.pow(F.count(F.lit(1)), F.lit(TEMPER))
    if weights is not None:
        listed = [F.lit(x) for source, w in weights.items() if w > 0 for x in (source, float(w))]
        target = F.element_at(F.create_map(*listed), F.col("source")) if listed else F.lit(None).cast("double")
        stream = F.when(target.isNotNull(), stream).otherwise(F.lit(POOLED))
        weight = F.coalesce(F.first("target"), F.lit(0.0))
    else:
        target = F.lit(None).cast("double")
    keyed = docs.select("doc_id", "source", stream.alias("stream"), target.alias("target"))
    members = stream_groups(keyed.groupBy("stream").agg(weight.alias("weight")))
    # One row per weight step at most, however many sources there are.
    groups = members.groupBy("group").agg(F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("members")).collect()
    levels = block_quotas({r["group"]: (r["weight"], r["members"]) for r in groups})
    gaps = [gap for _, gap in levels]
    sizes = {r["group"]: r["members"] for r in groups}
    made = schedules(docs.sparkSession, levels, sizes)
    quotas = made.drop("steps")
    plan = made.select("group", F.posexplode("steps").alias("turn", "step"))
    ranked = checkpointed(numbered_within(keyed.drop("target"), "stream", "doc_id", "rank"))
    lookup = bounded_broadcast(members.select("stream", "group", "member", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")))

    def scheduled(rows: DataFrame) -> DataFrame:
        number = F.floor(F.col("rank") / block) * F.col("members") + F.col("member")
        slot = F.col("cycle") * F.col("period") + F.col("step")
        placed = F.coalesce(*[F.when(F.col("level") == i, among_all(slot, gaps, i)) for i in range(len(gaps))], F.lit(None).cast("bigint"))
        return (rows.withColumn("part", (F.col("rank") % PARTS).cast("int")).join(lookup, ["stream", "part"])
                .join(F.broadcast(quotas), "group")
                .withColumn("turn", number % F.col("quota"))
                .withColumn("cycle", F.floor(number / F.col("quota")))
                .join(F.broadcast(plan), ["group", "turn"])
                .withColumn("slot", placed))

    # The first block that a stream cannot fill ends the balanced part.
    ends = ranked.groupBy("stream").agg(F.count(F.lit(1)).alias("rank"))
    end = scheduled(ends).agg(F.min("slot")).first()[0] or 0
    return scheduled(ranked).select(
        "doc_id", "source", "stream", "slot",
        (F.col("slot") * block + F.col("rank") % block).alias("position"),
        (F.col("slot") < F.lit(end)).alias("balanced"))
