"""Interleave sources at target weights with a proportionate-fair schedule.

Every source's documents form blocks.  At weight w, block i of a source may start
at slot i / w and is due by slot (i + 1) / w.  Giving each slot to the released
block with the earliest deadline meets all deadlines, so at any point of the mix a
source is less than one block away from its target.
"""

from __future__ import annotations

import heapq
import json
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_DOCUMENTS = 16
PERIOD = 1000
SMOOTHING = 0.5


def whole_slots(weights: list[float], period: int) -> list[int]:
    """Slots of a period for each weight: its exact share rounded down or up, ``period`` in total.

    A share below one slot still gets one, taken from the sources that are furthest
    above their share.
    """
    total = sum(weights)
    exact = [w / total * period for w in weights]
    slots = [max(1, int(x)) for x in exact]
    by_rest = sorted(range(len(exact)), key=lambda i: slots[i] - exact[i])
    for i in by_rest[:max(0, period - sum(slots))]:
        slots[i] += 1
    while sum(slots) > period:
        slots[max((i for i, n in enumerate(slots) if n > 1), key=lambda i: slots[i] - exact[i])] -= 1
    return slots


def schedule(slots: list[int]) -> list[tuple[int, int, int, int, int]]:
    """One period: ``(source, block, slot, release, deadline)`` for each slot, earliest deadline first."""
    period = sum(slots)
    coming = [(0, -(-period // n), s, 0) for s, n in enumerate(slots)]
    heapq.heapify(coming)
    released: list[tuple[int, int, int, int]] = []
    plan = []
    for slot in range(period):
        while coming and coming[0][0] <= slot:
            release, deadline, source, block = heapq.heappop(coming)
            heapq.heappush(released, (deadline, source, block, release))
        deadline, source, block, release = heapq.heappop(released)
        plan.append((source, block, slot, release, deadline))
        if (block := block + 1) < slots[source]:
            n = slots[source]
            heapq.heappush(coming, (block * period // n, -(-(block + 1) * period // n), source, block))
    return plan


def _table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table from values known while planning."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def target_weights(documents: DataFrame, smoothing: float = SMOOTHING,
                   period: int = PERIOD) -> dict[str | None, float]:
    """Each source's share of documents to the power ``smoothing``, scaled to 1.

    Below 1 the power lifts small sources over their natural share.  Only sources
    that earn a slot of the period are named, so there are at most ``period``.
    """
    sizes = (documents.where("source IS NOT NULL").groupBy("source").count()
             .withColumn("weight", F.pow("count", F.lit(smoothing))))
    total = sizes.agg(F.sum("weight")).first()[0]
    if not total:
        return {}
    named = sizes.where(F.col("weight") >= total / period).orderBy("source").collect()
    return {r.source: r.weight / total for r in named}


def mix(documents: DataFrame, weights: dict[str | None, float], block_documents: int = BLOCK_DOCUMENTS,
        period: int = PERIOD) -> DataFrame:
    """All documents with ``block``, ``release``, ``deadline`` and ``slot``; the mix is in order of slot.

    Sources without a weight, null among them, form one more source, with the
    weight under the key None or else what the others leave of 1.  No document is
    dropped or repeated: once a source has run out, its slots stay empty and the
    others keep their proportions.  Documents of a source follow in the order of a hash.
    Columns of the documents that have one of the four names are replaced.
    """
    spark = documents.sparkSession
    named = sorted((s for s in weights if s is not None and weights[s] > 0))
    rest = weights.get(None, max(0.0, 1 - sum(weights[s] for s in named)))
    if len(named) >= period:
        raise ValueError(f"{len(named)} sources need a period of more than {period} slots")
    slots = whole_slots([weights[s] for s in named] + [rest or 1e-9], period)
    sources = _table(spark, [{"name": s, "stream": i} for i, s in enumerate(named)], "name: string, stream: int")
    plan = _table(spark, [dict(zip(("stream", "turn", "at", "opens", "due", "turns"), (*row, slots[row[0]])))
                          for row in schedule(slots)],
                  "stream: int, turn: long, at: long, opens: long, due: long, turns: long")
    # number each source's documents: within hash buckets, then buckets in a row.  With as many
    # buckets as a bucket has documents, neither step gathers more than the root of the corpus
    buckets = max(1, math.isqrt(documents.count()))
    own = documents.columns
    kept = [F.col(c).alias(f"_{i}") for i, c in enumerate(own)]
    rows = (documents.select(*kept, F.col("source").alias("name"), F.xxhash64("doc_id", F.lit("mix")).alias("hash"),
                             F.col("doc_id").alias("id"))
            .join(F.broadcast(sources), "name", "left")
            .withColumn("stream", F.coalesce("stream", F.lit(len(named))))
            .withColumn("bucket", F.pmod(F.shiftrightunsigned("hash", 16), F.lit(buckets))))
    before = (rows.groupBy("stream", "bucket").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(Window.partitionBy("stream").orderBy("bucket")) - F.col("n"))
              .drop("n"))
    within = Window.partitionBy("stream", "bucket").orderBy("hash", "id")
    numbered = (rows.withColumn("number", F.row_number().over(within) - 1).join(before, ["stream", "bucket"])
                .withColumn("block", F.expr(f"(before + number) DIV {block_documents}")))
    turns = F.broadcast(plan.select("stream", "turns").distinct())
    cycle = F.expr(f"(block DIV turns) * {period}")
    return (numbered.join(turns, "stream").withColumn("turn", F.col("block") % F.col("turns"))
            .join(F.broadcast(plan.drop("turns")), ["stream", "turn"])
            .select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(own) if c not in MIX_COLUMNS], "block",
                    (cycle + F.col("opens")).alias("release"), (cycle + F.col("due")).alias("deadline"),
                    (cycle + F.col("at")).alias("slot")))


MIX_COLUMNS = ("block", "release", "deadline", "slot")


def in_mix_order(mixed: DataFrame) -> DataFrame:
    """Lay the mix out in files that follow each other in order of slot."""
    return mixed.repartitionByRange("slot", "doc_id").sortWithinPartitions("slot", "doc_id")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The slot of every stored document in a mix that lifts small sources."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source")
    return mix(documents, target_weights(documents))
