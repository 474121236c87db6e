"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.session import checkpoint_root

LINKS_AT_ONCE = 200_000          # held by a task


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link every node to the smallest one that some links at a time connect it to."""
    root: dict[int, int] = {}

    def find(node: int) -> int:
        while (up := root.setdefault(node, node)) != node:
            root[node] = node = root[up]
        return node

    def stars() -> pa.RecordBatch:
        found = [(node, find(node)) for node in list(root)]
        return pa.RecordBatch.from_arrays([pa.array([n for n, r in found if n != r], pa.int64()),
                                           pa.array([r for n, r in found if n != r], pa.int64())], ["node", "least"])

    n = 0
    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            one, two = find(a), find(b)
            root[max(one, two)] = min(one, two)
        n += batch.num_rows
        if n >= LINKS_AT_ONCE:
            yield stars()
            root.clear()
            n = 0
    yield stars()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of an edge table ``(a, b)``.

    The component is its smallest node.  Each round links all neighbours of a node
    to the smallest of them, so a path shortens by half and a hub's neighbours are
    never gathered: only minima are aggregated and joined back.  Rounds are
    checkpointed, their number grows with the logarithm of the longest path.
    Before the first round, tasks shorten the paths within a bounded number of links,
    so that a small graph needs one round.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.where("a <> b").selectExpr("greatest(a, b) AS node", "least(a, b) AS least").checkpoint()
    links = (links.coalesce(max(1, math.ceil(links.count() / LINKS_AT_ONCE)))
             .mapInArrow(_stars, "node long, least long").checkpoint())
    count = [F.count("*"), F.bit_xor(F.xxhash64("node", "least"))]
    before = tuple(links.agg(*count).first())
    while True:
        both = links.unionByName(links.selectExpr("least AS node", "node AS least"))
        smallest = both.groupBy("node").agg(F.least(F.min("least"), F.col("node")).alias("root"))
        # larger neighbours move to the root (large star), then each node's roots meet (small star)
        large = (both.where("least > node").join(smallest, "node")
                 .selectExpr("least AS node", "root AS least").where("node <> least").distinct())
        least = large.groupBy("node").agg(F.min("least").alias("root"))
        links = (large.join(least, "node").selectExpr("least AS node", "root AS least")
                 .unionByName(least.selectExpr("node", "root AS least"))
                 .where("node <> least").distinct().checkpoint())
        state = tuple(links.agg(*count).first())
        if state == before:
            break
        before = state
    return links.selectExpr("node", "least AS component").unionByName(
        links.selectExpr("least AS node", "least AS component").distinct())
