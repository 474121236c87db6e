"""Exact nearest vectors by inner product, with a k-d tree for each shard.

Vectors are dealt into shards of bounded size and queries into blocks, and each
pair of shard and block is searched by itself.  A tree splits its shard at medians
and keeps the tight box around every branch.  A query visits branches in order of
the best score their box allows and stops once none can beat its k-th best.  That
k-th best, found in one shard first, is passed on to all others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.session import checkpoint_root

SHARD_VECTORS = 8192
BLOCK_QUERIES = 4096
LEAF_VECTORS = 256
SCALE = 1024
RESULTS = 10


class Tree:
    """Vectors of one shard; nodes are stored in arrays, children after their parent."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        # a repeated id keeps its greatest vector, wherever the rows come from
        order = np.lexsort((*vectors.T[::-1], ids))
        order = order[np.append(ids[order][1:] != ids[order][:-1], True)[:len(order)]]
        self.ids, self.vectors = ids[order], vectors[order]
        self.spans, self.children, low, high, least = [], [], [], [], []
        todo = [(0, len(self.ids), -1)]
        while todo:
            start, end, parent = todo.pop()
            node, own = len(self.spans), self.vectors[start:end]
            if parent >= 0:
                self.children[parent].append(node)
            self.spans.append((start, end))
            self.children.append([])
            low.append(own.min(0))
            high.append(own.max(0))
            least.append(int(self.ids[start:end].min()))
            if end - start > LEAF_VECTORS:
                widest = int(np.argmax(high[-1] - low[-1])) if own.shape[1] else 0
                half = (end - start) // 2
                split = (np.argpartition(own[:, widest], half) if own.shape[1] else np.arange(end - start))
                self.vectors[start:end], self.ids[start:end] = own[split], self.ids[start:end][split]
                todo += [(start, start + half, node), (start + half, end, node)]
        self.low, self.high, self.least = np.array(low), np.array(high), least

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The greatest inner product each node's box allows each query."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query_id: int, query: np.ndarray, bounds: np.ndarray, k: int,
               beaten: tuple[int, int] | None) -> list[tuple[int, int]]:
        """The k best ``(-score, id)`` in order, without those that don't come before ``beaten``."""
        best: list[tuple[int, int]] = []
        limit = beaten
        heap = [(-int(bounds[0]), self.least[0], 0)]
        while heap:
            bound, least, node = heapq.heappop(heap)
            if limit is not None and (bound, least) >= limit:
                break
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(heap, (-int(bounds[child]), self.least[child], child))
                continue
            start, end = self.spans[node]
            ids, scores = self.ids[start:end], self.vectors[start:end] @ query
            good = ids != query_id
            if limit is not None:
                good &= scores >= -limit[0]
            ids, scores = ids[good], scores[good]
            top = np.lexsort((ids, -scores))[:k]
            best = sorted(best + [(-int(s), int(i)) for s, i in zip(scores[top], ids[top])])[:k]
            if len(best) == k and (limit is None or best[-1] < limit):
                limit = best[-1]
        return [b for b in best if beaten is None or b < beaten]


def _exact(vectors: np.ndarray) -> np.ndarray:
    """As doubles, whose products are fast, if all sums stay exact; else as integers."""
    largest = max((int(np.abs(vectors).max()) if vectors.size else 0), 1)
    return vectors.astype(float) if largest ** 2 * max(1, vectors.shape[1]) < 2 ** 52 else vectors.astype(object)


def _search_cells(cells: DataFrame, k: int) -> DataFrame:
    """Search every cell's queries in its vectors.

    Rows of a cell arrive together, vectors first, so a task holds one shard's tree
    and one batch of queries at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, tree, ids, vectors = None, None, [], []
        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in range(3))))
            values = batch.column(5)
            sizes = values.value_lengths().to_numpy()
            flat, ends = values.flatten().to_numpy(), np.cumsum(sizes)
            own, kth, kth_id = (batch.column(c) for c in (4, 6, 7))
            is_query = batch.column(3).to_numpy(zero_copy_only=False)
            cuts = [i for i in range(1, len(keys)) if keys[i] != keys[i - 1] or is_query[i] != is_query[i - 1]]
            for start, end in zip([0, *cuts], [*cuts, len(keys)]):
                if keys[start] != cell:
                    cell, tree, ids, vectors = keys[start], None, [], []
                block = flat[ends[start] - sizes[start]:ends[end - 1]].reshape(end - start, sizes[start])
                numbers = own.slice(start, end - start).to_numpy()
                if not is_query[start]:
                    ids.append(numbers)
                    vectors.append(block)
                    continue
                if not ids and tree is None:
                    continue
                if tree is None:
                    tree = Tree(np.concatenate(ids), _exact(np.concatenate(vectors)))
                    ids, vectors = [], []
                queries = _exact(block)
                if object in (queries.dtype, tree.vectors.dtype) or \
                        np.abs(queries).max(initial=0) * np.abs(tree.vectors).max(initial=0) * block.shape[1] >= 2 ** 52:
                    queries, tree.vectors, tree.low, tree.high = (
                        np.array([[int(x) for x in row] for row in m], object).reshape(m.shape)
                        for m in (queries, tree.vectors, tree.low, tree.high))
                bounds = tree.bounds(queries)
                rows = []
                for i, q in enumerate(numbers.tolist()):
                    beaten = (-kth[start + i].as_py(), kth_id[start + i].as_py()) if kth[start + i].is_valid else None
                    rows += [(q, b[1], -b[0]) for b in tree.search(q, queries[i], bounds[i], k, beaten)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                     ["query_id", "vec_id", "score"])

    columns = ["size", "shard", "block", "is_query", "id", "vector", "kth", "kth_id"]
    return (cells.select(columns).repartition("size", "shard", "block")
            .sortWithinPartitions("size", "shard", "block", "is_query")
            .mapInArrow(run, "query_id long, vec_id long, score long"))


def _best(found: DataFrame, k: int) -> DataFrame:
    """Each query's k best rows as an array in order."""
    entry = F.struct((-F.col("score")).alias("cost"), F.col("vec_id"))
    return found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(entry)), 1, k).alias("best"))


def whole_vector(vector: Column, scale: int = SCALE) -> Column:
    """Components times ``scale`` as whole numbers; null if one is missing or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(vector.isNotNull() & ~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = RESULTS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the k greatest inner products of each query.

    Both tables have an ``id`` and a ``vector`` of whole numbers; rows with a null in
    either take no part.  Only vectors as long as the query count, and not the one
    with its own id.  Ties go to the smaller id.  Of a repeated id the greatest vector counts.
    """
    checkpoint_root(vectors.sparkSession)
    usable = "id IS NOT NULL AND vector IS NOT NULL"
    vectors = vectors.where(usable).select("id", "vector", F.size("vector").alias("size"))
    queries = (queries.where(usable).groupBy("id").agg(F.max("vector").alias("vector"))
               .withColumn("size", F.size("vector")))
    shards = -(-vectors.count() // SHARD_VECTORS) or 1
    blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    spread = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    none = F.lit(None).cast("long")
    home = spread(shards, "home")
    dealt = (vectors.withColumns({"shard": spread(shards, "shard"), "is_query": F.lit(False), "kth": none, "kth_id": none})
             .withColumn("block", every(blocks)))
    asked = queries.withColumns({"is_query": F.lit(True), "block": spread(blocks, "block")})
    first = _best(_search_cells(dealt.unionByName(
        asked.withColumns({"shard": home, "kth": none, "kth_id": none})), k), k).checkpoint()
    if shards > 1:
        limits = first.where(F.size("best") == k).select(
            F.col("query_id").alias("id"), (-F.element_at("best", -1)["cost"]).alias("kth"),
            F.element_at("best", -1)["vec_id"].alias("kth_id"))
        others = (asked.join(limits, "id", "left").withColumn("home", home).withColumn("shard", every(shards))
                  .where("shard <> home").drop("home"))
        rest = _search_cells(dealt.unionByName(others), k)
        again = first.select("query_id", F.inline("best")).select("query_id", "vec_id", (-F.col("cost")).alias("score"))
        first = _best(again.unionByName(rest), k)
    return (first.select("query_id", F.posexplode("best").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.cost")).alias("score")))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest stored vectors of every hundredth one."""
    vectors = (spark.read.parquet(f"{root}/embeddings.parquet")
               .select(F.col("vec_id").alias("id"), whole_vector(F.col("embedding")).alias("vector")))
    return nearest(vectors, vectors.where("id % 100 = 0"))
