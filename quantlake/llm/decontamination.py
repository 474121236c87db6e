"""Find benchmark passages in training documents by q-gram counts and alignment.

An edit breaks at most q of a passage's character q-grams, so a copy with few
edits keeps a known number of them, all near one diagonal of the passage-against-
document matrix.  Bands of diagonals with that many shared q-grams are aligned;
everything else is ruled out by counting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.llm.alignment import best_match
from quantlake.llm.text import mix, text_slices

GRAM_BYTES = 12
EDIT_RATE = 0.05
SHORTEST_ITEM = 2 * GRAM_BYTES
BLOCK_BYTES = 4 << 20
_FILTER_BITS = 22

LEAKS = "array<struct<item_id: long, start: long, end: long, edits: int>>"


def _characters(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of words with one space between them, the rows' bounds, and each byte's old place."""
    space = data <= 32
    kept = ~space
    kept[1:] |= ~space[:-1]
    at = np.flatnonzero(kept)
    return np.where(space, 32, data)[at].astype(np.uint8), np.searchsorted(at, bounds), at


def _grams(chars: np.ndarray) -> np.ndarray:
    """A hash of the GRAM_BYTES bytes from each place on."""
    n = len(chars) - GRAM_BYTES + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    wide = chars.astype(np.uint64)
    two = wide[:-1] | wide[1:] << np.uint64(8)
    four = two[:-2] | two[2:] << np.uint64(16)
    return mix((four[:n] | four[4:4 + n] << np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) + four[8:8 + n])


@dataclass(frozen=True)
class ItemBlock:
    """Benchmark items of a bounded size with the places of their q-grams."""

    ids: np.ndarray
    texts: list[bytes]
    budgets: np.ndarray             # edits allowed in each item
    needed: np.ndarray              # q-grams that a copy within the budget keeps
    grams: np.ndarray               # distinct, ascending
    first: np.ndarray               # bounds of each gram's places in the next two
    item: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, ids: list[int], texts: list[bytes], edit_rate: float) -> ItemBlock:
        lengths = np.array([len(t) for t in texts])
        budgets = np.minimum(lengths * edit_rate, (lengths - GRAM_BYTES) // GRAM_BYTES).astype(int)
        grams = [_grams(np.frombuffer(t, np.uint8)) for t in texts]
        item = np.repeat(np.arange(len(texts)), [len(g) for g in grams])
        offset = np.concatenate([np.arange(len(g)) for g in grams])
        order = np.argsort(every := np.concatenate(grams), kind="stable")
        distinct, first = np.unique(every[order], return_index=True)
        return cls(np.array(ids), texts, budgets, lengths - GRAM_BYTES + 1 - GRAM_BYTES * budgets,
                   distinct, np.append(first, len(every)), item[order], offset[order])

    def search(self, chars: np.ndarray, rows: np.ndarray,
               present: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """``(row, item, start, end, edits)`` of the items' copies in a slice of texts."""
        grams = _grams(chars)
        at = np.flatnonzero(present[grams >> np.uint64(64 - _FILTER_BITS)])
        found = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        row = np.searchsorted(rows, at, "right") - 1
        real = (self.grams[found] == grams[at]) & (at + GRAM_BYTES <= rows[row + 1])
        at, found, row = at[real], found[real], row[real]
        n = self.first[found + 1] - self.first[found]
        place = np.repeat(self.first[found] - np.cumsum(n) + n, n) + np.arange(n.sum())
        item, row = self.item[place], np.repeat(row, n)
        diagonal = np.repeat(at, n) - self.offset[place] - rows[row]
        # bands overlap by half, so diagonals a budget apart are together in one of them
        step = self.budgets[item] + 1
        band = np.floor_divide(diagonal, step)
        keys = np.stack([np.tile(row, 2), np.tile(item, 2), np.concatenate((band, band - 1))], 1)
        if not len(keys):
            return
        keys = keys[np.lexsort(keys.T[::-1])]
        new = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(1)))
        enough = np.diff(np.append(new, len(keys))) >= self.needed[keys[new, 1]]
        last = (-1, -1, -1)
        for r, i, b in keys[new[enough]].tolist():
            budget, text = int(self.budgets[i]), self.texts[i]
            begin = max(0, b * (budget + 1) - budget)
            region = chars[rows[r] + begin:min(rows[r + 1], rows[r] + (b + 2) * (budget + 1) + len(text) + budget)]
            edits, end = best_match(text, region.tobytes())
            end += begin
            if edits <= budget and not (last[:2] == (r, i) and end <= last[2] + 2 * budget):
                yield r, i, max(0, end - len(text)), end, edits
                last = (r, i, end)


def item_blocks(benchmark: DataFrame, edit_rate: float = EDIT_RATE,
                block_bytes: int = BLOCK_BYTES) -> list[ItemBlock]:
    """The benchmark's items in blocks of at most ``block_bytes`` of text (or one longer item).

    A repeated text counts under its smallest item id.  Items with fewer than
    SHORTEST_ITEM characters of words are no evidence of a leak and are left out.
    """
    items = (benchmark.where("text IS NOT NULL AND item_id IS NOT NULL")
             .groupBy("text").agg(F.min("item_id").alias("item_id")).select("item_id", "text"))
    blocks, ids, texts, size = [], [], [], 0
    for item in items.toLocalIterator():
        _, data, bounds = next(text_slices(pa.array([item.text])))
        chars = _characters(data, bounds)[0].tobytes().strip()
        if len(chars) < SHORTEST_ITEM:
            continue
        if ids and size + len(chars) > block_bytes:
            blocks.append(ItemBlock.of(ids, texts, edit_rate))
            ids, texts, size = [], [], 0
        ids.append(item.item_id)
        texts.append(chars)
        size += len(chars)
    return blocks + ([ItemBlock.of(ids, texts, edit_rate)] if ids else [])


def leaks(text: Column, blocks: list[ItemBlock]) -> Column:
    """Benchmark items in a text: their ids, where they lie in its UTF-8 bytes, and edits.

    Case, punctuation and line breaks don't matter.  Null and empty texts have none.
    """
    def search(block: ItemBlock) -> Column:
        @F.arrow_udf(LEAKS)
        def found(column: pa.Array) -> pa.Array:
            present = np.zeros(1 << _FILTER_BITS, bool)
            present[block.grams >> np.uint64(64 - _FILTER_BITS)] = True
            counts, hits = np.zeros(len(column) + 1, np.int32), []
            for row, data, bounds in text_slices(column):
                chars, rows, at = _characters(data, bounds)
                for r, i, start, end, edits in block.search(chars, rows, present):
                    counts[row + r + 1] += 1
                    first, last = at[rows[r] + start], at[rows[r] + end - 1]
                    hits.append((block.ids[i], first - bounds[r], last + 1 - bounds[r], edits))
            columns = list(zip(*hits)) or [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32())
            return pa.ListArray.from_arrays(
                pa.array(np.cumsum(counts, dtype=np.int32)),
                pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                           names=["item_id", "start", "end", "edits"]))
        return found(text)

    if not blocks:
        return F.lit(None).cast(LEAKS)
    return F.flatten(F.array(*map(search, blocks)))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """One row for each benchmark item found in a stored document."""
    blocks = item_blocks(spark.read.parquet(f"{root}/benchmark.parquet"))
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return documents.select("doc_id", F.inline(leaks(F.col("text"), blocks)))


def drop_leaked(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Keep documents without any benchmark item, with their columns unchanged."""
    blocks = item_blocks(spark.read.parquet(f"{root}/benchmark.parquet"))
    return documents.where(F.coalesce(F.size(leaks(F.col("text"), blocks)), F.lit(0)) <= 0)
