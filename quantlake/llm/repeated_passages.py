"""Removal of passages that stand earlier in a corpus, exact to the byte.

Every position of a text begins a suffix.  A radix sort from the most significant
digit orders suffixes through their first ``length`` bytes only, so suffixes left
together at the end are the repeated passages.  Sorting each suffix by itself would
move a corpus many times over, so neighbours travel together:

* The first digit of a suffix is the smallest hash of any ``MARK_BYTES`` bytes among
  its first ``length``.  Neighbours mostly share it, and equal suffixes always do.
* The second digit is all that a run of such neighbours covers.  Where it is equal,
  the whole run is repeated.
* Only runs that share the first digit but not the second go on to the last pass,
  which tells their suffixes apart one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantlake.llm.text import joined_bytes, mix
from quantlake.session import work_path

LENGTH = 100
MARK_BYTES = 32
SLICE_BYTES = 1 << 20            # bytes hashed at once
RUN_SUFFIXES = 4096              # a longer run (of periodic text) is cut
COMBINED_RUNS = 1 << 20          # runs compared within a task before they are shuffled
LARGE_GROUP = 1 << 20            # more suffixes than this under one digit are never brought together
RUNS = "mark long, stretch long, place long, start int, n int, loops boolean, known boolean"
_ODD = 0x9E3779B97F4A7C15        # odd, so it has an inverse modulo 2**64


class Hashes:
    """64-bit hashes of any stretches of ``data``, equal wherever the bytes are."""

    _byte = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))

    def __init__(self, data: np.ndarray):
        up = np.full(len(data) + 1, _ODD, np.uint64)
        self.down = np.full(len(data) + 1, pow(_ODD, -1, 1 << 64), np.uint64)
        up[0] = self.down[0] = 1
        np.cumprod(up, out=up)
        np.cumprod(self.down, out=self.down)
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._byte[data] * up[:-1], out=self.total[1:])

    def __call__(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.down[start])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:size - width], values[width - size:]) if size < width else values


def _runs(data: np.ndarray, whole: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring suffixes with one first digit.

    ``whole`` tells for each position whether its suffix has ``length`` bytes.
    Returns the digits, start and number of suffixes of each run, and whether its
    first digit stands in it twice, so that suffixes within it may be equal.
    """
    hashes = Hashes(data)
    part = min(MARK_BYTES, length)
    marks = hashes(slice(0, len(data) - part + 1), slice(part, None))
    mark = _least(marks, length - part + 1)
    changes = np.ones(len(mark) + 1, bool)
    changes[1:-1] = (mark[1:] != mark[:-1]) | (whole[1:] != whole[:-1])
    edges = np.flatnonzero(changes)
    start, n = edges[:-1][whole[edges[:-1]]], np.diff(edges)[whole[edges[:-1]]]
    pieces = -(-n // RUN_SUFFIXES)
    piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = np.repeat(start, pieces) + piece * RUN_SUFFIXES
    n = np.minimum(np.repeat(n, pieces) - piece * RUN_SUFFIXES, RUN_SUFFIXES)
    covered = n + length - part
    first = np.cumsum(covered) - covered
    at = np.arange(covered.sum()) + np.repeat(start - first, covered)
    hits = (marks[at] == np.repeat(mark[start], covered)).astype(np.int32)
    loops = np.add.reduceat(hits, first) > 1 if len(first) else np.zeros(0, bool)
    return mark[start], hashes(start, start + n + length - 1), start, n, loops


def _combined(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Runs of one task, with those marked as ``known`` that repeat an earlier one.

    These need no comparison with other tasks' runs, so they are spread evenly.
    """
    mark, stretch, place, start, n, loops = (np.concatenate(c) for c in zip(*parts))
    order = np.lexsort((start, place, stretch, mark))
    mark, stretch, place, start, n, loops = (c[order] for c in (mark, stretch, place, start, n, loops))
    known = np.zeros(len(mark), bool)
    known[1:] = (mark[1:] == mark[:-1]) & (stretch[1:] == stretch[:-1])
    mark = np.where(known, mix(place.astype(np.uint64) + mix(start.astype(np.uint64))), mark)
    return pa.RecordBatch.from_arrays([
        pa.array(mark.view(np.int64)), pa.array(stretch.view(np.int64)), pa.array(place), pa.array(start.astype(np.int32)),
        pa.array(n.astype(np.int32)), pa.array(loops), pa.array(known)],
        ["mark", "stretch", "place", "start", "n", "loops", "known"])


def suffix_runs(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """All suffixes of ``length`` bytes or more in ``texts`` (``place``, ``data``), in runs."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            places = batch.column(0).to_numpy()
            data, bounds = joined_bytes(batch.column(1))
            for low in range(0, len(data) - length + 1, SLICE_BYTES):
                high = min(low + SLICE_BYTES, len(data) - length + 1)
                position = np.arange(low, high)
                row = np.searchsorted(bounds, position, "right") - 1
                mark, stretch, start, n, loops = _runs(
                    data[low:high + length - 1], position + length <= bounds[row + 1], length)
                parts.append((mark, stretch, places[row[start]], start + low - bounds[row[start]], n, loops))
                size += len(start)
                if size >= COMBINED_RUNS:
                    yield _combined(parts)
                    parts, size = [], 0
        if parts:
            yield _combined(parts)

    return texts.select("place", "data").mapInArrow(encode, RUNS)


def compare_runs(runs: DataFrame) -> DataFrame:
    """The runs that are repeated, and those left ``open``: their suffixes must be told apart.

    ``size`` is the number of suffixes that share the first digit.
    """
    same = Window.partitionBy("mark")
    equal = Window.partitionBy("mark", "stretch").orderBy("place", "start")
    return (runs.repartition("mark")
            .withColumn("again", F.col("known") | F.lag("place").over(equal).isNotNull())
            .withColumn("open", ~F.col("again") & (F.col("loops") | (F.min("stretch").over(same) != F.max("stretch").over(same))))
            .withColumn("size", F.sum("n").over(same))
            .where("again OR open").select("mark", "place", "start", "n", "open", "size"))


def _compare_suffixes(stretches: DataFrame, length: int) -> DataFrame:
    """Repeated suffixes among runs that share their first digit, group by group in order."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if waiting is None else [waiting, batch]).combine_chunks()
            if not table.num_rows:
                continue
            marks = table["mark"].to_numpy()
            whole = int(np.flatnonzero(marks != marks[-1]).max(initial=-1)) + 1
            waiting = table.slice(whole).to_batches()[0]
            yield from repeated(table.slice(0, whole))
        if waiting is not None:
            yield from repeated(pa.Table.from_batches([waiting]))

    def repeated(table: pa.Table) -> Iterator[pa.RecordBatch]:
        marks, sizes = table["mark"].to_numpy(), np.cumsum(table["n"].to_numpy(), dtype=np.int64)
        low = 0
        while low < len(marks):
            # whole groups, about a slice of suffixes at a time
            high = int(np.searchsorted(sizes, (sizes[low - 1] if low else 0) + SLICE_BYTES // 4, "right"))
            high = max(high, low + 1)
            high = int(np.searchsorted(marks, marks[high - 1], "right"))
            yield batch_repeats(table.slice(low, high - low).combine_chunks())
            low = high

    def batch_repeats(table: pa.Table) -> pa.RecordBatch:
        n = table["n"].to_numpy().astype(np.int64)
        data, bounds = joined_bytes(table["bytes"].chunk(0))
        row = np.repeat(np.arange(len(n)), n)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        at = bounds[row] + offset
        value = Hashes(data)(at, at + length)
        mark = table["mark"].to_numpy()[row]
        order = np.lexsort((value, mark))               # stable: earlier suffixes stay first
        again = np.zeros(len(row), bool)
        again[order[1:]] = (value[order[1:]] == value[order[:-1]]) & (mark[order[1:]] == mark[order[:-1]])
        begins = again.copy()
        begins[1:] &= ~again[:-1] | (offset[1:] == 0)
        ends = again.copy()
        ends[:-1] &= ~again[1:] | (offset[1:] == 0)
        first, last = np.flatnonzero(begins), np.flatnonzero(ends)
        return pa.RecordBatch.from_arrays([
            pa.array(table["place"].to_numpy()[row[first]]),
            pa.array((table["start"].to_numpy()[row[first]] + offset[first]).astype(np.int32)),
            pa.array((last - first + 1).astype(np.int32))], ["place", "start", "n"])

    return (stretches.select("mark", "place", "start", "n", "bytes").repartition("mark")
            .sortWithinPartitions("mark", "place", "start").mapInArrow(compare, "place long, start int, n int"))


def _single_suffixes(stretches: DataFrame, length: int) -> DataFrame:
    """The suffixes of runs, each as a run of its own with its hash as first digit."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            n = batch.column(3).to_numpy().astype(np.int64)
            data, bounds = joined_bytes(batch.column(4))
            row = np.repeat(np.arange(len(n)), n)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            at = bounds[row] + offset
            value, mark = Hashes(data)(at, at + length), batch.column(0).to_numpy()[row].view(np.uint64)
            yield _combined([(mix(value + mark), value, batch.column(1).to_numpy()[row],
                              batch.column(2).to_numpy()[row] + offset, np.ones(len(row), np.int32), np.zeros(len(row), bool))])

    return stretches.select("mark", "place", "start", "n", "bytes").mapInArrow(split, RUNS)


def repeated_suffixes(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``place``, ``start``, ``n``: runs of positions whose next ``length`` bytes stand earlier in ``texts``.

    ``texts`` has a unique ``place``, which gives their order, and ``data``, their bytes.
    """
    spark = texts.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, name)
        table.write.parquet(path)
        return spark.read.parquet(path)

    runs = stored(compare_runs(suffix_runs(texts, length)), "suffix-runs")
    stretches = stored(
        runs.where("open").join(texts, "place")
        .select("mark", "place", "start", "n", "size", F.expr(f"substring(data, start + 1, n + {length - 1})").alias("bytes")),
        "suffix-stretches")
    small = _compare_suffixes(stretches.where(F.col("size") <= LARGE_GROUP), length)
    large = compare_runs(_single_suffixes(stretches.where(F.col("size") > LARGE_GROUP), length))
    columns = ["place", "start", "n"]
    return runs.where("NOT open").select(columns).unionByName(small).unionByName(large.select(columns))


def placed(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``data`` (UTF-8, null as empty) and ``place``, unique and rising with ``doc_id``.

    Ids that are unique are places themselves.  Otherwise rows are numbered in order
    of id, null last, and rows of one id in an order that depends on their texts only.
    """
    rows = documents.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data"))
    twice = documents.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL")
    if twice.isEmpty():
        return rows.withColumn("place", F.col("doc_id").cast("long"))
    keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("data")]
    path = work_path(documents.sparkSession, "placed-texts")
    (rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(path))
    return documents.sparkSession.read.parquet(path)


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (bytes) of every document.

    A byte goes if any ``length`` bytes around it stand earlier: in a document of
    smaller id, or in the same one.  Passages may overlap, and each is judged by the
    texts as given.  Null texts are empty, texts under ``length`` bytes stay whole,
    and ``n_spans`` counts the gaps left.  Of rows that repeat an id, each counts as a
    document of its own.
    """
    texts = placed(documents)
    found = (repeated_suffixes(texts, length).groupBy("place")
             .agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("ns")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, spans = [], [], []
            for data, starts, ns in zip(*(batch.column(c) for c in (1, 2, 3))):
                data = data.as_py()
                sizes.append(len(data))
                if not starts.is_valid:
                    kept.append(data)
                    spans.append(0)
                    continue
                start, n = (x.values.to_numpy().astype(np.int64) for x in (starts, ns))
                order = np.argsort(start)
                start, end = start[order], np.maximum.accumulate((start + n + length - 1)[order])
                new = np.append(True, start[1:] > end[:-1])
                begins, ends = start[new], end[np.append(new[1:], True)]
                edges = [0, *np.stack([begins, ends], 1).ravel().tolist(), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append(len(begins))
            removed = [n - len(k) for n, k in zip(sizes, kept)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, removed, spans)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (texts.join(found, "place", "left").select("doc_id", "data", "starts", "ns")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every stored document without repeated passages of 100 bytes, as a digest."""
    return (remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
