"""Compression of vectors to short codes, in whole numbers throughout.

A vector is cut into parts, and each part is named by its nearest entry in a
codebook.  Distances are taken after an integer Walsh-Hadamard transform, which
multiplies every squared distance by the same number.  Its first coefficients hold
most of a difference, so most entries are ruled out after one or two of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
BLOCK_VECTORS = 4096


def whole_components(vector: Column, scale: int = SCALE) -> Column:
    """Components times ``scale``, rounded down; null if one is missing or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(vector.isNotNull() & ~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """Transform of each row, padded with zeros to a power of two, in order of sign changes."""
    size = 1 << max(0, rows.shape[1] - 1).bit_length()
    signs = np.ones((1, 1), np.int64)
    while len(signs) < size:
        signs = np.block([[signs, signs], [signs, -signs]])
    signs = signs[np.argsort((signs[:, 1:] != signs[:, :-1]).sum(1))]
    return rows @ signs[:, :rows.shape[1]].T


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry, the first of equals, and the squared distance.

    The sum over the first coefficients never exceeds the whole distance.  So an entry
    whose sum is beyond the distance of any other one is out.
    """
    x, c = walsh_hadamard(parts), walsh_hadamard(entries)
    sums = (x[:, :1] - c[None, :, 0]) ** 2
    guess = sums.argmin(1)
    limit = ((x - c[guess]) ** 2).sum(1)
    row, entry = np.nonzero(sums <= limit[:, None])
    sums = sums[row, entry]
    for k in range(1, x.shape[1]):
        sums = sums + (x[row, k] - c[entry, k]) ** 2
        left = sums <= limit[row]
        row, entry, sums = row[left], entry[left], sums[left]
    order = np.lexsort((entry, sums, row))
    first = order[np.append(True, np.diff(row[order]) > 0)[:len(order)]]
    return entry[first], sums[first] // x.shape[1]


def _exact(vectors: np.ndarray, books: list[np.ndarray]) -> np.ndarray:
    """The vectors as 64-bit numbers if all sums fit, else as Python's."""
    largest = max(max(int(b.max(initial=0)), -int(b.min(initial=0))) for b in (vectors, *books))
    return vectors if (2 * largest * vectors.shape[1]) ** 2 * max(1, vectors.shape[1]) < 2 ** 62 else vectors.astype(object)


def _blocks(batches: Iterator[pa.RecordBatch], books: list[np.ndarray], column: int
            ) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray, np.ndarray]]:
    """Rows in blocks, with their parts, nearest entries and squared distances, a column for each part."""
    width = sum(b.shape[1] for b in books)
    cuts = np.cumsum([b.shape[1] for b in books])[:-1]
    for batch in batches:
        for low in range(0, batch.num_rows, BLOCK_VECTORS):
            block = batch.slice(low, BLOCK_VECTORS)
            vectors = _exact(block.column(column).flatten().to_numpy().reshape(-1, width), books)
            parts = np.split(vectors, cuts, 1)
            found = [nearest_entries(p, b.astype(vectors.dtype)) for p, b in zip(parts, books)]
            yield block, parts, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def first_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES) -> list[np.ndarray]:
    """Codebooks made of the parts of the vectors with the smallest ids.

    Parts are equal if the length allows it, else the last ones are one shorter.
    Only ``entries`` vectors come to the driver.
    """
    first = vectors.orderBy("id", "vector").limit(entries).collect()
    width = len(first[0].vector) if first else 0
    same = [r.vector for r in first if len(r.vector) == width]
    rows = np.array(same, object).reshape(len(same), width)
    return [np.array(p, object) for p in np.array_split(rows, parts, 1)]


def improve(vectors: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks with each entry moved to the mean of its parts, rounded down.

    Every task adds up its parts by entry; the sums, as many as the codebooks have
    numbers, are all that comes to the driver.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(b), b.shape[1] + 1), object) for b in books]
        for _, parts, codes, _ in _blocks(batches, books, 0):
            for total, part, code in zip(sums, parts, codes.T):
                order = np.argsort(code, kind="stable")
                starts = np.flatnonzero(np.append(True, np.diff(code[order]) > 0))
                counted = np.append(part[order], np.ones((len(part), 1), part.dtype), 1)
                total[code[order][starts]] += np.add.reduceat(counted, starts).astype(object)
        rows = [(p, e, k, str(v)) for p, total in enumerate(sums) for e, k in zip(*np.nonzero(total[:, -1:] * np.ones(total.shape[1], int)))
                for v in [total[e, k]]]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[c] for r in rows], t) for c, t in enumerate((pa.int32(), pa.int32(), pa.int32(), pa.string()))],
            ["part", "entry", "position", "total"])

    sums = (vectors.select("vector").mapInArrow(add, "part int, entry int, position int, total string")
            .groupBy("part", "entry", "position").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    totals = {(r.part, r.entry, r.position): int(r.total) for r in sums}
    books = [b.copy() for b in books]
    for (p, e, k), total in totals.items():
        if k < books[p].shape[1]:
            books[p][e, k] = total // totals[p, e, books[p].shape[1]]
    return books


def encode(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
           rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """``vectors`` with ``codes`` (an entry number for each part) and ``error``, and the codebooks.

    ``vectors`` has an ``id`` and a ``vector`` of whole numbers.  Rows with a null in
    either, or of another length than the vector with the smallest id, take no part.
    Of entries equally near the first one counts; an entry that is nearest to no part
    stays as it is.  ``error`` is the squared distance of the vector to its entries, at most
    2**63 - 1.
    """
    vectors = vectors.where("id IS NOT NULL AND vector IS NOT NULL")
    books = first_codebooks(vectors, parts, entries)
    width = sum(b.shape[1] for b in books)
    vectors = vectors.where(F.size("vector") == width)
    for _ in range(rounds if width else 0):
        books = improve(vectors, books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, codes, errors in _blocks(batches, books, block_column):
            ends = pa.array(np.arange(0, codes.size + 1, codes.shape[1], dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [*block.columns, pa.ListArray.from_arrays(ends, pa.array(codes.ravel().astype(np.int32))),
                 pa.array([min(int(e), 2 ** 63 - 1) for e in errors.sum(1)], pa.int64())], [*block.schema.names, "codes", "error"])

    block_column = vectors.columns.index("vector")
    schema = vectors.drop("codes", "error").schema.add("codes", ArrayType(IntegerType())).add("error", LongType())
    return vectors.drop("codes", "error").mapInArrow(assign, schema), books


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components in decimal, by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """The code of every stored vector, with the error it makes and that of all vectors of its label."""
    vectors = (spark.read.parquet(f"{root}/embeddings.parquet")
               .select(F.col("vec_id").alias("id"), whole_components(F.col("embedding")).alias("vector"), "label"))
    coded, books = encode(vectors)
    hexadecimal = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    coded = coded.select(F.col("id").alias("vec_id"), hexadecimal.alias("code"), "error", "label").checkpoint()
    errors = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return (coded.alias("c").join(errors.alias("e"), F.col("c.label").eqNullSafe(F.col("e.label")))
            .select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")))
