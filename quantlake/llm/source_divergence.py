"""How far the wording of each source is from that of other sources in its language.

Most terms are rare, so most of a source's terms share a handful of counts.  For
each count a source keeps a bitmap of the terms it has that often.  For two sources,
the common bits of two bitmaps are the terms with that pair of counts; their number
times the distance of the two frequencies is what all of them add.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantlake.llm.text import joined_bytes, word_hashes
from quantlake.operators.tables import number_in_order
from quantlake.session import work_path

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SHELF_BLOCKS = 32                # blocks of 64 terms that are compared in one piece
TILE_SOURCES = 32                # sources compared with each other in one piece
STRIP_ROWS = 256
SLICE_BYTES = 1 << 21            # text read at once

# terms are runs of ASCII letters, in lower case, and characters beyond ASCII
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[128:] = range(128, 256)
_LETTERS[ord("a"):ord("z") + 1] = _LETTERS[ord("A"):ord("Z") + 1] = range(ord("a"), ord("z") + 1)

# The same report by direct comparison of every term's frequencies.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms,
           row_number() OVER () AS row
    FROM documents),
t AS (SELECT row, lang, source, unnest(terms) AS term FROM d),
kept AS (SELECT lang, term, count(*) AS total FROM t GROUP BY ALL HAVING count(DISTINCT row) >= 10),
v AS (SELECT lang, count(*)::HUGEINT AS v, sum(total)::HUGEINT AS n FROM kept GROUP BY lang),
g AS (SELECT DISTINCT lang, source FROM d),
c AS (SELECT lang, source, term, count(*) AS n FROM t SEMI JOIN kept USING (lang, term) GROUP BY ALL),
size AS (SELECT lang, source, sum(n)::HUGEINT AS n FROM c GROUP BY ALL),
p AS (
    SELECT g.lang, g.source, kept.term, coalesce(c.n, 0) AS n,
           1 + 1000000000::HUGEINT * (coalesce(c.n, 0) + 2) // (coalesce(size.n, 0) + 2 * v.v) AS p,
           1 + 1000000000::HUGEINT * (kept.total + 2) // (v.n + 2 * v.v) AS q
    FROM g JOIN kept USING (lang) JOIN v USING (lang)
    LEFT JOIN size ON size.lang = g.lang AND size.source = g.source
    LEFT JOIN c ON c.lang = g.lang AND c.source = g.source AND c.term = kept.term),
pairs AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(pairs.value, 0) AS value
    FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN pairs ON pairs.lang = a.lang AND pairs.source = a.source AND pairs.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM p WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM found QUALIFY part = 'pair' OR rank <= 10
"""


def _frequency(count: str, total: str) -> Column:
    """Smoothed frequency in billionths, at least 1; exact for any counts."""
    return F.expr(f"1 + CAST({count} + 2 AS DECIMAL(19, 0)) * 1000000000BD div CAST({total} + 2 * terms AS DECIMAL(20, 0))")


def _distance(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _count_terms(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Each term of each language and source, how often and in how many of the rows it stands."""
    data, bounds = joined_bytes(rows.column(2))
    data = _LETTERS[data]
    hashes, starts, words = word_hashes(data, bounds)
    row = np.repeat(np.arange(rows.num_rows), np.diff(words))
    gaps = np.append(np.flatnonzero(data == 32), len(data))
    ends = np.minimum(gaps[np.searchsorted(gaps, starts)], bounds[row + 1])
    numbers: dict = {}
    names = zip(rows.column(0).to_pylist(), rows.column(1).to_pylist())
    group = np.array([numbers.setdefault(name, len(numbers)) for name in names], np.int64)[row]
    order = np.lexsort((hashes, group))                 # stable: a term's rows stay together
    hashes, group, row = hashes[order], group[order], row[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (group[1:] != group[:-1]))[:len(order)]
    first = np.flatnonzero(new)
    documents = np.add.reduceat((new | np.append(True, row[1:] != row[:-1])[:len(order)]).astype(np.int64), first) if len(first) else first
    start, size = starts[order[first]], (ends - starts)[order[first]]
    offsets = np.append(0, np.cumsum(size))
    letters = data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)]
    terms = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters))
    langs, sources = (pa.array([name[k] for name in numbers], pa.string()).take(pa.array(group[first])) for k in (0, 1))
    return pa.RecordBatch.from_arrays([langs, sources, terms, pa.array(np.diff(np.append(first, len(order)))), pa.array(documents)],
                                      ["lang", "source", "term", "n", "d"])


def term_counts(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n``, and ``total``, its count in the whole language.

    A term is kept if ``least_documents`` documents of the language or more have it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column(2)).fill_null(0).to_numpy(), dtype=np.int64)
            row = 0
            while row < len(ends):
                # a longer text comes alone
                end = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + SLICE_BYTES, "right")))
                yield _count_terms(batch.slice(row, end - row))
                row = end

    language = Window.partitionBy("lang", "term")
    return (documents.select("lang", "source", "text")
            .mapInArrow(count, "lang string, source string, term string, n long, d long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("d").alias("d"))
            .withColumns({"total": F.sum("n").over(language), "d": F.sum("d").over(language)})
            .where(F.col("d") >= least_documents).drop("d"))


def count_bitmaps(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``block``, ``source``, ``n``, ``bits``: the terms each source has ``n`` times.

    Terms are numbered by how common they are, 64 to a block, so that rare ones,
    which have few different counts, stand together.  ``n`` is 0 for a block's other terms.
    """
    numbered = (number_in_order(counts.select("lang", "total", "term").distinct(), ["lang", "total", "term"])
                .select("lang", "term", F.expr("_n div 64").alias("block"), F.expr("shiftleft(1L, CAST(_n % 64 AS INT))").alias("bit")))
    held = (counts.join(numbered, ["lang", "term"]).groupBy("lang", "block", "source", "n")
            .agg(F.bit_or("bit").alias("bits")))
    # all terms of the block without those that the source has
    whole = numbered.groupBy("lang", "block").agg(F.bit_or("bit").alias("bits")).join(groups.select("lang", "source"), "lang")
    absent = (whole.unionByName(held.drop("n")).groupBy("lang", "block", "source")
              .agg(F.bit_xor("bits").alias("bits")).where("bits <> 0"))
    return held.unionByName(absent.withColumn("n", F.lit(0).cast("long")))


def compare_sources(bitmaps: DataFrame, tiles: int) -> DataFrame:
    """``lang``, ``source``, ``item``, ``value``: the distance of two sources, summed over all terms.

    ``bitmaps`` have the frequency ``p`` that belongs to each one.
    """
    def compare(table: pa.Table) -> pa.Table:
        names = table["source"].combine_chunks().dictionary_encode()
        source, side = names.indices.to_numpy(), table["side"].to_numpy()
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        blocks, p, bits = (table[c].to_numpy() for c in ("block", "p", "bits"))
        sums = np.zeros((len(names.dictionary),) * 2, np.int64)
        for block in np.unique(blocks):
            left = np.flatnonzero((blocks == block) & (side == low))
            right = np.flatnonzero((blocks == block) & (side == high))
            for start in range(0, len(left), STRIP_ROWS):
                strip = left[start:start + STRIP_ROWS]
                common = np.bitwise_count((bits[strip, None] & bits[right]).view(np.uint64))
                i, j = np.nonzero(common)
                x, y = p[strip[i]], p[right[j]]
                np.add.at(sums, (source[strip[i]], source[right[j]]), common[i, j] * ((x - y) ** 2 // (x + y)))
        if low != high:
            sums += sums.T
        a, b = np.nonzero(sums)
        return pa.table({"lang": table["lang"].take(pa.array(np.zeros(len(a), np.int64))), "source": names.dictionary.take(pa.array(a)),
                         "item": names.dictionary.take(pa.array(b)), "value": pa.array(sums[a, b])})

    side = F.pmod(F.xxhash64("source"), F.lit(tiles)).cast("int")
    dealt = (bitmaps.select("lang", "block", "source", "p", "bits", side.alias("side"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
             .withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other"),
                           "shelf": F.expr(f"block div {SHELF_BLOCKS}")}))
    return (dealt.groupBy("lang", "shelf", "low", "high").applyInArrow(compare, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value``, ``rank`` for every source of every language.

    Part ``pair`` ranks the language's other sources by distance.  Part ``term`` has the
    ``top_terms`` terms that set the source apart from its language.  Frequencies are
    smoothed, in billionths; the distance of two is their squared difference over
    their sum, rounded down.  Ties go to the smaller item in byte order.  Null text,
    language and source read as empty; repeated rows count as often as they come.
    """
    spark = documents.sparkSession
    documents = documents.select("text", *(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")))
    path = work_path(spark, "term-counts")
    term_counts(documents, least_documents).write.parquet(path)
    counts = spark.read.parquet(path)
    languages = (counts.select("lang", "term", "total").distinct().groupBy("lang")
                 .agg(F.count("*").alias("terms"), F.sum("total").alias("lang_size")))
    groups = (documents.select("lang", "source").distinct()
              .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("size")), ["lang", "source"], "left")
              .join(languages, "lang", "left").fillna(0).checkpoint())
    most = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    bitmaps = (count_bitmaps(counts, groups).join(groups, ["lang", "source"])
               .withColumn("p", _frequency("n", "size")))
    distances = compare_sources(bitmaps, -(-most // TILE_SOURCES))
    pairs = (groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
             .where("source <> item").join(distances, ["lang", "source", "item"], "left").fillna(0, "value"))
    terms = (counts.join(groups, ["lang", "source"])
             .withColumns({"p": _frequency("n", "size"), "q": _frequency("total", "lang_size")}).where("p > q")
             .select("lang", "source", F.col("term").alias("item"), _distance("p", "q").alias("value")))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(best).alias("rank"))
    return ranked(pairs, "pair").unionByName(ranked(terms, "term").where(F.col("rank") <= top_terms))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """The divergence report of all stored documents."""
    return divergence(spark.read.parquet(f"{root}/documents.parquet"))
