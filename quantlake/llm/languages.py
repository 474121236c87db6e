"""The languages of a document and their shares, by expectation-maximisation.

Every language has a distribution of letter trigrams.  A document is read as a
mixture of languages: the shares that make its trigrams most likely are estimated
for growing sets of languages, and a language is added only while that raises the
likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.llm.text import text_slices

GRAM_BITS = 15
TRAINING_DOCUMENTS = 1000        # of each language
PENALTY = 4.0                    # for each added language, times the log of the number of trigrams
STEPS = 12
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Languages and, for each hashed trigram, its probability in each of them."""

    languages: list[str]
    grams: np.ndarray


def _trigrams(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice: first row, rows, and the row, hash and count of each distinct trigram of letters."""
    for row, data, bounds in text_slices(column):
        data = np.where(data > 57, data, 32).astype(np.uint32)
        before, after = np.append(32, data)[:len(data)].astype(np.uint32), np.append(data[1:], 32).astype(np.uint32)
        before[bounds[:-1][bounds[:-1] < len(data)]] = 32
        after[bounds[1:][bounds[1:] > 0] - 1] = 32
        at = np.flatnonzero(data > 32)                  # a letter in the middle; spaces mark word ends
        code = before[at] | data[at] << np.uint32(8) | after[at] << np.uint32(16)
        hashed = (code * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)
        owner = np.searchsorted(bounds, at, "right") - 1
        key, count = np.unique(owner.astype(np.int64) << GRAM_BITS | hashed, return_counts=True)
        yield row, len(bounds) - 1, key >> GRAM_BITS, key & ((1 << GRAM_BITS) - 1), count.astype(float)


def train(documents: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Trigram counts of at most about ``per_language`` documents of each language, drawn by a hash.

    Documents without a language or text teach nothing.
    """
    known = documents.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = known.groupBy("lang").count()
    share = F.least(F.lit(1.0), F.lit(float(per_language)) / F.col("count"))
    drawn = (known.join(F.broadcast(sizes), "lang")
             .where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < share * (1 << 20)).select("lang", "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for row, n, owner, gram, times in _trigrams(batch.column(1)):
                for lang in set(langs[row:row + n]):
                    own = (langs[row:row + n] == lang)[owner]
                    totals.setdefault(lang, np.zeros(1 << GRAM_BITS))
                    totals[lang] += np.bincount(gram[own], times[own], minlength=1 << GRAM_BITS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(used), pa.string()),
                                              "gram": pa.array(used.astype(np.int32)),
                                              "times": pa.array(total[used])})

    rows = (drawn.mapInArrow(count, "lang string, gram int, times double")
            .groupBy("lang", "gram").agg(F.sum("times").alias("times")).toPandas())
    languages = sorted(rows["lang"].unique())
    grams = np.full((1 << GRAM_BITS, len(languages)), 0.5)
    grams[rows["gram"], [languages.index(x) for x in rows["lang"]]] += rows["times"]
    return LanguageModel(languages, (grams / grams.sum(0)).astype(np.float32))


def _mixtures(p: np.ndarray, count: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Chosen shares of the languages in each of n rows, and whether a row has any trigram.

    ``p`` has the likelihoods of each entry's trigram, entries of a row are together.
    """
    total = np.bincount(owner, count, minlength=n)
    filled = np.flatnonzero(total)
    shares = np.zeros((n, p.shape[1]))
    if not len(filled):
        return shares, total > 0
    lengths = np.diff(np.append(np.searchsorted(owner, filled), len(owner)))
    size = total[filled]

    def estimate(allowed: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For some rows: shares, their log-likelihood, and a bound on that of any other shares."""
        at = np.flatnonzero(np.repeat(np.isin(np.arange(len(filled)), rows), lengths))
        entry = np.repeat(np.arange(len(rows)), lengths[rows])
        first = np.cumsum(lengths[rows]) - lengths[rows]
        q, weight = p[at], count[at][:, None]
        pi = allowed / allowed.sum(1, keepdims=True)
        for _ in range(STEPS if allowed.sum(1).max() > 1 else 0):
            part = pi[entry] * q
            part *= weight / part.sum(1, keepdims=True)
            pi = np.add.reduceat(part, first) / size[rows][:, None]
        mixed = (pi[entry] * q).sum(1)
        likelihood = np.add.reduceat(count[at] * np.log(mixed), first)
        # the likelihood is concave, so it lies below its tangent
        slope = np.add.reduceat(q * (weight / mixed[:, None]), first).max(1)
        return pi, likelihood, likelihood + slope - size[rows]

    rows = np.arange(len(filled))
    pi, _, most = estimate(np.ones((len(filled), p.shape[1])), rows)
    rank = np.argsort(np.argsort(-pi, 1, kind="stable"), 1)
    best, score, _ = estimate((rank < 1).astype(float), rows)
    for k in range(2, p.shape[1] + 1):
        penalty = PENALTY * (k - 1) * np.log(size + 1)
        # a row is done when no further language can make up for the penalty
        rows = np.flatnonzero(most - penalty > score)
        if not len(rows):
            break
        pi, likelihood, _ = estimate((rank[rows] < k).astype(float), rows)
        likelihood -= penalty[rows]
        better = likelihood > score[rows]
        best[rows[better]], score[rows[better]] = pi[better], likelihood[better]
    shares[filled] = best
    return shares, total > 0


def language_shares(text: Column, model: LanguageModel) -> Column:
    """``map<string, double>``: the languages found in a text with their shares, which sum to 1.

    Empty for a null text, one without a letter, or a model without languages.
    """
    @F.arrow_udf("map<string, double>")
    def infer(column: pa.Array) -> pa.Array:
        counts, keys, values = [np.zeros(1, np.int64)], [], []
        for _, n, owner, gram, count in _trigrams(column):
            if model.languages:
                shares, _ = _mixtures(model.grams[gram].astype(float), count, owner, n)
            else:
                shares = np.zeros((n, 0))
            row, lang = np.nonzero(shares)
            counts.append(np.bincount(row, minlength=n))
            keys.append(lang)
            values.append(shares[row, lang])
        names = pa.array(model.languages, pa.string())
        return pa.MapArray.from_arrays(
            pa.array(np.cumsum(np.concatenate(counts)).astype(np.int32)),
            names.take(pa.array(np.concatenate(keys or [[]]).astype(np.int32))),
            pa.array(np.concatenate(values or [[]]).astype(float)))

    return infer(F.when(text.rlike(r"\p{L}"), text))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The main language of every stored document and its share, learned from four fifths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    documents = spark.read.parquet(f"{root}/documents.parquet")
    model = train(documents.where(~held_out))
    shares = F.map_entries(language_shares(F.col("text"), model))
    main = F.array_max(F.transform("shares", lambda e: F.struct(e["value"].alias("share"), e["key"].alias("lang"))))
    return (documents.select("doc_id", held_out.alias("held_out"), shares.alias("shares"))
            .withColumn("main", main)
            .select("doc_id", "held_out", F.coalesce("main.lang", F.lit(UNKNOWN)).alias("lang_pred"),
                    F.least(F.coalesce("main.share", F.lit(0.0)), F.lit(1.0)).alias("score"),
                    F.size("shares").alias("n_languages")))
