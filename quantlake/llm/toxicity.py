"""Toxicity scores by multiple-instance learning.

A document is a bag of sentences, and only documents are labelled.  Each
sentence gets a probability from its words, and a document is toxic if any of
its sentences is (noisy-or).  Training the sentence scores through that rule
shows which sentences offend, without a single labelled sentence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.llm.text import SENTENCE_END, mix, text_slices, word_hashes

STEM_BYTES = 6
SENTENCE_BIAS = -9.0          # log-odds of a sentence without telling words
PRIOR = 0.01                  # pull of a word's weight to zero
MAX_TRAINING_DOCUMENTS = 3000
THRESHOLD = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Telling words (their hashes, ascending), what each adds to a sentence's log-odds, and
    the log-odds that a document is toxic for no sentence of it."""

    words: np.ndarray
    weights: np.ndarray
    leak: float

    def sentence_logits(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log-odds of the sentences that begin at the words numbered ``first``."""
        if not len(first) or not len(self.words):
            return np.full(len(first), SENTENCE_BIAS)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return SENTENCE_BIAS + np.add.reduceat(
            np.where(self.words[at] == words, self.weights[at], 0.0), first)


def _features(column: pa.Array):
    """Per slice: first row, rows, hashed terms, each sentence's first term, row and number in it.

    Each word gives two terms, itself and its stem, so that inflected and compound
    insults support each other.
    """
    for row, data, bounds in text_slices(column):
        hashes, starts, rows = word_hashes(data, bounds, STEM_BYTES)
        stop = data == 10
        stop[1:] &= data[:-1] != 10
        heads = bounds[:-1][bounds[:-1] < len(data)]
        stop[heads] = data[heads] == 10
        lines = np.concatenate(([0], np.cumsum(stop)))
        line = lines[starts]
        first = np.zeros(len(starts), bool)
        first[rows[:-1][rows[:-1] < len(starts)]] = True
        first[1:] |= line[1:] != line[:-1]
        sentence = np.flatnonzero(first)
        owner = np.searchsorted(rows, sentence, "right") - 1
        yield row, len(bounds) - 1, hashes.ravel(), 2 * sentence, owner, line[sentence] - lines[bounds[:-1]][owner]


def _sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def training_rows(documents: DataFrame, labels: DataFrame, max_documents: int) -> DataFrame:
    """At most ``max_documents`` labelled documents, drawn evenly by a hash of their id.

    Of contradicting labels of one document the higher counts.  The draw sorts ids
    only; texts are read for the drawn ones.
    """
    drawn = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    return documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def train(documents: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS,
          steps: int = 100) -> ToxicityModel:
    """Fit word weights on a bounded draw of labelled documents.

    Without any labelled document every score is the same small number.
    """
    sample = (training_rows(documents, labels, max_documents)
              .select("toxic", "text"))

    def encode(batches):
        for batch in batches:
            toxic = batch.column(0).to_numpy(zero_copy_only=False)
            for row, n, words, sentence, owner, _ in _features(batch.column(1)):
                bag = np.searchsorted(owner, np.arange(n + 1))
                ends = np.append(sentence, len(words))
                for i in range(n):
                    own = ends[bag[i]:bag[i + 1] + 1]
                    yield pa.RecordBatch.from_pydict({
                        "toxic": pa.array([int(toxic[row + i] > 0)], pa.int32()),
                        "words": pa.array([words[own[0]:own[-1]].tobytes() if len(own) > 1 else b""]),
                        "lengths": pa.array([np.diff(own).astype(np.int32).tobytes()])})

    rows = sample.mapInArrow(encode, "toxic int, words binary, lengths binary").toArrow()
    toxic = np.array(rows["toxic"].to_pylist(), float)
    words = np.frombuffer(b"".join(rows["words"].to_pylist()), np.uint64)
    lengths = [np.frombuffer(x, np.int32) for x in rows["lengths"].to_pylist()]
    return fit(toxic, words, lengths, steps)


def copies(words: np.ndarray, document: np.ndarray, n: int) -> np.ndarray:
    """Flag documents that share one of four minimum three-word phrases with an earlier one.

    A mislabelled document with many near copies would otherwise teach its own words.
    """
    flags = np.zeros(n, bool)
    whole = document[:-2] == document[2:]
    if not whole.any():
        return flags
    phrase = (mix(mix(words[:-2]) + words[1:-1]) + words[2:])[whole]
    owner, first = np.unique(document[:-2][whole], return_index=True)
    for seed in range(1, 5):
        least = np.minimum.reduceat(mix(phrase + np.uint64(seed << 50)), first)
        repeated = np.ones(len(least), bool)
        repeated[np.unique(least, return_index=True)[1]] = False
        flags[owner[repeated]] = True
    return flags


def telling_words(words: np.ndarray, document: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Hashes of the words that occur in toxic documents far more often than chance allows.

    This must hold both for the documents with the term and for the terms it
    follows: a long document counts once in the former, a repeated phrase in the
    latter.  The bound on the likelihood ratio grows with the number of words tested.
    """
    known, number = np.unique(words, return_inverse=True)
    telling = np.ones(len(known), bool)
    before = np.concatenate(([0], number))[:len(number)]
    for company in (document, before):
        pairs = number << 32
        pairs |= company
        pairs <<= 1
        pairs |= toxic
        pairs.sort()
        pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)]]
        word, bad = pairs >> 33, pairs & 1
        share = min(max(bad.mean() if len(bad) else 0, 1e-6), 1 - 1e-6)
        seen, bad = np.bincount(word, minlength=len(known)), np.bincount(word, bad, minlength=len(known))
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = 2 * (np.nan_to_num(bad * np.log(bad / (seen * share)))
                         + np.nan_to_num((seen - bad) * np.log((seen - bad) / (seen * (1 - share)))))
        telling &= (bad > seen * share) & (ratio > 2 * np.log(max(2, len(known))))
    return known[telling]


def fit(toxic: np.ndarray, words: np.ndarray, lengths: list[np.ndarray], steps: int) -> ToxicityModel:
    """Gradient descent on the noisy-or likelihood.

    ``words`` holds all documents' hashed words in a row, ``lengths`` each
    document's sentence lengths.
    """
    n = len(toxic)
    if not n:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), SENTENCE_BIAS)
    bag = np.repeat(np.arange(n), [len(x) for x in lengths])
    lengths = np.concatenate(lengths) if len(bag) else np.zeros(0, int)
    sentence = np.repeat(np.arange(len(lengths)), lengths)
    new = ~copies(words[::2], bag[sentence][::2], n)[bag[sentence]]
    telling = telling_words(words[new], bag[sentence][new], toxic[bag[sentence]][new] > 0)
    rate = np.log((toxic.sum() + 1) / (n - toxic.sum() + 1))
    used = np.isin(words, telling)
    words, sentence = np.searchsorted(telling, words[used]), sentence[used]
    value = np.append(np.full(len(telling), -SENTENCE_BIAS), rate)        # the last one is the leak
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        logits = SENTENCE_BIAS + np.bincount(sentence, value[words], minlength=len(lengths))
        p, leak = _sigmoid(logits), _sigmoid(value[-1])
        clean = np.bincount(bag, np.log1p(-np.minimum(p, 1 - 1e-9)), minlength=n) + np.log1p(-leak)
        any_toxic = np.maximum(-np.expm1(clean), 1e-9)
        push = np.where(toxic > 0, -(1 - any_toxic) / any_toxic, 1.0)
        slope = np.append(np.bincount(words, (p * push[bag])[sentence], minlength=len(telling)),
                          leak * push.sum()) / n
        slope[:-1] += PRIOR * value[:-1] / n
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        value -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return ToxicityModel(telling, value[:-1], float(value[-1]))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """``struct<score double, sentences array<int>>`` of a text column.

    The score is the probability that the text is toxic; null and empty texts get
    the rate of toxic documents that no sentence explains.  ``sentences`` numbers
    the pieces of ``split(text, SENTENCE_END)`` that are more likely toxic than not.
    """
    @F.arrow_udf("struct<score: double, sentences: array<int>>")
    def score(column: pa.Array) -> pa.Array:
        scores, found, counts = [], [], []
        for _, n, hashed, sentence, owner, number in _features(column):
            p = _sigmoid(model.sentence_logits(hashed, sentence))
            clean = np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-9)), minlength=n)
            scores.append(-np.expm1(clean + np.log1p(-_sigmoid(model.leak))))
            guilty = p > 0.5
            found.append(number[guilty])
            counts.append(np.bincount(owner[guilty], minlength=n))
        join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
        ends = np.concatenate(([0], np.cumsum(join(counts, np.int64)))).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(np.clip(join(scores, float), 0, 1)),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(join(found, np.int32)))],
            names=["score", "sentences"])

    return score(text)


def offending_sentences(text: Column, found: Column) -> Column:
    """The texts of the sentences that :func:`toxicity` numbered."""
    pieces = F.split(text, SENTENCE_END)
    return F.transform(found["sentences"], lambda i: F.trim(F.element_at(pieces, i + 1)))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, whose labels are never learned."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def fitted(spark: SparkSession, root: str, documents: DataFrame | None = None) -> ToxicityModel:
    """The model of the stored labels outside the held-out quarter."""
    documents = spark.read.parquet(f"{root}/documents.parquet") if documents is None else documents
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out(F.col("doc_id")))
    return train(documents, labels)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document, with the number of its offending sentences."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    model = fitted(spark, root, documents)
    return (documents.select("doc_id", toxicity(F.col("text"), model).alias("found"))
            .select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                    "found.score", F.when(F.col("found.score") >= THRESHOLD, 1).otherwise(0).alias("predicted"),
                    F.size("found.sentences").alias("n_offending")))


def drop_toxic(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Keep documents that score below the threshold, with their columns unchanged."""
    model = fitted(spark, root, documents)
    return documents.where(toxicity(F.col("text"), model)["score"] < THRESHOLD)
