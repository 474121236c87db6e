"""Near-duplicate documents by Order MinHash and banded alignment.

A plain MinHash sketch ignores where phrases stand.  Here each hash function
keeps the two smallest five-word phrases of a text in text order, so two texts
agree on it if they share both phrases in the same order, as texts a few edits
apart do.  Texts that agree somewhere are aligned word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantlake.llm.alignment import edit_distance
from quantlake.llm.components import connected_components
from quantlake.llm.text import mix, text_slices, word_hashes
from quantlake.operators.joins import broadcast_if_small
from quantlake.session import checkpoint_root

PHRASE_WORDS = 5
SKETCHES = 48
SIMILARITY = 0.8
WORD_CELLS = 256
PAIR_CELLS = 512
BLOCK_TEXTS = 1000               # texts compared with each other in one piece,
BLOCK_WORDS = 200_000            # and their words
DEALS = 3                        # blocks in which a text looks for its closest one
_POSITION_BITS = np.uint64(28)


def _occurrences(phrases: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Label repeats of a phrase within a row 0, 1, 2, ..."""
    order = np.lexsort((phrases, rows))
    p, r = phrases[order], rows[order]
    new = np.ones(len(p), bool)
    new[1:] = (p[1:] != p[:-1]) | (r[1:] != r[:-1])
    start = np.maximum.accumulate(np.where(new, np.arange(len(p)), 0))
    labels = np.empty(len(p), np.uint64)
    labels[order] = np.arange(len(p)) - start
    return labels


def _sketch(hashes: np.ndarray, rows: np.ndarray, functions: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row with words: its number, and one hash per function of two phrases in text order."""
    counts = np.diff(rows)
    filled = np.flatnonzero(counts)
    # a text of fewer words than a phrase is one phrase
    lengths = np.maximum(counts[filled] - PHRASE_WORDS + 1, 1)
    first = np.concatenate(([0], np.cumsum(lengths)))[:-1]
    owner = np.repeat(np.arange(len(filled)), lengths)
    position = np.arange(len(owner)) - first[owner]
    start = rows[filled][owner] + position
    end = rows[filled + 1][owner]
    phrase = np.zeros(len(owner), np.uint64)
    for k in range(PHRASE_WORDS):
        at = start + k
        phrase = mix(phrase + np.where(at < end, hashes[np.minimum(at, len(hashes) - 1)], 0).astype(np.uint64))
    phrase += _occurrences(phrase, owner)
    low = (np.uint64(1) << _POSITION_BITS) - np.uint64(1)
    place = np.minimum(position.astype(np.uint64), low)
    out = np.empty((len(filled), functions), np.uint64)
    seeds = mix(np.arange(1, 2 * functions + 1, dtype=np.uint64)).reshape(-1, 2)
    for f in range(functions):
        key = (phrase ^ seeds[f, 0]) * (seeds[f, 1] | np.uint64(1)) & ~low | place
        one = np.minimum.reduceat(key, first)
        key[key == one[owner]] = ~np.uint64(0)
        two = np.minimum.reduceat(key, first)
        two = np.where(two == ~np.uint64(0), one, two)
        early = np.where(one & low <= two & low, one, two)
        late = np.where(one & low <= two & low, two, one)
        pair = (phrase[first + (early & low).astype(np.int64)], phrase[first + (late & low).astype(np.int64)])
        out[:, f] = mix(mix(pair[0] + seeds[f, 0]) + pair[1])
    return filled, out


def sketches(documents: DataFrame, functions: int = SKETCHES) -> DataFrame:
    """``doc_id``, a 128-bit key ``h1, h2``, ``n_words`` and ``sketch`` of each document.

    Documents of the same words in the same order have the same key, whatever
    their case and punctuation.  Texts without a word are keyed by their bytes and
    have no sketch; null texts are left out.  Different functions never give the
    same hash but by chance.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for row, data, bounds in text_slices(texts):
                hashes, _, rows = word_hashes(data, bounds)
                n = len(bounds) - 1
                sketch = np.zeros((n, functions), np.int64)
                content = np.zeros((n, 2), np.uint64)
                filled = np.zeros(0, int)
                if len(hashes):
                    filled, values = _sketch(hashes, rows, functions)
                    sketch[filled] = values.view(np.int64)
                    place = np.arange(len(hashes)) - np.repeat(rows[:-1], np.diff(rows))
                    for k in range(2):
                        spread = mix(hashes + mix((2 * place + k + 1).astype(np.uint64)))
                        content[filled, k] = np.add.reduceat(spread, rows[filled])
                counts = np.diff(rows)
                ends = np.concatenate(([0], np.cumsum(np.where(counts > 0, functions, 0)))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    ids.slice(row, n), pa.array(content[:, 0].view(np.int64)),
                    pa.array(content[:, 1].view(np.int64)), pa.array(counts.astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(sketch[filled].ravel()))],
                    ["doc_id", "h1", "h2", "n_words", "sketch"])

    schema = "doc_id long, h1 long, h2 long, n_words long, sketch array<long>"
    rows = documents.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    return rows.mapInArrow(encode, schema)


def bags(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``bag``: how many words, then how many pairs of neighbouring words, fall in each cell.

    Counts stop at 255, so two bags never differ by more than their texts do.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_slices(batch.column(1)):
                hashes, _, rows = word_hashes(data, bounds)
                n = len(bounds) - 1
                owner = np.repeat(np.arange(n), np.diff(rows))
                inside = owner[1:] == owner[:-1]
                parts = []
                for cells, of, keys in ((WORD_CELLS, owner, hashes),
                                        (PAIR_CELLS, owner[1:][inside], mix(mix(hashes[:-1]) + hashes[1:])[inside])):
                    at = of * cells + (keys % np.uint64(cells)).astype(np.int64)
                    parts.append(np.minimum(np.bincount(at, minlength=n * cells), 255).astype(np.uint8).reshape(n, cells))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, n),
                    pa.array([b.tobytes() for b in np.concatenate(parts, 1)], pa.binary())], ["doc_id", "bag"])

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, bag binary")


def sketch_groups(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Groups ``(hash, step)`` of texts that agree on a sketch function, a row for each text in each.

    Groups are split by length, in steps as wide as the similarity allows and
    overlapping by one.  ``first`` is the group's first text by id.
    """
    hashes = texts.where("n_words > 0").select("doc_id", "n_words", F.explode("sketch").alias("hash"))
    shared = hashes.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    step = F.floor(F.log("n_words") / -np.log(similarity)).cast("int")
    agree = (hashes.join(shared, "hash").withColumn("step", F.explode(F.array(step, step + 1)))).checkpoint()
    first = (agree.groupBy("hash", "step")
             .agg(F.min(F.struct("doc_id", "n_words")).alias("first"), F.count("*").alias("n")).where("n > 1"))
    return agree.join(first.drop("n"), ["hash", "step"]).where(F.col("doc_id") != F.col("first.doc_id"))


def candidates(groups: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs ``(a, b)`` of each group's first text and its others; a ``piece`` has one first text."""
    pairs = (groups.where(F.least("n_words", "first.n_words") >= similarity * F.greatest("n_words", "first.n_words"))
             .select(F.col("first.doc_id").alias("a"), F.col("doc_id").alias("b"), "n_words").distinct())
    blocks = pairs.groupBy("a").agg(F.ceil(F.sum("n_words") / BLOCK_WORDS).alias("blocks"))
    return (pairs.join(blocks, "a")
            .select("a", "b", F.col("a").alias("part_a"), F.col("b").alias("part_b"),
                    F.xxhash64("a", F.pmod(F.xxhash64("b"), "blocks")).alias("piece")))


def meeting_places(groups: DataFrame, parts: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``home`` and ``place``: where texts meet, so that all pairs of every group do.

    Groups whose texts ``parts`` connects are left out.  Similar texts share dozens of
    groups, so not every group is a place for all of its texts.  A text's home is its
    largest group.  The texts of a group that have its most frequent home meet there;
    the others visit that home, and meet each other in the group.  A group stays a place
    for all of its texts where that sends fewer of them.
    """
    members = (groups.select("doc_id", "n_words", F.xxhash64("hash", "step").alias("place"))
               .join(parts.withColumnsRenamed({"node": "doc_id", "component": "part"}), "doc_id", "left")
               .withColumn("part", F.coalesce("part", "doc_id")))
    divided = (members.groupBy("place").agg(F.count("*").alias("n"), F.min("part").alias("low"), F.max("part").alias("high"),
                                            _blocks().alias("blocks"))
               .where("low < high").select("place", F.struct("n", "place", "blocks").alias("own")))
    at_home = (members.drop("part").join(divided, "place")
               .withColumn("home", F.max("own").over(Window.partitionBy("doc_id"))).checkpoint())
    most = (at_home.groupBy("place", "home").count()
            .groupBy("place").agg(F.max(F.struct("count", "home")).alias("most")))
    away, others = F.col("home.place") != F.col("most.home.place"), F.col("own.n") - F.col("most.count")
    fewer = others * F.col("most.home.blocks") < F.col("own.n") * F.col("own.blocks")
    native = F.col("home.place") == F.col("place")
    return (at_home.join(most, "place")
            .select("doc_id", "n_words", F.col("home.place").alias("home"), F.explode(F.array_compact(F.array(
                F.when(native | ~fewer | (away & (others > 1)), F.col("place")),
                F.when(fewer & away, F.col("most.home.place"))))).alias("place"))
            .distinct())


def _blocks() -> Column:
    return F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_words") / BLOCK_WORDS))


def further_candidates(places: DataFrame, contents: DataFrame, parts: DataFrame,
                       similarity: float = SIMILARITY, nearest_only: bool = False) -> DataFrame:
    """Pairs of texts that agree on a sketch function, that ``parts`` doesn't connect and that can be similar.

    An edit moves at most two words and four word pairs between the cells of a bag,
    so texts whose bags differ by more than the allowed edits need no alignment.
    Texts that only have a passage in common differ in most of their word pairs.
    Large places are compared block by block, texts of one home only there.  With
    ``nearest_only``, a text is paired with the closest bag of its own block alone;
    it is in several blocks, dealt anew each time, so a large family of copies is
    connected by a few pairs for each text.
    """
    members = (places.join(parts.withColumnsRenamed({"node": "doc_id", "component": "part"}), "doc_id", "left")
               .withColumn("part", F.coalesce("part", "doc_id")))
    divided = (members.groupBy("place").agg(F.min("part").alias("low"), F.max("part").alias("high"), _blocks().alias("blocks"))
               .where("low < high").select("place", "blocks"))
    deals = F.sequence(F.lit(0), F.when(F.col("blocks") > 1, DEALS - 1).otherwise(0)) if nearest_only else F.array(F.lit(0))
    rows = (members.join(divided, "place").join(contents, "doc_id")
            .withColumn("deal", F.explode(deals))
            .withColumn("block", F.pmod(F.xxhash64("doc_id", "place", "deal"), "blocks") + F.col("deal") * F.col("blocks"))
            .withColumn("other", F.col("block") if nearest_only else F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("place", F.least("block", "other").alias("p"), F.greatest("block", "other").alias("q"),
                    "block", "doc_id", "part", "n_words", "home", "bag", "sketch"))

    def compare(table: pa.Table) -> pa.Table:
        place = table["place"][0].as_py()
        p, q, block, ids, part, words, home = (
            table[c].to_numpy() for c in ("p", "q", "block", "doc_id", "part", "n_words", "home"))
        cells = np.frombuffer(b"".join(table["bag"].to_pylist()), np.uint8).reshape(len(ids), -1).astype(np.int16)
        of_words, of_pairs = cells[:, :WORD_CELLS], cells[:, WORD_CELLS:]
        sketch = table["sketch"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        pairs = [np.zeros((0, 2), np.int64)]
        for i in np.flatnonzero(block == p):
            longest = np.maximum(words, words[i])
            # of a block with itself, each pair once
            at = np.flatnonzero(((ids > ids[i]) if p[i] == q[i] else (block == q)) & (part != part[i])
                                & ((home != home[i]) | (home == place))
                                & (np.minimum(words, words[i]) >= similarity * longest))
            at = at[(sketch[at] == sketch[i]).any(1)]
            edits = ((1 - similarity) * longest + 1e-9).astype(np.int64)
            moved = np.abs(of_words[at] - of_words[i]).sum(1) + np.abs(words[at] - words[i])
            at, moved = at[moved <= 2 * edits[at]], moved[moved <= 2 * edits[at]]
            close = np.abs(of_pairs[at] - of_pairs[i]).sum(1) + np.abs(words[at] - words[i]) <= 4 * edits[at]
            at, moved = at[close], moved[close]
            if nearest_only and len(at):
                at = at[[np.lexsort((ids[at], moved))[0]]]
            pairs.append(np.stack([np.full(len(at), i), at], 1))
        a, b = np.concatenate(pairs).astype(np.int64).T
        a, b = np.where(ids[a] < ids[b], a, b), np.where(ids[a] < ids[b], b, a)
        return pa.table({"a": ids[a], "b": ids[b], "part_a": part[a], "part_b": part[b],
                         "place": np.full(len(a), place), "p": p[a], "q": q[a]})

    return (rows.groupBy("place", "p", "q")
            .applyInArrow(compare, "a long, b long, part_a long, part_b long, place long, p long, q long")
            .groupBy("a", "b", "part_a", "part_b").agg(F.min(F.xxhash64("place", "p", "q")).alias("piece")))


def _common(x: np.ndarray, y: np.ndarray) -> int:
    """How many values two arrays have in common, repeats counted."""
    kinds, n = np.unique(x, return_counts=True)
    y = np.sort(y)
    return int(np.minimum(n, np.searchsorted(y, kinds, "right") - np.searchsorted(y, kinds, "left")).sum())


def _close(x: np.ndarray, y: np.ndarray, similarity: float) -> bool:
    longest = max(len(x), len(y))
    limit = int((1 - similarity) * longest + 1e-9)
    # an edit costs at most one common word and two common word pairs
    if longest - _common(x, y) > limit:
        return False
    pairs = (mix(w[:-1]) + w[1:] for w in (x, y))
    if longest > 10 and _common(*pairs) < longest - 1 - 2 * limit:
        return False
    return edit_distance(x.tolist(), y.tolist(), limit) <= limit


def similar(pairs: DataFrame, documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links ``(a, b)`` that connect all texts of ``pairs`` with ``similarity`` of the longer one's words aligned.

    The pairs of a piece are aligned together, so each text travels once for a piece
    and not once for a pair.  Pairs whose parts the piece has already connected are
    left out.  Few texts are in a pair; the others are dropped before the join.
    """
    pairs = pairs.checkpoint()
    wanted = pairs.select(F.col("piece").alias("place"), F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = (documents.select("doc_id", "text").where("text IS NOT NULL")
             .join(broadcast_if_small(wanted.select("doc_id").distinct()), "doc_id", "left_semi")
             .join(wanted, "doc_id"))

    def align(pairs: pa.Table, texts: pa.Table) -> pa.Table:
        words: dict[int, list[np.ndarray]] = {}
        ids = texts["doc_id"].to_pylist()
        for row, data, bounds in text_slices(texts["text"].combine_chunks()):
            hashes, _, rows = word_hashes(data, bounds)
            for i in range(len(bounds) - 1):
                words.setdefault(ids[row + i], []).append(hashes[rows[i]:rows[i + 1]])
        root: dict[int, int] = {}

        def find(part: int) -> int:
            while (up := root.get(part, part)) != part:
                root[part] = part = root.get(up, up)
            return part

        links = []
        for a, b, part_a, part_b in zip(*(pairs[c].to_pylist() for c in ("a", "b", "part_a", "part_b"))):
            one, two = find(part_a), find(part_b)
            if one != two and any(_close(x, y, similarity) for x in words[a] for y in words[b]):
                root[one] = two
                links.append((a, b))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return pairs.groupBy("piece").cogroup(texts.groupBy("place")).applyInArrow(align, "a long, b long")


def duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``class_id`` and ``exact`` for every document that has an id.

    A class is a set of documents connected by texts of at least ``similarity``;
    its id is its smallest document id, and ``exact`` tells whether the document
    has the same words as an earlier one.  A null text is alone in its class,
    as is a text without a word unless another has the same bytes.
    """
    checkpoint_root(documents.sparkSession)
    keyed = sketches(documents).checkpoint()
    # written, so that the join back to a text with very many copies can be split
    texts = (keyed.groupBy("h1", "h2", "n_words")
             .agg(F.min_by("sketch", "doc_id").alias("sketch"),
                  F.min("doc_id").alias("doc_id")).checkpoint())
    groups = sketch_groups(texts, similarity).checkpoint()
    links = similar(candidates(groups, similarity), documents, similarity).checkpoint()
    # texts can match each other though their group's first text matches only one of them, or none
    parts = connected_components(links)
    places = meeting_places(groups, parts).checkpoint()
    met = documents.select("doc_id", "text").join(
        broadcast_if_small(places.select("doc_id").distinct()), "doc_id", "left_semi")
    contents = bags(met).distinct().join(texts.select("doc_id", "sketch"), "doc_id").checkpoint()
    for nearest_only in (True, False):
        further = further_candidates(places, contents, parts, similarity, nearest_only)
        links = links.unionByName(similar(further, documents, similarity)).checkpoint()
        parts = connected_components(links)
    members = keyed.join(texts.select("h1", "h2", "n_words", F.col("doc_id").alias("node")), ["h1", "h2", "n_words"])
    return (members.join(parts, "node", "left")
            .select("doc_id", F.coalesce("component", "node").alias("class_id"),
                    (F.col("doc_id") != F.col("node")).alias("exact"))
            .unionByName(documents.where("doc_id IS NOT NULL AND text IS NULL")
                         .select("doc_id", F.col("doc_id").alias("class_id"), F.lit(False).alias("exact"))))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates of every stored document."""
    return duplicate_classes(spark.read.parquet(f"{root}/documents.parquet"))


def keep_first_copies(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class, the one with the smallest id; columns unchanged.

    Documents without an id are kept.
    """
    later = duplicate_classes(documents, similarity).where("doc_id <> class_id").select("doc_id")
    return documents.join(later, "doc_id", "left_anti").select(documents.columns)
