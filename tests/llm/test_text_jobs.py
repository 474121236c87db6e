"""Texts and labels here are made up for the tests."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quantlake.llm import components, decontamination, languages, near_duplicates, toxicity
from quantlake.llm.alignment import best_match, edit_distance
from quantlake.llm.components import connected_components
from quantlake.llm.text import text_slices, word_hashes
from quantlake.llm.token_counts import TOKENIZER, document_tokens, token_count

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra string"


def table(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, None, None, None, "x") for i, t in enumerate(texts)], SCHEMA)


def prose(seed, n=120):
    draw = random.Random(seed)
    return [f"w{draw.randrange(4000)}" for _ in range(n)]


def distances(a, b):
    row = list(range(len(b) + 1))
    free = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        for table_ in (row, free):
            before, table_[0] = table_[0], i
            for j, y in enumerate(b, 1):
                before, table_[j] = table_[j], min(before + (x != y), table_[j] + 1, table_[j - 1] + 1)
    return row[-1], min(free)


def test_alignment_equals_the_full_table():
    draw = random.Random(1)
    for _ in range(3000):
        a = [draw.randrange(3) for _ in range(draw.randrange(12))]
        b = [x for x in a if draw.random() > 0.2] + [draw.randrange(3) for _ in range(draw.randrange(4))]
        limit = draw.randrange(8)
        whole, part = distances(a, b)
        assert edit_distance(a, b, limit) == min(whole, limit + 1)
        assert best_match(a, b)[0] == part


def test_words_hash_alike_wherever_they_stand():
    texts = ["One two, ONE\ttwo", None, "", "two—one", "«one»"]
    (_, data, bounds), = text_slices(pa.array(texts))
    hashes, _, rows = word_hashes(data, bounds)
    assert np.diff(rows).tolist() == [4, 0, 0, 2, 1]
    assert len(set(hashes.tolist())) == 2 and hashes[0] == hashes[2] == hashes[5] == hashes[6]


def test_components_equal_union_find(spark):
    draw = random.Random(3)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)]
    parent = {n: n for e in edges for n in e}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        x, y = sorted((root(a), root(b)))
        parent[y] = x
    linked = {n for a, b in edges if a != b for n in (a, b)}
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: root(n) for n in linked}


def test_components_join_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 40)
    edges = [(i, i + 2) for i in range(200)]
    random.Random(4).shuffle(edges)
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {i: i % 2 for i in range(202)}


def test_near_duplicates_follow_edits_not_order(spark):
    base = prose(1)
    edited = [w if i % 20 else "changed" for i, w in enumerate(base)]
    half = base[:60] + prose(2, 60)
    texts = [" ".join(base), " ".join(base).upper() + "!!", " ".join(edited), " ".join(base[60:] + base[:60]),
             " ".join(half), " ".join(prose(5)), None, None, "", "", "?", "two words", "Two words.",
             " ".join(prose(7, 30000)), " ".join(prose(7, 29000))]
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(table(spark, texts)).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 8, 11: 11, 12: 11, 13: 13, 14: 13}


@pytest.mark.parametrize("block", [2, 250])
def test_versions_meet_though_the_first_is_too_short(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    # each text grows twice; the last version is similar to the second only
    texts = [" ".join(prose(seed, 140)[:n]) for seed in range(60) for n in (109, 118, 140)]
    found = near_duplicates.duplicate_classes(table(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 3 for i in range(180)}


def test_texts_of_many_common_groups_meet_in_few_places(spark):
    draw = random.Random(5)
    groups = {g: [t for t in range(60) if draw.random() < 0.9] for g in range(40)}
    groups |= {g: draw.sample(range(80), 3) for g in range(40, 60)}
    rows = [(t, 100, g, 1) for g, texts in groups.items() for t in texts]
    places = near_duplicates.meeting_places(spark.createDataFrame(rows, "doc_id long, n_words long, hash long, step int"),
                                            spark.createDataFrame([], "node long, component long")).collect()
    assert len(places) < len(rows) / 2
    home = {r.doc_id: r.home for r in places}
    met = {}
    for r in places:
        met.setdefault(r.place, set()).add(r.doc_id)
    # texts of one home are compared only there
    pairs = {(a, b) for place, texts in met.items() for a in texts for b in texts if home[a] != home[b] or home[a] == place}
    assert all((a, b) in pairs for texts in groups.values() for a in texts for b in texts if a != b)


def test_one_document_of_each_class_stays(spark):
    texts = table(spark, [" ".join(prose(1))] * 3 + [" ".join(prose(2)), None])
    kept = near_duplicates.keep_first_copies(texts)
    assert kept.columns == texts.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4]
    assert near_duplicates.keep_first_copies(texts.limit(0)).count() == 0


def test_benchmark_items_are_found_despite_edits(spark):
    item = " ".join(prose(11, 40))
    edited = (item[:100] + "qqq" + item[103:]).replace(" ", ",\n")
    broken = " ".join(w if i % 3 else "other" for i, w in enumerate(item.split()))
    texts = [" ".join(prose(3) + [item] + prose(4)), "Before. " + edited.upper(), broken, " ".join(prose(5)), None, "",
             f"{item} and {item}"]
    benchmark = spark.createDataFrame([(7, item), (9, item), (8, None), (5, "too short")], "item_id long, text string")
    blocks = decontamination.item_blocks(benchmark)
    hits = (table(spark, texts).select("doc_id", "text", F.inline(decontamination.leaks(F.col("text"), blocks))).collect())
    assert sorted((r.doc_id, r.item_id) for r in hits) == [(0, 7), (1, 7), (6, 7), (6, 7)]
    exact = next(r for r in hits if r.doc_id == 0)
    assert exact.edits == 0 and exact.text.encode()[exact.start:exact.end].decode() == item
    nothing = decontamination.item_blocks(benchmark.limit(0))
    assert table(spark, texts).select(F.inline(decontamination.leaks(F.col("text"), nothing))).count() == 0


def test_toxicity_finds_the_offending_sentence(spark):
    texts, labels = [], []
    for i in range(300):
        sentences = [" ".join(prose(100 * i + k, 8)) for k in range(5)]
        if i % 5 == 0:
            sentences[i % 4] += " vilest " + " ".join(prose(i, 3))
        texts.append(". ".join(sentences))
        labels.append((i, None, int(i % 5 == 0)))
    labels += [(0, None, 1), (None, None, 1), (1, None, None)]
    documents = table(spark, texts + [None, ""])
    model = toxicity.train(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = documents.select("doc_id", "text", toxicity.toxicity(F.col("text"), model).alias("found"))
    for r in found.withColumn("said", toxicity.offending_sentences(F.col("text"), F.col("found"))).collect():
        bad = r.doc_id % 5 == 0 and r.doc_id < 300
        assert (r.found.score >= toxicity.THRESHOLD) == bad
        assert [bool(re.search("vilest", s)) for s in r.said or []] == [True] * bad
    empty = toxicity.train(documents, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert documents.where(toxicity.toxicity(F.col("text"), empty)["score"] >= toxicity.THRESHOLD).count() == 0


def test_held_out_accuracy(spark, root):
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = toxicity.toxicity_scores(spark, root).where("held_out").join(labels, "doc_id").toPandas()
    assert scored[scored.toxic == 0].predicted.mean() < 0.05 and scored[scored.toxic == 1].predicted.mean() > 0.5
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    told = languages.document_languages(spark, root).join(documents, "doc_id").toPandas()
    assert all(h == (zlib.crc32(str(i).encode()) % 5 == 0) for i, h in zip(told.doc_id, told.held_out))
    assert (told.lang == told.lang_pred)[told.held_out].mean() > 0.98


def test_languages_of_mixed_and_letterless_texts(spark):
    alphabets = {"aa": "abcdefg", "bb": "nopqrst"}
    draw = random.Random(5)
    write = lambda lang, n: " ".join("".join(draw.choices(alphabets[lang], k=5)) for _ in range(n))
    rows = [(i, write(lang, 60), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    model = languages.train(spark.createDataFrame(rows + [(99, None, "aa"), (98, "x", None)],
                                                  "doc_id long, text string, lang string"))
    texts = [write("aa", 60), write("aa", 60) + " " + write("bb", 30), None, "", "123 € 4", "a"]
    got = [r[0] for r in table(spark, texts).coalesce(1).orderBy("doc_id")
           .select(languages.language_shares(F.col("text"), model)).collect()]
    assert list(got[0]) == ["aa"] and got[2:5] == [{}, {}, {}] and list(got[5]) == ["aa"]
    assert set(got[1]) == {"aa", "bb"} and abs(got[1]["aa"] - 2 / 3) < 0.05


def test_every_language_of_a_text_is_found(spark):
    alphabets = ["abcd", "efgh", "ijkl", "mnop", "qrst"]
    draw = random.Random(6)
    write = lambda i: " ".join("".join(draw.choices(alphabets[i], k=5)) for _ in range(60))
    rows = [(i, write(i % 5), f"l{i % 5}") for i in range(50)]
    model = languages.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [" ".join(map(write, range(5))), write(2)]
    mixed, plain = [r[0] for r in table(spark, texts).coalesce(1).orderBy("doc_id")
                    .select(languages.language_shares(F.col("text"), model)).collect()]
    assert len(mixed) == 5 and all(abs(share - 0.2) < 0.02 for share in mixed.values()) and list(plain) == ["l2"]


@pytest.mark.parametrize("where", ["root", "odd_root"])
def test_token_counts_equal_the_tokenizer(spark, where, request):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    folder = request.getfixturevalue(where)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = {r.doc_id: r.n_tokens for r in document_tokens(spark, folder).collect()}
    assert got == {i: len(tokenizer.encode(t, add_special_tokens=False)) for i, t in texts.items()}
    odd = ["", None, "a<|endoftext|>b", "x y z\tq\x1cw", "İstanbul é 'tis it's ''s", "日本 123"]
    rows = table(spark, odd).coalesce(1).orderBy("doc_id").select(token_count(F.col("text"), tokenizer.to_str()))
    assert [r[0] for r in rows.collect()] == [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in odd]
