"""Vectors, pages, personal data and chat turns here are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quantlake.llm import conversations, mixing, pages, privacy, vector_search


@pytest.mark.parametrize("shard", [40, 5000])
def test_nearest_vectors_equal_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", shard)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 4)
    monkeypatch.setattr(vector_search, "LEAF_VECTORS", 8)
    draw = np.random.default_rng(4)
    vectors = draw.integers(-6, 6, (260, 5))
    vectors[100:190] = vectors[100]                      # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3, vectors[3].tolist()), (900, None), (None, [1] * 5),
                                                              (901, [1, 2])]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    got = vector_search.nearest(table, table.where("id % 20 = 0 OR id > 900"), 7).collect()
    want = []
    for q in range(0, 260, 20):
        scores = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:7]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, got)) == want


def test_whole_vectors(spark):
    rows = [([0.5, -0.0001],), ([float("nan")],), ([None, 1.0],), (None,), ([float("inf")],)]
    got = spark.createDataFrame(rows, "v array<float>").select(vector_search.whole_vector(F.col("v"))).collect()
    assert [r[0] for r in got] == [[512, -1], None, None, None, None]


def test_schedule_stays_within_a_block_of_the_targets():
    draw = random.Random(2)
    for _ in range(60):
        slots = mixing.whole_slots([draw.random() ** 3 for _ in range(draw.randrange(1, 30))], 200)
        given = [0] * len(slots)
        assert sum(slots) == 200
        for source, block, slot, release, deadline in mixing.schedule(slots):
            assert block == given[source] and release <= slot < deadline
            given[source] += 1
            assert all(abs(g - n * (slot + 1) / 200) < 1 for g, n in zip(given, slots))


def test_slots_follow_exact_weights_of_uneven_sources():
    draw = random.Random(5)
    cases = [[0.69] + [0.31 / 300] * 300] + [[draw.random() ** 4 + 0.01 for _ in range(60)] for _ in range(40)]
    for weights in cases:
        exact = [w / sum(weights) * 1000 for w in weights]
        slots = mixing.whole_slots(weights, 1000)
        assert sum(slots) == 1000 and min(slots) > 0
        if min(exact) >= 1:
            assert all(abs(n - x) < 1 for n, x in zip(slots, exact))
    # shares below one slot
    assert mixing.whole_slots([1.0, 1e-9, 1e-9], 10) == [8, 1, 1]


def test_mix_keeps_every_document(spark):
    rows = [(i, "t", "big" if i % 3 else None if i % 2 else f"s{i % 5}", 1) for i in range(900)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, slot int")
    mixed = mixing.mix(documents, {"big": 0.5, "s0": 0.3}, block_documents=4, period=10).toPandas()
    assert sorted(mixed.doc_id) == list(range(900))
    assert mixed.groupby("slot").size().max() == 4
    early = mixed[mixed.slot < 40]
    assert abs((early.source == "big").sum() / len(early) - 0.5) < 0.1
    assert mixing.mix(documents.limit(0), mixing.target_weights(documents.limit(0))).count() == 0


def test_surrogates_keep_format_and_identity(spark):
    texts = ["Mr. John Smith and Mrs. Anna Smith: call +1 (974) 555-3436 or 4111 1111 1111 1111.",
             "Mail ann.lee@shop.example.org, again ann.lee@shop.example.org; г-н Иван Петров, host 10.20.30.40.",
             "token = \"24be64439e3e49cf46b2d7c90f3602a3d0b907ff\"", "Nothing here. 3 of 4.", None, ""]
    rows = spark.createDataFrame([(i % 4, t, "x") for i, t in enumerate(texts)] * 2, "doc_id long, text string, _new string")
    got = privacy.replace_personal_data(rows, "key")
    assert got.columns == rows.columns and got.count() == 12
    out = {r.text for r in got.collect()}
    assert {None, "", texts[3]} <= out and len(out) == 6
    text = " ".join(t for t in out if t)
    assert not any(x in text for x in ("John", "Anna", "Smith", "555-3436", "4111", "ann.lee", "Иван", "10.20.30", "24be6"))
    people = next(t for t in out if t and t.startswith("Mr. "))
    words = people.split()
    assert words[2] == words[6].rstrip(":") and words[5].endswith("a") and words[1] != words[5]
    assert "+1 (" in people


def test_names_are_replaced_wherever_the_text_has_them(spark):
    # people and numbers are made up
    texts = ["Mr John Smith came. Smith said A man saw Smith's dog. I agree.", "Mr. J. Kowalsky and Mr John Paul Brown-Lee left.",
             "Call 555 123 4567 or 555.123.4568 now.", "Smith is a common name, said Mrs Dr. Anna O'Neil. Anna left."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in privacy.replace_personal_data(rows, "key").orderBy("doc_id").collect()]
    words = got[0].replace(".", "").replace("'s", "").split()
    assert words[2] == words[4] == words[9] != "Smith" and got[0].endswith("'s dog. I agree.") and " said A man saw " in got[0]
    assert not any(x in " ".join(got[:3]) for x in ("John", "Paul", "Smith", "J. ", "Kowalsky", "Brown", "Lee", "123", "456"))
    assert got[3].startswith("Smith is a common name, said Mrs Dr. ") and "Anna" not in got[3] and "Neil" not in got[3]


def test_coinciding_surrogates_are_drawn_again(spark):
    values = spark.createDataFrame([(f"{a}{b}@x.io", "email") for a in "abcdefghij" for b in "abcdefghij"],
                                   "value string, kind string")
    got = privacy.surrogates(values, "key").collect()
    assert len({r.surrogate for r in got}) == 100 and not {r.surrogate for r in got} & {r.value for r in got}


def test_main_text_of_marked_and_unmarked_pages(spark):
    article = ("<html><head><title>T</title></head><body><nav><a>Menu</a></nav><article><h1>Caf&eacute;  au\nlait</h1>"
               "<p><b>One &lt;two&gt;<br>three<p>Four<script>var a='</p>';</script><div class='ad-box x'>Buy</div>"
               "<div id=comments><p>First!</p></div></article><footer>end</footer>")
    template = "<body><div class=top>Same on every page</div><div class=text><p>Text {0}</p><p>More {0}</p></div>"
    rows = [(0, "http://a.example/1", article), (1, None, None), (2, "not a url", ""), (3, "http://b.example", "<p>a <b")]
    rows += [(10 + i, f"http://site.example/{i}", template.format(i)) for i in range(12)]
    got = {r.page_id: r.text for r in pages.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "Café au lait\nOne <two> three\nFour"
    assert (got[1], got[2], got[3]) == ("", "", "a")
    assert all(got[10 + i] == f"Text {i}\nMore {i}" for i in range(12))


def test_snapshots_collapse_into_the_longest_conversation(spark):
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "bye <|im_end|>")]
    rows = [(c, t, *talk[t]) for c, n in ((1, 1), (2, 3), (3, 2), (4, 3)) for t in range(n)]
    rows += [(5, 0, "user", "hello"), (5, 1, "assistant", "hi"), (2, 0, "user", "hi"), (None, 0, "user", "x"),
             (6, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversations.render(conversations.maximal_conversations(turns)).collect()}
    assert sorted(got) == [2, 5, 6]
    assert got[2].n_turns == 3 and got[2].text.startswith("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant")
    assert got[2].text.count("<|im_end|>") == 3


def test_every_found_value_gets_another(spark):
    # people, addresses and secrets are made up
    texts = ["Mr Արամ called.", "Mail _@-.com now.", "Mr Ⴀბგ and Dr. Anna Weber met.", "Key sk-abcdefghijklmnopqrstuv here.",
             "Call 030 1234567 or 06 12 34 56 78.", "Card 3782 822463 10005.", "Host 2001:db8::ff00:42:8329 at 12:30:45, C++ std::move."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in privacy.replace_personal_data(rows, "key").orderBy("doc_id").collect()]
    gone = ["Արամ", " _@-.com", "Ⴀბგ", "sk-abcdefghijklmnopqrstuv", "1234567", "3782", "2001:db8"]
    assert not [g for g, text in zip(gone, got) if g in text]
    assert "Anna" not in got[2] and "Weber" not in got[2] and "12 34" not in got[4] and got[4].startswith("Call 0")
    assert got[6].endswith(" at 12:30:45, C++ std::move.") and got[6].count(":") == texts[6].count(":")


def test_article_text_with_an_ordinary_class_name_stays():
    page = ("<article><p class='share-price'>Price</p><p class='menu-prices'>Menu</p><div class='comment-free x'>Free</div>"
            "<div class='share-box'>Send</div><div class='top_nav2'>Home</div></article>")
    assert pages.main_text(page, set()) == "Price\nMenu\nFree"
