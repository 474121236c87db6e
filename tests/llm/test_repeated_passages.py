"""Texts here are made up for the tests."""

import random

import pytest

from quantlake.llm import repeated_passages
from quantlake.llm.repeated_passages import remove_repeats


def by_hand(texts, length):
    """Check every window of every text, in order of id, against all windows before it."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            window = data[i:i + length]
            if window in seen:
                gone[i:i + length] = [True] * length
            seen.add(window)
        spans = sum(g and (not i or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def corpus():
    draw = random.Random(5)
    words = [f"wörd{i}" for i in range(60)]
    prose = lambda n: " ".join(draw.choice(words) for _ in range(n))
    common = prose(30)
    texts = [None, "", "short", prose(80), "a" * 700, "ab" * 300, "x" + "a" * 500]
    for i in range(60):
        text = prose(draw.randrange(5, 60))
        texts.append(text + (common if i % 2 else common[3:]) + prose(10))
    texts += [texts[9], texts[9], texts[12][40:], common * 3, texts[13].replace("wörd7", "other")]
    draw.shuffle(texts)
    return texts


@pytest.mark.parametrize("large", [1 << 20, 30])
@pytest.mark.parametrize("piece", [1 << 20, 1000])
def test_removed_bytes_equal_a_check_of_every_window(spark, monkeypatch, large, piece):
    monkeypatch.setattr(repeated_passages, "LARGE_GROUP", large)
    monkeypatch.setattr(repeated_passages, "SLICE_BYTES", piece)
    monkeypatch.setattr(repeated_passages, "RUN_SUFFIXES", piece // 10)
    texts = corpus()
    rows = spark.createDataFrame([(3 * i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, data string")
    got = remove_repeats(rows.repartition(5)).orderBy("doc_id").collect()
    assert [r.doc_id for r in got] == [3 * i for i in range(len(texts))]
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got] == by_hand(texts, 100)


def test_repeated_ids_and_empty_tables(spark):
    text = "one passage of text, a little longer than the limit of one hundred bytes, so that a copy of it has to go."
    rows = spark.createDataFrame([(1, text), (1, text), (None, text), (0, "new " + text)], "doc_id long, text string")
    got = sorted((r.doc_id is None, r.doc_id or 0, r.n_removed) for r in remove_repeats(rows).collect())
    assert got == [(False, 0, 0), (False, 1, len(text)), (False, 1, len(text)), (True, 0, len(text))]
    assert remove_repeats(rows.limit(0)).count() == 0
