import os

import duckdb
import pytest

from quantlake.llm import source_divergence
from quantlake.llm.source_divergence import SOURCE_DIVERGENCE_SQL, divergence


def rows_of(frame):
    return sorted(tuple(r) for r in frame.select("lang", "source", "part", "item", "value", "rank").collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("tile", [32, 6])
def test_report_equals_direct_comparison(spark, monkeypatch, folder, tile):
    monkeypatch.setattr(source_divergence, "TILE_SOURCES", tile)
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS FROM '{path}/documents.parquet'")
        want = sorted(db.execute(SOURCE_DIVERGENCE_SQL).fetchall())
    assert rows_of(source_divergence.source_divergence(spark, path)) == want


def test_sources_without_terms(spark):
    rows = [(i, "Äb ab", None, "one") for i in range(10)] + [(11, None, None, None), (12, "ab", "x", "one"), (13, "", "x", "two")]
    got = rows_of(divergence(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    # ten of each of two terms: 12 / 24 in one source, 2 / 4 in the other
    assert got == [("", "", "pair", "one", 0, 1), ("", "one", "pair", "", 0, 1),
                   ("x", "one", "pair", "two", 0, 1), ("x", "two", "pair", "one", 0, 1)]


def test_no_documents(spark):
    assert divergence(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0
