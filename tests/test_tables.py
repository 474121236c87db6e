import pytest
from pyspark.sql import functions as F

from quantlake.operators import ingest as I
from quantlake.operators import tables as W
from quantlake.sources.tables import read_table


def test_surrogate_ids_on_made_up_keys(spark):
    existing = spark.createDataFrame([(5, "B", "EQUITY"), (9, "A", "ETF")],
                                     "id bigint, symbol string, asset_type string")
    cand = spark.createDataFrame([("a", "ETF"), ("A", "ETF"), ("A", "EQUITY"), ("A", "EQUITY"),
                                  (None, "ETF")], "symbol string, asset_type string")
    rows = {(r.symbol, r.asset_type): (r.id, r.is_new)
            for r in W.assign_surrogate_ids(existing, cand).collect()}
    assert rows == {("B", "EQUITY"): (5, False), ("A", "ETF"): (9, False),
                    ("A", "EQUITY"): (10, True), ("a", "ETF"): (11, True)}


def test_update_where_null_condition_matches_nothing(spark):
    df = spark.createDataFrame([("X", None, True), ("Y", "EQUITY", True), ("Z", "EQUITY", None)],
                               "symbol string, asset_type string, is_active boolean")
    out = {r.symbol: r.is_active for r in W.update_where(
        df, {"is_active": False}, {"asset_type": "EQUITY", "is_active": True}).collect()}
    assert out == {"X": True, "Y": False, "Z": None}
    none = W.update_where(df, {"is_active": False}, {"asset_type": None}).collect()
    assert [r.is_active for r in none] == [True, True, None]


def test_insert_if_absent_is_idempotent(spark, root):
    target = read_table(spark, root, "watch_list").select("symbol")
    source = read_table(spark, root, "stock_list").select("symbol")
    once = W.insert_if_absent(target, source, ["symbol"])
    twice = W.insert_if_absent(once, source, ["symbol"])
    assert once.count() == twice.count()


def test_a_merge_keeps_untouched_rows_out_of_the_shuffle(spark):
    store = spark.range(1000).selectExpr("id", "id AS a", "id AS b")
    batch = spark.createDataFrame([(5, None), (2000, 7)], "id long, a long")
    merged = W.upsert_by_key(store, batch, ["id"])
    got = {r.id: (r.a, r.b) for r in merged.collect()}
    assert len(got) == 1001 and got[5] == (None, 5) and got[2000] == (7, None) and got[6] == (6, 6)
    assert "SortMergeJoin" not in merged._jdf.queryExecution().toString()


def test_number_in_order_is_dense_across_ranges(spark):
    # Made-up keys: mixed case, non-ASCII and repeated prefixes, so byte
    # order differs from a case-folded order.
    words = [f"{p}{i:04d}" for p in ("a", "B", "é", "Z", "ab") for i in range(900)]
    df = spark.createDataFrame([(w, i % 3) for i, w in enumerate(words)], "k string, v int")
    got = {r.k: r._n for r in W.number_in_order(df.repartition(7), ["k"]).collect()}
    expected = {w: n for n, w in enumerate(sorted(words, key=lambda s: s.encode()))}
    assert got == expected


def test_broadcast_needs_both_bounds(spark):
    from quantlake.operators.joins import broadcast_if_small
    # Made-up rows: a few long texts exceed a small byte bound but not the row bound.
    df = spark.createDataFrame([(i, "x" * 1000) for i in range(50)], "id bigint, t string")
    hinted = "ResolvedHint (strategy=broadcast)"
    def plan(d):
        return d._jdf.queryExecution().analyzed().toString()
    assert hinted in plan(broadcast_if_small(df, max_rows=100, max_bytes=10**6))
    assert hinted not in plan(broadcast_if_small(df, max_rows=100, max_bytes=10_000))
    assert hinted not in plan(broadcast_if_small(df, max_rows=10, max_bytes=10**6))


def test_partition_swap_leaves_no_staging_copy(spark):
    import glob
    import os

    from quantlake.session import checkpoint_root, work_path
    from quantlake.sources import sinks
    root = checkpoint_root(spark)
    before = set(glob.glob(os.path.join(root.replace("file:", ""), "quantlake", "staging-*")))
    path = work_path(spark, "swap-test")
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "p int, v string")
    sinks.write_table(df, path, "replace", ["p"])
    sinks.rewrite_partitions(spark, df.where("p = 2").selectExpr("p", "upper(v) AS v"), path, ["p"],
                             ["v"])
    after = set(glob.glob(os.path.join(root.replace("file:", ""), "quantlake", "staging-*")))
    assert after == before
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("p", "v").collect()) == \
        [(1, "a"), (2, "B"), (2, "C")]
