import json
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quantlake.operators import ingest as I
from quantlake.plans import bars, history, ingest, resolve
from quantlake.schemas import LANDED_PAYLOADS
from quantlake.sources.tables import read_table
from tests.oracle import assert_matches_sql, assert_same_rows, duckdb_frame

WHICH = ["root", "odd_root"]


@pytest.mark.parametrize("which", WHICH)
def test_quote_keys_match_every_asset_type_of_the_symbol(spark, request, which):
    root = request.getfixturevalue(which)
    got = resolve.resolve_quote_keys(spark, root)
    quotes = I.ingest_quotes(read_table(spark, root, "landed_payloads")).toPandas()
    master = duckdb_frame(root, "SELECT id AS instrument_id, symbol FROM instrument_master")
    expected = quotes.merge(master, on="symbol")[["instrument_id", "as_of_time", "last_price"]]
    assert_same_rows(got.select("instrument_id", "as_of_time", "last_price"), expected)


@pytest.mark.parametrize("which", WHICH)
def test_fundamental_keys_need_symbol_and_asset_type(spark, request, which):
    root = request.getfixturevalue(which)
    got = resolve.resolve_fundamental_keys(spark, root)
    facts = I.ingest_fundamentals(read_table(spark, root, "landed_payloads")).toPandas()
    master = duckdb_frame(root, "SELECT id AS instrument_id, symbol, asset_type "
                                "FROM instrument_master")
    expected = facts.merge(master, on=["symbol", "asset_type"])[
        ["instrument_id", "as_of_time", "pe_ratio"]]
    assert_same_rows(got.select("instrument_id", "as_of_time", "pe_ratio"), expected)


def test_positions_are_resolved_or_rejected_never_both(spark, root):
    landed = read_table(spark, root, "landed_payloads")
    kept = resolve.resolve_position_keys(spark, root)
    rejected = resolve.position_key_rejects(spark, root)
    assert kept.count() + rejected.count() == I.ingest_positions(landed).count()
    assert kept.where(F.col("account_id").isNull() | F.col("instrument_id").isNull()).isEmpty()


def test_balance_keys_keep_every_block_of_a_known_account(spark, root):
    landed = read_table(spark, root, "landed_payloads")
    assert resolve.resolve_balance_keys(spark, root).count() == I.ingest_balances(landed).where(
        F.col("account_number").isNotNull()).count()


def test_account_hash_join_keeps_accounts_without_a_listing(spark, root):
    got = resolve.attach_account_hash(spark, root).select("payload_id", "position",
                                                          "hash_value")
    expected = I.ingest_accounts(read_table(spark, root, "landed_payloads")).select(
        "payload_id", "position", "hash_value")
    assert_same_rows(got, expected.toPandas())


def test_quote_enrichment_never_adds_instruments(spark, root):
    got = resolve.enrich_instruments_from_quotes(spark, root)
    master = read_table(spark, root, "instrument_master")
    assert got.count() == master.count()
    assert sorted(r.id for r in got.select("id").collect()) == \
        sorted(r.id for r in master.select("id").collect())


def test_requested_instruments_are_the_fetched_keys(spark, root):
    got = resolve.requested_instruments(spark, root).select("id")
    fetched = I.ingest_instruments(read_table(spark, root, "landed_payloads")).select(
        "symbol", "asset_type").toPandas()
    master = duckdb_frame(root, "SELECT id, symbol, asset_type FROM instrument_master")
    expected = master.merge(fetched.drop_duplicates(), on=["symbol", "asset_type"])[["id"]]
    assert_same_rows(got, expected)


def test_orders_filtered_by_entered_time(spark, root):
    every = ingest.ingest_orders(spark, root)
    assert every.count() == I.order_timestamps(read_table(spark, root, "landed_payloads")).count()
    lo, hi = datetime(2024, 10, 1), datetime(2024, 11, 1)
    inside = ingest.ingest_orders(spark, root, lo, hi).toPandas()
    allrows = every.toPandas()
    expected = allrows[(allrows.entered_time >= lo) & (allrows.entered_time <= hi)]
    assert len(inside) == len(expected)
    for text in inside.order_json:
        assert isinstance(json.loads(text), dict)


def test_order_legs_keep_unknown_instruments(spark, root):
    legs = I.order_legs(I.landed_orders(read_table(spark, root, "landed_payloads")))
    assert ingest.normalize_orders(spark, root).count() == legs.count()


def test_refresh_source_rows_match_the_window(spark, root):
    lo, hi = bars.refresh_window_for(spark, root, "day")
    got = bars.refresh_source_rows(spark, root, "day").select("instrument_id", "candle_time",
                                                                "close")
    sql = f"""
    SELECT instrument_id, candle_time, max_by(close, fetched_at) AS close
    FROM price_history
    WHERE frequency_type = 1 AND frequency = 1
      AND candle_time >= TIMESTAMPTZ '{pd.Timestamp(lo).isoformat()}+00:00'
      AND candle_time < TIMESTAMPTZ '{pd.Timestamp(hi).tz_convert('UTC').tz_localize(None).isoformat()}+00:00'
    GROUP BY instrument_id, candle_time"""
    assert_matches_sql(got, root, sql)


def test_candle_batches_keep_repeats(spark, root):
    landed = read_table(spark, root, "landed_payloads")
    raw = I.ingest_candles(landed)
    known = read_table(spark, root, "instrument_master").select("symbol").distinct()
    coded = raw.where(F.col("frequency_type_code").isin("minute", "daily", "weekly", "monthly"))
    expected = coded.join(known, "symbol").count()
    assert history.union_candle_batches(spark, root).count() == expected


def test_transactions_in_a_trade_time_range(spark, root):
    every = ingest.ingest_transactions(spark, root).toPandas()
    lo, hi = datetime(2024, 10, 1), datetime(2024, 11, 1)
    inside = ingest.ingest_transactions(spark, root, lo, hi).toPandas()
    expected = every[(every.time >= lo) & (every.time <= hi)]
    assert len(every) == I.trade_transactions(read_table(spark, root, "landed_payloads")).count()
    assert sorted(zip(inside.activity_id, inside.item_position)) == \
        sorted(zip(expected.activity_id, expected.item_position))


def test_positions_have_the_ids_of_the_account_table(spark, tmp_path):
    # accounts are made up; M lands before A
    bodies = [json.dumps([{"securitiesAccount": {"accountNumber": n, "currentBalances": {"cashBalance": 1}}}]) for n in "MA"]
    landed = spark.createDataFrame([(i, "accounts", datetime(2024, 10, 1 + i), {}, b) for i, b in enumerate(bodies)], LANDED_PAYLOADS)
    landed.write.parquet(f"{tmp_path}/landed_payloads.parquet")
    out = str(tmp_path / "out")
    for _ in range(2):
        got = resolve.resolve_balance_keys(spark, str(tmp_path), out)
        assert sorted((r.payload_id, r.account_id) for r in got.collect()) == [(0, 1), (1, 2)]
    stored = spark.read.parquet(f"{out}/securities_account")
    assert sorted((r.id, r.account_number) for r in stored.collect()) == [(1, "M"), (2, "A")]
