"""All landings here are made up for the tests."""

import json
from datetime import date, datetime

import pytest

from quantlake.plans import pipelines as P
from quantlake.schemas import INSTRUMENT, LANDED_PAYLOADS, PRICE_HISTORY, WATCH_LIST
from quantlake.session import work_path
from quantlake.streaming.landings import load_new_landings


def land(spark, root, *rows):
    landed = [(pid, dataset, datetime(2024, 11, day), params, json.dumps(body)) for pid, dataset, day, params, body in rows]
    spark.createDataFrame(landed, LANDED_PAYLOADS).coalesce(1).write.mode("append").parquet(f"{root}/landed_payloads.parquet")


def data_folder(spark):
    root = work_path(spark, "test-landings")
    seen = datetime(2024, 9, 1)
    master = [(i, s, "EQUITY", None, s, "NYS", None, None, None, None, None, seen, seen) for i, s in ((1, "AAA"), (2, "BBB"))]
    spark.createDataFrame(master, INSTRUMENT).write.parquet(f"{root}/instrument_master.parquet")
    spark.createDataFrame([], PRICE_HISTORY).write.parquet(f"{root}/price_history.parquet")
    return root


def quote(symbol, price):
    return {symbol: {"symbol": symbol, "assetMainType": "EQUITY", "quote": {"lastPrice": price}}}


def candles(symbol, *times):
    return {"symbol": symbol, "candles": [{"open": 1, "high": 2, "low": 1, "close": 2, "volume": 5,
                                           "datetime": int((t - datetime(1970, 1, 1)).total_seconds() * 1000)} for t in times]}


MINUTE = {"frequencyType": "minute", "frequency": "1"}


def test_market_update_loads_each_landing_once(spark):
    root, out = data_folder(spark), work_path(spark, "test-market-once")
    land(spark, root, (1, "quotes", 20, {}, quote("AAA", 1.0)),
         (2, "candles", 20, MINUTE | {"symbol": "AAA"}, candles("AAA", datetime(2024, 11, 19, 15))))
    first = dict(P.market_data_update(spark, root, out).collect())
    assert (first["quotes_appended"], first["minute_candles_upserted"]) == (1, 1)
    again = dict(P.market_data_update(spark, root, out).collect())
    assert list(again) == list(first) and not any(again.values())
    land(spark, root, (3, "quotes", 21, {}, quote("BBB", 2.0)))
    assert dict(P.market_data_update(spark, root, out).collect())["quotes_appended"] == 1
    stored = spark.read.parquet(f"{out}/quote_history").collect()
    assert sorted((r.instrument_id, r.load) for r in stored) == [(1, 0), (2, 1)]


def test_account_load_appends_each_snapshot_once(spark):
    root, out = data_folder(spark), work_path(spark, "test-accounts-once")
    account = lambda n: [{"securitiesAccount": {
        "accountNumber": n, "type": "CASH", "currentBalances": {"cashBalance": 5},
        "positions": [{"longQuantity": 3, "instrument": {"symbol": "AAA", "assetType": "EQUITY"}}]}}]
    land(spark, root, (1, "accounts", 20, {}, account("N1")))
    assert dict(P.account_snapshot_load(spark, root, out).collect())["positions_appended"] == 1
    assert dict(P.account_snapshot_load(spark, root, out).collect())["positions_appended"] == 0
    land(spark, root, (2, "accounts", 21, {}, account("N0")))
    last = dict(P.account_snapshot_load(spark, root, out).collect())
    assert (last["accounts"], last["positions_appended"]) == (2, 1)
    assert sorted(r.account_id for r in spark.read.parquet(f"{out}/position").collect()) == [1, 2]
    assert spark.read.parquet(f"{out}/account_current_balances").count() == 2


def test_a_failed_load_is_repeated_under_its_number(spark):
    root, progress = data_folder(spark), work_path(spark, "test-progress")
    source = f"{root}/landed_payloads.parquet"
    land(spark, root, (1, "quotes", 20, {}, {}))
    seen = []

    def load(landed, number):
        seen.append((number, landed.count()))
        if len(seen) == 1:
            raise RuntimeError("lost")

    with pytest.raises(Exception, match="lost"):
        load_new_landings(spark, source, progress, load)
    for _ in range(2):
        load_new_landings(spark, source, progress, load)
    assert seen == [(0, 1), (0, 1)]

    # what a repeated load appends replaces its first attempt
    rows = spark.range(3)
    path = work_path(spark, "test-append")
    assert [P._append(rows, path, 0), P._append(rows, path, 0), P._append(rows, path, 1)] == [3, 3, 3]
    assert spark.read.parquet(path).count() == 6


def test_market_update_of_given_symbols_and_times(spark):
    root, out = data_folder(spark), work_path(spark, "test-market-range")
    times = [datetime(2024, 11, 18, 15), datetime(2024, 11, 19, 15), datetime(2024, 11, 20, 15)]
    land(spark, root, (1, "quotes", 21, {}, quote("AAA", 1.0) | quote("BBB", 2.0)),
         *[(i, "candles", 21, MINUTE | {"symbol": s}, candles(s, *times)) for i, s in ((2, "AAA"), (3, "BBB"))])
    landed = spark.read.parquet(f"{root}/landed_payloads.parquet")
    P.seed_candle_store(spark.createDataFrame([], PRICE_HISTORY), f"{out}/store")
    got = dict(P.run_market_update(spark, landed, f"{root}/instrument_master.parquet", f"{out}/store", out,
                                   now=times[1], start=times[0], symbols=["BBB"]).collect())
    assert (got["quotes_appended"], got["minute_candles_upserted"]) == (1, 1)
    stored = spark.read.parquet(f"{out}/store").collect()
    assert [(r.instrument_id, r.candle_time) for r in stored] == [(2, times[1])]


def test_backfills_of_a_given_range(spark):
    root, out = data_folder(spark), work_path(spark, "test-backfill-range")
    days = [datetime(2024, 3, d, 6) for d in (1, 4, 5)]
    minutes = [datetime(2024, 11, 28, 15), datetime(2024, 11, 20, 15), datetime(2024, 11, 12, 15)]
    land(spark, root, (1, "candles", 29, {"symbol": "AAA", "frequencyType": "daily", "frequency": "1"}, candles("AAA", *days)),
         (2, "candles", 29, MINUTE | {"symbol": "AAA"}, candles("AAA", *minutes)))
    landed = spark.read.parquet(f"{root}/landed_payloads.parquet")
    master = spark.read.parquet(f"{root}/instrument_master.parquet")
    watched = spark.createDataFrame([("AAA", "aaa", "EQUITY", True, datetime(2024, 1, 1))], WATCH_LIST)
    got = dict(P.run_daily_history_backfill(spark, landed, watched, master, f"{out}/daily",
                                            date(2024, 3, 2), date(2024, 3, 4)).collect())
    assert got["daily_candles_loaded"] == 1
    with pytest.raises(ValueError):
        P.run_daily_history_backfill(spark, landed, watched, master, f"{out}/daily", date(2024, 3, 2), date(2024, 3, 1))
    # windows of three days: the first holds a candle, the next two are empty
    P.seed_candle_store(spark.createDataFrame([], PRICE_HISTORY), f"{out}/minute")
    got = dict(P.run_minute_history_backfill(spark, landed, watched, master, f"{out}/minute", date(2024, 11, 29),
                                             window_days=3, empty_windows=2).collect())
    assert got["minute_candles_upserted"] == 1
