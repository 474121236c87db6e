import json
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from quantlake.operators import ingest as I
from quantlake.plans import pipelines as P
from quantlake.schemas import INSTRUMENT, LANDED_PAYLOADS, PRICE_HISTORY, WATCH_LIST
from quantlake.session import work_path
from quantlake.sources.tables import read_table

UTC = timezone.utc


def ms(dt: datetime) -> int:
    return int(dt.replace(tzinfo=UTC).timestamp() * 1000)


def master_rows(spark):
    seen = datetime(2024, 9, 1)
    rows = [(1, "AAA", "EQUITY", "c1", "old text", "NYS", None, None, None, None, None, seen, seen),
            (2, "BBB", "EQUITY", "c2", "bbb", "NAS", None, None, None, None, None, seen, seen)]
    return spark.createDataFrame(rows, INSTRUMENT)


def candle(iid, ftype, freq, t, close, fetched):
    return (iid, ftype, freq, t, close, close + 1, close - 1, close, 100, None, None, True, fetched)


def watch(spark, symbols):
    rows = [(s, s.lower(), "EQUITY", True, datetime(2024, 1, 1)) for s in symbols]
    return spark.createDataFrame(rows, WATCH_LIST)


def keyed(df):
    return sorted(tuple(r) for r in df.select("instrument_id", "frequency_type", "frequency",
                                              "candle_time", "close").collect())


def test_market_update_upserts_only_candles_after_the_mark(spark):
    out = work_path(spark, "test-market")
    t0 = datetime(2024, 11, 20, 15, 0)
    fetched = datetime(2024, 11, 20, 16, 0)
    later = datetime(2024, 11, 25, 15, 0)
    P.seed_candle_store(spark.createDataFrame(
        [candle(1, 1, 1, t0, 10.0, fetched), candle(2, 1, 1, t0, 20.0, fetched),
         candle(2, 1, 1, later, 21.0, fetched)], PRICE_HISTORY),
        f"{out}/store")
    master_rows(spark).write.parquet(f"{out}/master")
    landed_at = datetime(2024, 11, 28, 12, 0)
    # Made-up landings: a new and a known instrument, a quote, and one candle
    # response holding a candle before the mark, one after it (twice, in a
    # stored partition, so the rewrite replaces files the marks were read
    # from) and one after the run clock.
    bodies = [
        (1, "instruments", landed_at, {}, json.dumps({"instruments": [
            {"symbol": "AAA", "assetType": "EQUITY", "description": "new text"},
            {"symbol": "NEW", "assetType": "ETF"}]})),
        (2, "quotes", landed_at, {}, json.dumps({"AAA": {
            "symbol": "AAA", "assetMainType": "EQUITY", "quote": {"lastPrice": 11.0}}})),
        (3, "candles", landed_at, {"symbol": "AAA", "frequencyType": "minute", "frequency": "1"},
         json.dumps({"symbol": "AAA", "candles": [
             {"open": 9, "high": 9, "low": 9, "close": 9, "volume": 1, "datetime": ms(t0)},
             {"open": 1, "high": 1, "low": 1, "close": 12, "volume": 1,
              "datetime": ms(datetime(2024, 11, 20, 16, 0))},
             {"open": 1, "high": 1, "low": 1, "close": 13, "volume": 1,
              "datetime": ms(datetime(2024, 11, 20, 16, 0))},
             {"open": 1, "high": 1, "low": 1, "close": 1, "volume": 1,
              "datetime": ms(datetime(2024, 12, 5, 15, 0))}]})),
        # Older than BBB's mark, which sits in a later date partition.
        (4, "candles", landed_at, {"symbol": "BBB", "frequencyType": "minute", "frequency": "1"},
         json.dumps({"symbol": "BBB", "candles": [
             {"open": 1, "high": 1, "low": 1, "close": 22, "volume": 1,
              "datetime": ms(datetime(2024, 11, 22, 15, 0))}]})),
    ]
    landed = spark.createDataFrame(bodies, LANDED_PAYLOADS)
    summary = dict(P.run_market_update(spark, landed, f"{out}/master", f"{out}/store",
                                       f"{out}/run1").collect())
    assert summary["minute_candles_upserted"] == 1
    assert summary["instruments_new"] == 1
    assert summary["quotes_appended"] == 1
    store = spark.read.parquet(f"{out}/store")
    assert keyed(store) == sorted([
        (1, 1, 1, t0, 10.0), (2, 1, 1, t0, 20.0), (2, 1, 1, later, 21.0),
        (1, 1, 1, datetime(2024, 11, 20, 16, 0), 12.0)])
    master = {r.symbol: r for r in spark.read.parquet(f"{out}/run1/instrument_master_new").collect()}
    assert master["AAA"].id == 1 and master["AAA"].description == "new text"
    assert master["BBB"].description == "bbb"
    assert master["NEW"].id not in (1, 2)

    # A rerun with the same landings changes no keyed table.
    again = dict(P.run_market_update(spark, landed, f"{out}/run1/instrument_master_new",
                                     f"{out}/store", f"{out}/run2").collect())
    assert again["instruments_new"] == 0 and again["minute_candles_upserted"] == 0
    assert keyed(spark.read.parquet(f"{out}/store")) == keyed(store)
    rerun_ids = {r.symbol: r.id for r in
                 spark.read.parquet(f"{out}/run2/instrument_master_new").collect()}
    assert rerun_ids == {s: r.id for s, r in master.items()}


def test_account_snapshot_load_accounts_for_every_position(spark, root):
    summary = dict(P.account_snapshot_load(spark, root).collect())
    landed = read_table(spark, root, "landed_payloads")
    positions = I.ingest_positions(landed).count()
    assert summary["positions_appended"] + summary["positions_rejected"] == positions
    accounts = (I.ingest_accounts(landed).where(F.col("account_number").isNotNull())
                .select("account_number").distinct().count())
    assert summary["accounts"] == accounts


def test_daily_backfill_replaces_only_daily_rows_of_loaded_instruments(spark):
    out = work_path(spark, "test-daily")
    old = datetime(2024, 1, 1)
    d1, d2 = datetime(2024, 3, 1, 6), datetime(2024, 3, 4, 6)
    P.seed_candle_store(spark.createDataFrame([
        candle(1, 2, 1, d1, 1.0, old), candle(1, 2, 1, datetime(2023, 5, 1, 5), 2.0, old),
        candle(1, 1, 1, datetime(2024, 11, 1, 14), 3.0, old),
        candle(2, 2, 1, d1, 4.0, old)], PRICE_HISTORY), f"{out}/store")
    landed_at = datetime(2024, 11, 28)
    # Made-up daily response for AAA with one candle repeated.
    body = json.dumps({"symbol": "AAA", "candles": [
        {"open": 5, "high": 6, "low": 4, "close": 5.5, "volume": 10, "datetime": ms(d1)},
        {"open": 5, "high": 6, "low": 4, "close": 5.5, "volume": 10, "datetime": ms(d1)},
        {"open": 5, "high": 6, "low": 4, "close": 6.5, "volume": 10, "datetime": ms(d2)}]})
    landed = spark.createDataFrame(
        [(1, "candles", landed_at, {"symbol": "AAA", "frequencyType": "daily", "frequency": "1"},
          body)], LANDED_PAYLOADS)
    summary = dict(P.run_daily_history_backfill(spark, landed, watch(spark, ["AAA", "BBB"]),
                                                master_rows(spark), f"{out}/store").collect())
    assert summary["daily_candles_loaded"] == 2
    assert keyed(spark.read.parquet(f"{out}/store")) == sorted([
        (1, 2, 1, d1, 5.5), (1, 2, 1, d2, 6.5),
        (1, 1, 1, datetime(2024, 11, 1, 14), 3.0),
        (2, 2, 1, d1, 4.0)])


def test_minute_backfill_keeps_finest_frequency_and_stops_after_empty_windows(spark):
    out = work_path(spark, "test-minute")
    end = date(2024, 11, 29)
    old = datetime(2024, 1, 1)
    covered = datetime(2024, 11, 25, 6)
    P.seed_candle_store(spark.createDataFrame([
        candle(1, 2, 1, covered, 1.0, old), candle(1, 2, 1, datetime(2024, 11, 10, 6), 2.0, old)],
        PRICE_HISTORY), f"{out}/store")
    landed_at = datetime(2024, 11, 29, 22)

    def response(pid, freq, times):
        body = json.dumps({"symbol": "AAA", "candles": [
            {"open": 1, "high": 1, "low": 1, "close": float(freq), "volume": 1, "datetime": ms(t)}
            for t in times]})
        return (pid, "candles", landed_at,
                {"symbol": "AAA", "frequencyType": "minute", "frequency": str(freq)}, body)

    w0 = datetime(2024, 11, 25, 15)       # window 0: both 1 and 5 minutes exist
    w1 = datetime(2024, 11, 15, 15)       # window 1: only 5 minutes
    far = datetime(2024, 8, 1, 15)        # window 12: after six empty windows (2..7)
    landed = spark.createDataFrame([response(1, 1, [w0, far]), response(2, 5, [w0, w1])],
                                   LANDED_PAYLOADS)
    summary = dict(P.run_minute_history_backfill(spark, landed, watch(spark, ["AAA"]),
                                                 master_rows(spark), f"{out}/store", end)
                   .collect())
    assert summary["minute_candles_upserted"] == 2
    assert summary["daily_candles_pruned"] == 1
    assert keyed(spark.read.parquet(f"{out}/store")) == sorted([
        (1, 1, 1, w0, 1.0), (1, 1, 5, w1, 5.0),
        (1, 2, 1, datetime(2024, 11, 10, 6), 2.0)])
