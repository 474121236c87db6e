"""All accounts, returns and candles here are made up for the tests."""

import json
from datetime import date, datetime

import pytest

from quantlake.operators import holdings as H
from quantlake.plans import pipelines as P
from quantlake.schemas import INSTRUMENT, LANDED_PAYLOADS, PRICE_HISTORY
from quantlake.session import work_path


def master(spark, *rows):
    seen = datetime(2024, 9, 1)
    return spark.createDataFrame([(i, s, t, None, s, None, None, None, None, None, None, seen, seen) for i, s, t in rows], INSTRUMENT)


def test_latest_holdings(spark):
    position = lambda s, long, short=None: {"longQuantity": long, "shortQuantity": short,
                                            "instrument": {"symbol": s, "assetType": "EQUITY"}}
    account = lambda n, *p: {"securitiesAccount": {"accountNumber": n, "positions": list(p)}}
    bodies = [(1, 1, [account("X", position("A", 9)), account("Y", position("A", 9))]),
              (2, 2, [account("X", position("A", 2), position("A", 1, 4), position("B", 3, 3), position("?", 1)), account("Y")])]
    rows = [(pid, "accounts", datetime(2024, 11, day), {}, json.dumps(body)) for pid, day, body in bodies]
    landed = spark.createDataFrame(rows + rows[1:], LANDED_PAYLOADS)
    got = H.latest_holdings(landed, master(spark, (7, "A", "EQUITY"), (5, "A", "EQUITY"), (6, "B", "EQUITY")))
    assert [tuple(r) for r in got.collect()] == [("X", 5, -1.0)]


def test_correlations_of_held_pairs(spark):
    held = spark.createDataFrame([("X", i, 1.0) for i in (1, 2, 3, 4)] + [("Y", 1, 1.0)],
                                 "account_number string, instrument_id long, quantity double")
    day = lambda d: datetime(2024, 11, d)
    returns = {1: [0.1, 0.2, 0.3, None], 2: [-0.1, -0.2, -0.3, 0.5], 3: [0.1, 0.1, 0.1, 0.1]}
    rows = [(i, day(d), r) for i, values in returns.items() for d, r in enumerate(values, 1)]
    got = H.holding_correlations(held, spark.createDataFrame(rows, "instrument_id long, candle_time timestamp, daily_return double"))
    got = {(r.account_number, r.instrument_a, r.instrument_b): (r.common_days, r.correlation) for r in got.collect()}
    assert got.pop(("X", 1, 2)) == (3, pytest.approx(-1))
    assert got == {("X", 1, 3): (3, None), ("X", 2, 3): (4, None),
                   ("X", 1, 4): (0, None), ("X", 2, 4): (0, None), ("X", 3, 4): (0, None)}


def test_expected_dividends(spark):
    held = spark.createDataFrame([("X", i, 10.0) for i in range(1, 7)], "account_number string, instrument_id long, quantity double")
    terms = [(1, datetime(2024, 8, 31), 0.5, 4), (2, datetime(2025, 1, 15), 1.0, 3), (3, datetime(2020, 12, 1), 1.0, 1),
             (4, None, 1.0, 4), (5, datetime(2025, 1, 1), 0.0, 4), (6, datetime(2025, 12, 1), 1.0, 12)]
    fundamentals = spark.createDataFrame(terms, "instrument_id long, next_dividend_pay_date timestamp, "
                                                "dividend_pay_amount double, dividend_freq int")
    got = H.expected_dividends(held, fundamentals, date(2024, 12, 1), date(2025, 11, 30)).collect()
    assert sorted((r.instrument_id, r.pay_date, r.amount) for r in got) == [
        (1, date(2025, 2, 28), 5.0), (1, date(2025, 5, 31), 5.0), (1, date(2025, 8, 31), 5.0), (1, date(2025, 11, 30), 5.0),
        (2, date(2025, 1, 15), 10.0), (3, date(2024, 12, 1), 10.0)]


def test_gaps_are_filled_once(spark):
    path = work_path(spark, "test-gaps")
    at = lambda d: datetime(2024, 11, d, 15)
    stored = [(1, 1, 1, at(d), 1.0, 1.0, 1.0, 1.0, 1, None, None, True, at(d)) for d in (5, 8)]
    P.seed_candle_store(spark.createDataFrame(stored, PRICE_HISTORY), path)
    candle = lambda d, close: {"open": 1, "high": 1, "low": 1, "close": close, "volume": 1,
                               "datetime": int((at(d) - datetime(1970, 1, 1)).total_seconds() * 1000)}
    land = lambda pid, day, symbol, *c: (pid, "candles", at(day), {"frequencyType": "minute", "frequency": "1"},
                                         json.dumps({"symbol": symbol, "candles": list(c)}))
    landed = spark.createDataFrame([
        land(1, 10, "A", candle(4, 2), candle(5, 2), candle(6, 2), candle(20, 2)),
        land(2, 11, "A", candle(6, 3), candle(6, 4)), land(3, 11, "B", candle(6, 5))], LANDED_PAYLOADS)
    args = (landed, spark.createDataFrame([("A",)], "symbol string"), master(spark, (1, "A", "EQUITY"), (2, "B", "EQUITY")),
            path, date(2024, 11, 5), date(2024, 11, 19))
    assert [(r.candle_time, r.close) for r in P.repair_candle_gaps(spark, *args).collect()] == [(at(6), 3.0)]
    assert P.repair_candle_gaps(spark, *args).count() == 0
    assert sorted((r.candle_time, r.close) for r in spark.read.parquet(path).collect()) == [(at(5), 1.0), (at(6), 3.0), (at(8), 1.0)]
