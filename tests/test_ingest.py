import json
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quantlake.operators import ingest as I
from quantlake.schemas import LANDED_PAYLOADS
from quantlake.sources.tables import read_table
from tests import payload_oracle as O
from tests.oracle import assert_same_rows

T0 = datetime(2024, 10, 1, 14, 30)
T1 = datetime(2024, 10, 2, 14, 30)

# Made-up landings for the test: truncated bodies, numbers as text and
# fractional integers, an errors entry among quotes, empty blocks, repeats.
ODD_BODIES = [
    (900, "instruments", T0, {}, json.dumps({"instruments": [
        {"symbol": "AAA", "assetType": "EQUITY", "description": "  padded\t"},
        {"symbol": "BBB"}, {"assetType": "ETF"},
        {"symbol": "CCC", "assetType": "ETF", "cusip": None, "exchange": "NYS"}]})),
    (901, "instruments", T0, {}, '{"instruments": [{"symbol": "AAA", "assetTy'),
    (902, "fundamentals", T0, {}, json.dumps({"instruments": [
        {"symbol": "AAA", "assetType": "EQUITY", "fundamental": {}},
        {"symbol": "BBB", "assetType": "EQUITY"},
        {"symbol": "CCC", "assetType": "ETF", "fundamental": {
            "high52": "21.5", "avg10DaysVolume": 3296431.0, "avg1DayVolume": 12.5,
            "dtnVolume": "77", "dividendFreq": "4", "dividendDate": "2024-11-15 00:00:00.0",
            "nextDividendDate": "not a date", "declarationDate": "", "beta": None}}]})),
    (903, "quotes", T0, {}, json.dumps({
        "aaa": {"symbol": "AAA", "assetMainType": "EQUITY", "ssid": 12.0, "realtime": True,
                "quote": {"lastPrice": 10.5, "quoteTime": 1727793000123, "tradeTime": "",
                          "askTime": "1727793000000", "bidTime": "bad", "totalVolume": "900"}},
        "BBB": {"assetMainType": "ETF", "quote": {"mark": 3}},
        "errors": {"invalidSymbols": ["ZZZZ"]},
        "CCC": {"symbol": "CCC", "reference": {}}})),
    (904, "quotes", T0, {}, "{not json"),
    (905, "candles", T0, {"frequencyType": "minute", "frequency": "5",
                          "needExtendedHoursData": "false"}, json.dumps({
        "symbol": "AAA", "empty": False, "previousClose": 9.5,
        "previousCloseDate": 1727740800000, "candles": [
            {"open": 1.0, "high": 2.0, "low": 0.5, "close": 1.5, "volume": 100.0,
             "datetime": 1727793000000},
            {"open": 1.0, "high": 2.0, "low": 0.5, "close": 1.5, "volume": 100.0,
             "datetime": 1727793000000},
            {"open": None, "high": 2.0, "low": 0.5, "close": 1.5, "volume": 7.5,
             "datetime": 1727793300000}]})),
    (906, "candles", T0, {"frequencyType": "daily", "frequency": "1"}, json.dumps({
        "symbol": "BBB", "empty": True, "candles": []})),
    (907, "accounts", T0, {}, json.dumps([
        {"securitiesAccount": {"accountNumber": "A1", "type": "MARGIN", "roundTrips": "2",
                               "isDayTrader": True, "positions": [
                                   {"longQuantity": 5, "marketValue": "50.5",
                                    "instrument": {"symbol": "FND", "assetType":
                                                   "COLLECTIVE_INVESTMENT",
                                                   "type": "EXCHANGE_TRADED_FUND"}},
                                   {"longQuantity": 1, "instrument": {"symbol": "AAA"}}],
                               "initialBalances": {"cashBalance": 10.25, "isInCall": False,
                                                   "unknownKey": 1},
                               "currentBalances": {}},
         "aggregatedBalance": {"liquidationValue": 99.5}},
        {"securitiesAccount": {"accountNumber": "A2", "type": "CASH"},
         "aggregatedBalance": {}}])),
    (908, "accounts", T1, {}, json.dumps([
        {"securitiesAccount": {"accountNumber": "A1", "type": "MARGIN", "positions": [
            {"longQuantity": 6, "instrument": {"symbol": "FND", "assetType": "ETF",
                                               "cusip": "LATER"}}],
            "projectedBalances": {"cashAvailableForTrading": "1000"}}}])),
    (909, "account_numbers", T0, {}, json.dumps([{"accountNumber": "A1", "hashValue": "old"}])),
    (910, "account_numbers", T1, {}, json.dumps([{"accountNumber": "A1", "hashValue": "new"},
                                                 {"accountNumber": "A3", "hashValue": "x"}])),
    (911, "transactions", T0, {}, json.dumps([
        {"activityId": 1, "time": "2024-10-09T21:27:24+0000", "type": "TRADE",
         "tradeDate": "bad", "netAmount": "5.5", "transferItems": [
             {"symbol": "AAA", "quantity": 2}, {"symbol": "BBB", "price": 1.25}]},
        {"activityId": 2, "type": "trade", "transferItems": [{"symbol": "X"}]},
        {"activityId": 3, "type": "TRADE"}])),
    (912, "orders", T0, {}, json.dumps([
        {"orderId": 7, "enteredTime": "2024-10-20T19:34:51+0000", "closeTime": None},
        {"orderId": "8", "enteredTime": "", "closeTime": "2024-10-20T19:34:51"},
        {"orderId": 9, "enteredTime": "garbage", "closeTime": "2024-10-20T15:34:51-0400"}])),
]


@pytest.fixture(scope="module")
def odd_landed(spark):
    return spark.createDataFrame(ODD_BODIES, LANDED_PAYLOADS)


def _table_rows(df):
    return [r.asDict() for r in df.collect()]


CASES = [
    (I.ingest_instruments, O.instruments),
    (I.ingest_fundamentals, O.fundamentals),
    (I.ingest_quotes, O.quotes),
    (I.ingest_quote_attributes, O.quote_attributes),
    (I.ingest_candles, O.candles),
    (I.ingest_accounts, O.accounts),
    (I.ingest_positions, O.positions),
    (I.ingest_balances, O.balances),
    (I.ingest_aggregated_balance, O.aggregated),
    (I.unpivot_balances, O.unpivoted),
    (I.trade_transactions, O.trades),
    (I.order_timestamps, O.order_times),
]
IDS = [c[0].__name__ for c in CASES]


def _check(job, expect, landed):
    got = job(landed)
    rows = _table_rows(landed)
    assert_same_rows(got, pd.DataFrame(expect(rows), columns=got.columns))


@pytest.mark.parametrize("job,expect", CASES, ids=IDS)
def test_ingest_matches_plain_parse_on_made_up_landings(odd_landed, job, expect):
    _check(job, expect, odd_landed)


@pytest.mark.parametrize("job,expect", CASES, ids=IDS)
def test_ingest_matches_plain_parse_on_stored_landings(spark, root, job, expect):
    _check(job, expect, read_table(spark, root, "landed_payloads"))


@pytest.mark.parametrize("job,expect", CASES, ids=IDS)
def test_ingest_matches_plain_parse_on_odd_landings(spark, odd_root, job, expect):
    _check(job, expect, read_table(spark, odd_root, "landed_payloads"))


def test_made_up_landings_give_expected_details(odd_landed):
    inst = {r.symbol: r for r in I.ingest_instruments(odd_landed).collect()}
    assert set(inst) == {"AAA", "CCC"}
    assert inst["AAA"].description == "  padded\t"
    rejected = I.landing_rejects(odd_landed).collect()
    assert sorted(r.item_position for r in rejected if r.reason == "missing_key") == [1, 2]
    assert {r.payload_id for r in rejected if r.reason == "unparseable"} == {901, 904}
    f = I.ingest_fundamentals(odd_landed).collect()
    assert [r.symbol for r in f] == ["CCC"]
    assert f[0].avg_10_days_volume == 3296431 and f[0].avg_1_day_volume is None
    assert f[0].dtn_volume == 77 and f[0].dividend_freq == 4 and f[0].week_52_high == 21.5
    assert f[0].dividend_date == datetime(2024, 11, 15)
    assert f[0].next_dividend_date is None and f[0].declaration_date is None
    q = {r.symbol: r for r in I.ingest_quotes(odd_landed).collect()}
    assert set(q) == {"AAA", "BBB"}
    assert q["AAA"].total_volume == 900 and q["AAA"].trade_time is None
    assert q["AAA"].bid_time is None and q["AAA"].ask_time is not None
    c = I.ingest_candles(odd_landed).collect()
    assert len(c) == 3 and all(r.need_extended_hours_data is False for r in c)
    assert c[2].volume is None and c[0].volume == 100
    acc = {(r.payload_id, r.account_number): r for r in I.ingest_accounts(odd_landed).collect()}
    assert acc[(907, "A1")].hash_value == "new" and acc[(907, "A2")].hash_value is None
    assert acc[(907, "A2")].is_day_trader is False and acc[(907, "A1")].round_trips == 2
    assert acc[(907, "A1")].is_day_trader is True


def test_instruments_from_positions_normalizes_funds_and_keeps_earliest(odd_landed):
    rows = {(r.symbol, r.asset_type): r
            for r in I.instruments_from_positions(odd_landed).collect()}
    assert set(rows) == {("FND", "ETF")}
    assert rows[("FND", "ETF")].cusip is None
    assert rows[("FND", "ETF")].first_seen_at == T0


def test_pivot_balances_round_trips_ingest_balances(spark, root, odd_landed):
    for landed in (odd_landed, read_table(spark, root, "landed_payloads")):
        pivoted = I.pivot_balances(I.unpivot_balances(landed))
        direct = I.ingest_balances(landed).drop("as_of_time")
        assert pivoted.exceptAll(direct).count() == 0
        assert direct.exceptAll(pivoted).count() == 0


def test_pivot_balances_rejects_repeated_fields(spark):
    rows = [(1, "A", "initial", "cash_balance", "1.0"), (1, "A", "initial", "cash_balance", "2.0")]
    melted = spark.createDataFrame(
        rows, "payload_id bigint, account_number string, block string, field string, value string")
    with pytest.raises(Exception, match="repeated balance field"):
        I.pivot_balances(melted).collect()


def test_load_audit_marks_unparseable_bodies(odd_landed):
    rows = {r.id: r for r in I.load_audit_rows(odd_landed).collect()}
    assert len(rows) == len(ODD_BODIES)
    assert rows[901].status == "failed" and rows[901].notes
    assert rows[900].status == "succeeded" and rows[900].notes is None
    expected = pd.DataFrame(O.audit(_table_rows(odd_landed)),
                            columns=["id", "dataset_name", "requested_at", "completed_at", "status"])
    got = I.load_audit_rows(odd_landed).select(*expected.columns)
    assert_same_rows(got, expected)
    params = json.loads(rows[905].request_params)
    assert params["frequency"] == "5"


def test_order_tables_have_no_python_udf(spark, root):
    orders = I.landed_orders(read_table(spark, root, "landed_payloads"))
    tables = {"headers": I.order_headers(orders), "legs": I.order_legs(orders),
              "activities": I.order_activities(orders), "executions": I.execution_legs(orders)}
    for name, df in tables.items():
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan, name
        assert df.where(F.col(df.columns[0]).isNull()).count() == 0, name
