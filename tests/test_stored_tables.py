import json
from collections import defaultdict, deque
from datetime import date, datetime
from decimal import Decimal

import pytest
from quantlake.operators import bars as B
from quantlake.operators import history as H
from quantlake.operators import ingest as I
from quantlake.operators import portfolio
from quantlake.plans import ingest as P
from quantlake.plans.accounts import load_accounts
from quantlake.plans.orders import load_orders
from quantlake.schemas import INSTRUMENT, LANDED_PAYLOADS, PRICE_HISTORY
from quantlake.session import work_path
from quantlake.sources.tables import read_table

# All landings, accounts and trades here are made up for the tests.
T = [datetime(2024, 10, d) for d in range(1, 10)]


def landings(spark, *rows):
    return spark.createDataFrame([(i, dataset, at, {}, body if isinstance(body, str) else json.dumps(body))
                                  for i, dataset, at, body in rows], LANDED_PAYLOADS)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


def account(number, **fields):
    return {"securitiesAccount": {"accountNumber": number, **fields}}


def test_accounts_are_the_same_in_one_load_or_several(spark):
    all_landings = [(1, "account_numbers", T[0], [{"accountNumber": "A", "hashValue": "early"}]),
                    (2, "accounts", T[1], [account("M", type="CASH"), account("N", isDayTrader=True)]),
                    (3, "accounts", T[2], [account("A", type="MARGIN"), account("N"), account(None)]),
                    (4, "account_numbers", T[3], [{"accountNumber": "M", "hashValue": "m"}])]
    expected = [(1, "M", "m", "CASH", False), (2, "N", None, None, False), (3, "A", "early", "MARGIN", False)]
    columns = ["id", "account_number", "hash_value", "account_type", "is_day_trader"]
    once, parts = work_path(spark, "test"), work_path(spark, "test")
    assert rows(load_accounts(landings(spark, *all_landings), once), *columns) == expected
    for landing in [*all_landings, all_landings[1]]:
        accounts = load_accounts(landings(spark, landing), parts)
    assert rows(accounts, *columns) == expected
    assert rows(load_accounts(landings(spark, *all_landings), parts), *columns) == expected


def test_the_latest_landing_of_an_order_replaces_all_its_rows(spark):
    leg = {"legId": 1, "price": 2.5, "quantity": 3, "time": "2024-10-01T10:00:00"}
    old = {"orderId": 7, "status": "WORKING", "orderLegCollection": [{"legId": 1}],
           "orderActivityCollection": [{"activityId": 1, "executionLegs": [leg, {**leg, "price": 9}, {"price": 1}]},
                                       {"activityId": 2}, {"quantity": 4}]}
    first = landings(spark, (1, "orders", T[0], [old, {"status": "no id"}]), (2, "orders", T[0], '[{"orderId": 8}'))
    out = work_path(spark, "test")
    tables = load_orders(first, out)
    assert rows(tables["orders"], "order_id", "status") == [(7, "WORKING")]
    assert rows(tables["order_activity"], "order_id", "activity_id") == [(7, 1), (7, 2)]
    assert rows(tables["execution_leg"], "activity_id", "leg_id", "price", "exec_time") == [
        (1, 1, 9.0, datetime(2024, 10, 1, 10))]
    later = landings(spark, (3, "orders", T[1], [{"orderId": 7, "status": "CANCELED"}, {"orderId": 9}]))
    for batch in (later, first, later):
        tables = load_orders(batch, out)
        assert rows(tables["orders"], "order_id", "status") == [(7, "CANCELED"), (9, None)]
        assert [tables[n].count() for n in ("order_leg", "order_activity", "execution_leg")] == [0, 0, 0]


def test_rejects_and_audit_rows_are_stored_once(spark, root):
    landed = landings(spark, (1, "orders", T[0], "[1, 2"), (2, "instruments", T[0], {"instruments": [
        {"symbol": "", "assetType": "ETF"}, {"symbol": "B"}]}))
    out = work_path(spark, "test")
    for _ in range(2):
        assert rows(P.store_rejects(landed, out), "payload_id", "item_position", "reason", "body") == [
            (1, None, "unparseable", "[1, 2"), (2, 1, "missing_key", None)]
    assert P.load_audit(spark, root, out).count() == P.load_audit(spark, root, out).count()
    balances = P.ingest_balances(spark, root, out).count()
    stored = sum(spark.read.parquet(f"{out}/account_{b}_balances").count() for b in ("initial", "current", "projected"))
    assert stored == balances


def trades(account, *trades):
    return [{"activityId": i, "accountNumber": account, "type": "TRADE", "time": f"2024-10-0{i}T10:00:00",
             "transferItems": [{"symbol": "AAA", "quantity": q, "price": p}]} for i, q, p in trades]


def test_gains_when_a_position_turns_short(spark):
    body = trades("A", (1, 0.1, 10), (2, 0.2, 20), (3, -0.5, 30), (4, 0.2, 25), (5, 1, None))
    got = portfolio.realized_gains(landings(spark, (1, "transactions", T[0], body), (2, "transactions", T[1], body)))
    matches = rows(got, "open_activity_id", "close_activity_id", "quantity", "gain")
    assert [m[:3] for m in matches] == [(1, 3, 0.1), (2, 3, 0.2), (3, 4, 0.2)]
    assert [m[3] for m in matches] == pytest.approx([2.0, 2.0, 1.0])


def test_gains_match_lots_kept_in_a_queue(spark, root):
    landed = read_table(spark, root, "landed_payloads")
    items = I.trade_items(I.latest_transactions(I.landed_transactions(landed))).collect()
    lots, expected = defaultdict(deque), []
    for t in sorted((t for t in items if t.quantity and t.time and t.account_number and t.symbol),
                    key=lambda t: (t.time, t.activity_id, t.item_position)):
        left, held = Decimal(str(t.quantity)), lots[t.account_number, t.symbol]
        while left and held and (held[0][1] > 0) != (left > 0):
            lot = held[0]
            closed = min(abs(lot[1]), abs(left))
            expected.append((lot[0].activity_id, lot[0].item_position, t.activity_id, t.item_position, float(closed)))
            lot[1] -= closed if lot[1] > 0 else -closed
            left -= closed if left > 0 else -closed
            if not lot[1]:
                held.popleft()
        if left:
            held.append([t, left])
    got = portfolio.realized_gains(landed).select("open_activity_id", "open_item_position", "close_activity_id",
                                                  "close_item_position", "quantity")
    assert expected and rows(got) == sorted(expected, key=str)


def test_performance_takes_out_what_was_paid_in(spark):
    def snapshot(i, at, value):
        return i, "accounts", at, [{**account("A"), "aggregatedBalance": {"liquidationValue": value}}]

    paid = [{"activityId": i, "accountNumber": "A", "type": kind, "time": at, "netAmount": amount}
            for i, kind, at, amount in [(1, "DEPOSIT", "2024-10-02", 50), (2, "TRADE", "2024-10-02", 7),
                                        (3, "DEPOSIT", "2024-09-30", 99), (4, "WITHDRAWAL", "2024-10-03", -10.1)]]
    got = portfolio.performance(landings(
        spark, snapshot(1, T[0], 100), snapshot(2, T[1], 160), snapshot(3, T[2], 149.9), snapshot(4, T[3], 0),
        snapshot(5, T[4], 5), (6, "transactions", T[5], paid), (7, "transactions", T[6], paid))).orderBy("as_of_time")
    got = got.collect()
    assert [r.net_flow for r in got] == [0, 50, Decimal("-10.1"), 0, 0]
    assert [r.period_return for r in got] == [None, pytest.approx(0.1), pytest.approx(0.0), -1.0, None]
    assert [r.total_return for r in got] == [0, pytest.approx(0.1), pytest.approx(0.1), -1.0, -1.0]


def candle(instrument, at, kind=2, close=1.0):
    return instrument, kind, 1, at, close, close, close, close, 10, None, None, False, datetime(2024, 12, 1)


def test_gaps_are_runs_of_trading_days(spark):
    candles = [candle(1, t) for t in (T[0], T[1], T[2], T[6], T[7])] + [candle(2, t) for t in (T[0], T[0], T[7])]
    got = H.daily_history_gaps(spark.createDataFrame(candles, PRICE_HISTORY))
    assert rows(got) == [(2, date(2024, 10, 2), date(2024, 10, 7), 3)]


def test_daily_bars_are_compared_with_vendor_candles(spark):
    noon = [t.replace(hour=16) for t in T]
    candles = [candle(1, T[0]), candle(1, noon[0], 1), candle(1, T[1]), candle(1, noon[1], 1, 2.0), candle(1, T[2]),
               candle(2, noon[3], 1)]
    got = B.reconcile_daily_bars(spark.createDataFrame(candles, PRICE_HISTORY))
    assert rows(got, "instrument_id", "trade_date", "status", "vendor_close", "minute_close") == [
        (1, date(2024, 10, 1), "equal", 1.0, 1.0), (1, date(2024, 10, 2), "different", 1.0, 2.0),
        (1, date(2024, 10, 3), "vendor_only", 1.0, None), (2, date(2024, 10, 4), "minute_only", None, 1.0)]


def instruments(spark, *symbols):
    return spark.createDataFrame([(i, s, "EQUITY", *[None] * 8, T[0], T[0]) for i, s in enumerate(symbols, 1)], INSTRUMENT)


def test_load_report_covers_every_symbol(spark):
    universe = spark.createDataFrame([(s,) for s in "ABCDX"], "symbol string")
    marks = spark.createDataFrame([(1, T[2]), (2, T[8])], "instrument_id bigint, latest_candle_time timestamp")
    landed = spark.createDataFrame([(s, "minute", 1, t) for s in "ABCX" for t in (T[1], T[3], T[3], T[8])],
                                   "symbol string, frequency_type_code string, frequency int, candle_time timestamp")
    got = H.universe_load_report(universe, instruments(spark, *"ABCD"), marks, landed, T[0], T[5])
    assert rows(got) == [("A", 1, T[2], 1, "loaded"), ("B", 2, T[8], 0, "current"), ("C", 3, T[0], 2, "loaded"),
                         ("D", 4, T[0], 0, "empty"), ("X", None, None, 0, "unknown")]
