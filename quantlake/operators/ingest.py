"""Flatten landed vendor responses into typed table rows.

Every function takes the landing table (any number of datasets) and returns
the rows of one output.  Parsing is per row and streams through the scan;
the only shuffles are the few lookups that need one (the latest account
hash, the first holding per instrument).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantlake.functions import numbers as N
from quantlake.functions.text import normalize_asset_type
from quantlake.functions.time import epoch_millis_to_instant, parse_instant
from quantlake.schemas import (BALANCE_BLOCKS, BALANCE_FIELD_MAP, FUNDAMENTAL_FIELD_MAP,
                               FUNDAMENTAL_FIELDS, POSITION_FIELD_MAP, QUOTE_FIELD_MAP,
                               QUOTE_FIELDS)
from quantlake.sources.payloads import QUOTE_ENTRY, UNPARSEABLE, is_parseable, parsed_payloads

_FUNDAMENTAL_TYPES = dict(FUNDAMENTAL_FIELDS)
_QUOTE_TYPES = dict(QUOTE_FIELDS)


def _typed(text: Column, type_name: str, time_parser=parse_instant) -> Column:
    if type_name == "double":
        return N.to_double(text)
    if type_name == "bigint":
        return N.to_long(text)
    if type_name == "int":
        return N.to_int(text)
    if type_name == "timestamp":
        return time_parser(text)
    return text


# ---------------------------------------------------------------- instruments

INSTRUMENT_COLUMNS = [
    "payload_id", "position", "symbol", "asset_type", "cusip", "description", "exchange",
    "asset_main_type", "asset_sub_type", "quote_type", "ssid", "realtime",
    "first_seen_at", "last_seen_at",
]


def _instrument_items(landed: DataFrame) -> DataFrame:
    return (parsed_payloads(landed, "instruments")
            .select("payload_id", "fetched_at",
                    F.posexplode("doc.instruments").alias("position", "item")))


def ingest_instruments(landed: DataFrame) -> DataFrame:
    """Security-master rows, one per instrument item, stamped with the fetch time.

    Text is taken as given; the quote-derived attributes stay null.
    """
    items = _instrument_items(landed)
    i = F.col("item")
    return (items.where(i["symbol"].isNotNull() & i["assetType"].isNotNull())
            .select("payload_id", F.col("position").cast("int").alias("position"),
                    i["symbol"].alias("symbol"), i["assetType"].alias("asset_type"),
                    i["cusip"].alias("cusip"), i["description"].alias("description"),
                    i["exchange"].alias("exchange"),
                    F.lit(None).cast("string").alias("asset_main_type"),
                    F.lit(None).cast("string").alias("asset_sub_type"),
                    F.lit(None).cast("string").alias("quote_type"),
                    F.lit(None).cast("bigint").alias("ssid"),
                    F.lit(None).cast("boolean").alias("realtime"),
                    F.col("fetched_at").alias("first_seen_at"),
                    F.col("fetched_at").alias("last_seen_at")))


REJECT_KEY = ["payload_id", "item_position"]


def landing_rejects(landed: DataFrame) -> DataFrame:
    """Landings that are not one JSON value, and instrument items without a symbol or asset type.

    A rejected landing keeps its body; a rejected item has its position in the payload.
    """
    i = F.col("item")
    payloads = landed.where(~is_parseable("body")).select(
        "payload_id", F.lit(None).cast("int").alias("item_position"), "dataset", "fetched_at",
        F.lit(UNPARSEABLE).alias("reason"), "body")
    items = _instrument_items(landed).where(i["symbol"].isNull() | i["assetType"].isNull()).select(
        "payload_id", F.col("position").cast("int").alias("item_position"),
        F.lit("instruments").alias("dataset"), "fetched_at", F.lit("missing_key").alias("reason"),
        F.lit(None).cast("string").alias("body"))
    return payloads.unionByName(items)


# --------------------------------------------------------------- fundamentals

def ingest_fundamentals(landed: DataFrame) -> DataFrame:
    """55 typed fundamental fields per item whose fundamental block is non-empty."""
    items = (parsed_payloads(landed, "fundamentals")
             .select("payload_id", "fetched_at",
                     F.posexplode("doc.instruments").alias("position", "item"))
             .where(F.size(F.col("item.fundamental")) > 0))
    block = F.col("item.fundamental")
    fields = [_typed(block[key], _FUNDAMENTAL_TYPES[name]).alias(name)
              for key, name in FUNDAMENTAL_FIELD_MAP]
    return items.select("payload_id", F.col("position").cast("int").alias("position"),
                        F.col("item.symbol").alias("symbol"),
                        F.col("item.assetType").alias("asset_type"),
                        F.col("fetched_at").alias("as_of_time"), *fields)


# --------------------------------------------------------------------- quotes

def _quote_entries(landed: DataFrame) -> DataFrame:
    return (parsed_payloads(landed, "quotes")
            .select("payload_id", "fetched_at", F.explode("doc").alias("key", "value"))
            .withColumn("entry", F.from_json("value", QUOTE_ENTRY))
            .where(F.col("entry.quote").isNotNull())
            .withColumn("symbol", F.coalesce(F.col("entry.symbol"), F.col("key"))))


_QUOTE_ORDER = [n for n, _ in QUOTE_FIELDS]


def ingest_quotes(landed: DataFrame) -> DataFrame:
    """28 typed quote fields per symbol entry; times are epoch milliseconds."""
    q = F.col("entry.quote")
    by_name = {name: _typed(q[key], _QUOTE_TYPES[name], epoch_millis_to_instant).alias(name)
               for key, name in QUOTE_FIELD_MAP}
    return _quote_entries(landed).select(
        "payload_id", "symbol", F.col("fetched_at").alias("as_of_time"),
        *[by_name[n] for n in _QUOTE_ORDER])


def ingest_quote_attributes(landed: DataFrame) -> DataFrame:
    """Reference attributes per quoted symbol, for enriching the dimension."""
    e = F.col("entry")
    return _quote_entries(landed).select(
        "payload_id", "symbol", e["assetMainType"].alias("asset_main_type"),
        e["assetSubType"].alias("asset_sub_type"), e["quoteType"].alias("quote_type"),
        N.to_long(e["ssid"]).alias("ssid"), N.to_bool(e["realtime"]).alias("realtime"),
        F.col("fetched_at").alias("last_seen_at"))


# -------------------------------------------------------------------- candles

def ingest_candles(landed: DataFrame) -> DataFrame:
    """One row per candle element with the response's previous close and the request settings."""
    p = F.col("request_params")
    rows = (parsed_payloads(landed, "candles")
            .select("payload_id", "fetched_at", "request_params",
                    F.col("doc.symbol").alias("symbol"),
                    F.col("doc.previousClose").alias("_pc"),
                    F.col("doc.previousCloseDate").alias("_pcd"),
                    F.posexplode("doc.candles").alias("position", "c")))
    c = F.col("c")
    return rows.select(
        "payload_id", F.col("position").cast("int").alias("position"), "symbol",
        p["frequencyType"].alias("frequency_type_code"),
        N.to_short(p["frequency"]).alias("frequency"),
        epoch_millis_to_instant(c["datetime"]).alias("candle_time"),
        N.to_double(c["open"]).alias("open"), N.to_double(c["high"]).alias("high"),
        N.to_double(c["low"]).alias("low"), N.to_double(c["close"]).alias("close"),
        N.to_long(c["volume"]).alias("volume"),
        N.to_double("_pc").alias("previous_close"),
        epoch_millis_to_instant("_pcd").alias("previous_close_time"),
        F.coalesce(p["needExtendedHoursData"] != "false", F.lit(True))
        .alias("need_extended_hours_data"),
        "fetched_at")


# ------------------------------------------------------------------- accounts

# Later landings, and later elements of one landing, replace earlier ones.
LANDING_ORDER = ["fetched_at", "payload_id", "position"]

def _accounts(landed: DataFrame) -> DataFrame:
    return (parsed_payloads(landed, "accounts")
            .select("payload_id", "fetched_at",
                    F.posexplode("doc").alias("account_position", "a")))


def account_hashes(landed: DataFrame) -> DataFrame:
    """Per account number, the hash from the latest account-number landing listing it."""
    return latest_hashes(listed_hashes(landed)).select("account_number", "hash_value")


def listed_hashes(landed: DataFrame) -> DataFrame:
    """Every listing of an account number with its hash and its place in the landings."""
    return (parsed_payloads(landed, "account_numbers")
            .select("fetched_at", "payload_id", F.posexplode("doc").alias("position", "n"))
            .where(F.col("n.accountNumber").isNotNull())
            .select(F.col("n.accountNumber").alias("account_number"),
                    F.col("n.hashValue").alias("hash_value"), *LANDING_ORDER))


def latest_hashes(listings: DataFrame) -> DataFrame:
    """The last listing of each account number."""
    last = F.max(F.struct(*LANDING_ORDER, "hash_value")).alias("last")
    return (listings.groupBy("account_number").agg(last)
            .select("account_number", "last.hash_value", *[f"last.{c}" for c in LANDING_ORDER]))


def _flag(c: Column) -> Column:
    return F.coalesce(N.to_bool(c), F.lit(False))


def account_headers(landed: DataFrame) -> DataFrame:
    """One row per landed account with its type and flags; a missing flag is false."""
    s = F.col("a.securitiesAccount")
    return _accounts(landed).select(
        "payload_id", F.col("account_position").cast("int").alias("position"),
        s["accountNumber"].alias("account_number"), s["type"].alias("account_type"),
        N.to_int(s["roundTrips"]).alias("round_trips"),
        _flag(s["isDayTrader"]).alias("is_day_trader"),
        _flag(s["isClosingOnlyRestricted"]).alias("is_closing_only_restricted"),
        _flag(s["pfcbFlag"]).alias("pfcb_flag"), "fetched_at")


def ingest_accounts(landed: DataFrame) -> DataFrame:
    """Account header rows, with the hash value of the latest number listing."""
    return (account_headers(landed).join(account_hashes(landed), "account_number", "left")
            .select("payload_id", "position", "account_number", "account_type", "round_trips",
                    "is_day_trader", "is_closing_only_restricted", "pfcb_flag", "hash_value",
                    "fetched_at"))


def _positions(landed: DataFrame) -> DataFrame:
    return (_accounts(landed)
            .select("payload_id", "fetched_at", "account_position",
                    F.col("a.securitiesAccount.accountNumber").alias("account_number"),
                    F.posexplode("a.securitiesAccount.positions").alias("position", "p")))


def ingest_positions(landed: DataFrame) -> DataFrame:
    """One row per holding with its account number, instrument and fetch time."""
    p = F.col("p")
    measures = [N.to_double(p[key]).alias(name) for key, name in POSITION_FIELD_MAP]
    return _positions(landed).select(
        "payload_id", F.col("account_position").cast("int").alias("account_position"),
        F.col("position").cast("int").alias("position"), "account_number",
        F.col("fetched_at").alias("as_of_time"),
        p["instrument"]["symbol"].alias("symbol"), p["instrument"]["assetType"].alias("asset_type"),
        p["instrument"]["cusip"].alias("cusip"), p["instrument"]["description"].alias("description"),
        p["instrument"]["type"].alias("instrument_type"), *measures)


def instruments_from_positions(landed: DataFrame) -> DataFrame:
    """Dimension rows derived from holdings: one per (symbol, normalized asset type).

    The earliest holding wins (fetch time, payload, account index, position
    index).  ``row_number() == 1`` plans a partial group limit before the
    shuffle, so a symbol held in every snapshot moves one row per task.
    """
    p = F.col("p")
    rows = (_positions(landed)
            .select("payload_id", "fetched_at", "account_position", "position",
                    p["instrument"]["symbol"].alias("symbol"),
                    normalize_asset_type(p["instrument"]["assetType"], p["instrument"]["type"])
                    .alias("asset_type"),
                    p["instrument"]["cusip"].alias("cusip"),
                    p["instrument"]["description"].alias("description"))
            .where(F.col("symbol").isNotNull() & F.col("asset_type").isNotNull()))
    w = Window.partitionBy("symbol", "asset_type").orderBy(
        "fetched_at", "payload_id", "account_position", "position")
    return (rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select("symbol", "asset_type", "cusip", "description",
                    F.col("fetched_at").alias("first_seen_at"),
                    F.col("fetched_at").alias("last_seen_at")))


# ------------------------------------------------------------------- balances

BALANCE_COLUMNS = [c for _, c in BALANCE_FIELD_MAP]
_BOOLEAN_BALANCES = {"is_in_call"}


def _balance_value(text: Column, name: str) -> Column:
    return N.to_bool(text) if name in _BOOLEAN_BALANCES else N.to_decimal(text)


def _balance_blocks(landed: DataFrame) -> DataFrame:
    s = "a.securitiesAccount"
    blocks = F.array(*[F.struct(F.lit(label).alias("block"), F.col(f"{s}.{key}").alias("m"))
                       for key, label in BALANCE_BLOCKS])
    return (_accounts(landed)
            .select("payload_id", "fetched_at", F.col(f"{s}.accountNumber").alias("account_number"),
                    F.inline(blocks))
            .where(F.size("m") > 0))


def ingest_balances(landed: DataFrame) -> DataFrame:
    """One typed row per account and non-empty balance block."""
    m = F.col("m")
    fields = [_balance_value(m[key], name).alias(name) for key, name in BALANCE_FIELD_MAP]
    return _balance_blocks(landed).select(
        "payload_id", "account_number", "block", F.col("fetched_at").alias("as_of_time"), *fields)


def ingest_aggregated_balance(landed: DataFrame) -> DataFrame:
    """Aggregated liquidation values per account when that block is non-empty."""
    m = F.col("a.aggregatedBalance")
    return (_accounts(landed).where(F.size(m) > 0)
            .select("payload_id", F.col("a.securitiesAccount.accountNumber").alias("account_number"),
                    F.col("fetched_at").alias("as_of_time"),
                    N.to_decimal(m["currentLiquidationValue"]).alias("current_liquidation_value"),
                    N.to_decimal(m["liquidationValue"]).alias("liquidation_value")))


def _plain_number(text: Column) -> Column:
    """Number text with an exponent written out: ``1.23456789E7`` is ``12345678.9``."""
    digits = F.regexp_replace(text.try_cast("double").try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.rlike(r"^-?\d\.\d+E-?\d+$"), F.coalesce(digits, text)).otherwise(text)


def unpivot_balances(landed: DataFrame) -> DataFrame:
    """Long rows (block, field, value text) of the known balance keys."""
    names = F.create_map(*[x for key, name in BALANCE_FIELD_MAP for x in (F.lit(key), F.lit(name))])
    return (_balance_blocks(landed)
            .select("payload_id", "account_number", "block", F.explode("m").alias("key", "value"))
            .withColumn("field", names[F.col("key")])
            .where(F.col("field").isNotNull())
            .select("payload_id", "account_number", "block", "field", _plain_number(F.col("value")).alias("value")))


def pivot_balances(long_rows: DataFrame) -> DataFrame:
    """One typed row per (payload, account, block); a repeated field fails the job.

    One hash aggregate does both: each field column takes the value of its
    rows, and a group whose row count exceeds its distinct field count
    raises when the plan runs.
    """
    keys = ["payload_id", "account_number", "block"]
    aggs = [F.max(F.when(F.col("field") == name, F.col("value"))).alias(name)
            for name in BALANCE_COLUMNS]
    grouped = long_rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"), F.size(F.collect_set("field")).alias("_fields"), *aggs)
    checked = grouped.withColumn("_ok", F.when(
        F.col("_rows") == F.col("_fields"), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("repeated balance field for "),
                               F.concat_ws("/", *[F.col(k).cast("string") for k in keys])))))
    return checked.where("_ok").select(*keys, *[_balance_value(F.col(n), n).alias(n)
                                                for n in BALANCE_COLUMNS])


def balance_tables(balances: DataFrame) -> dict[str, DataFrame]:
    """Route typed balance rows to the initial, current and projected tables."""
    return {label: balances.where(F.col("block") == label).drop("block")
            for _, label in BALANCE_BLOCKS}


# --------------------------------------------------------------- transactions

def landed_transactions(landed: DataFrame) -> DataFrame:
    """Every landed transaction ``t`` with its activity id and place in the landings."""
    return (parsed_payloads(landed, "transactions")
            .select("payload_id", "fetched_at", F.posexplode("doc").alias("position", "t"))
            .withColumn("activity_id", N.to_long(F.col("t.activityId"))))


def latest_transactions(transactions: DataFrame) -> DataFrame:
    """The last landing of each activity; transactions without an activity id all stay."""
    own = F.when(F.col("activity_id").isNull(), F.struct("payload_id", "position"))
    w = Window.partitionBy("activity_id", own).orderBy(*[F.col(c).desc() for c in LANDING_ORDER])
    return transactions.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def trade_transactions(landed: DataFrame) -> DataFrame:
    """One row per transfer item of transactions whose type is exactly TRADE."""
    return trade_items(landed_transactions(landed))


def trade_items(transactions: DataFrame) -> DataFrame:
    """Transfer items of those transactions whose type is exactly TRADE."""
    t = F.col("t")
    rows = (transactions.where(t["type"] == "TRADE")
            .select("payload_id", "t", F.posexplode("t.transferItems").alias("item_position", "i")))
    i = F.col("i")
    return rows.select(
        "payload_id", N.to_long(t["activityId"]).alias("activity_id"),
        F.col("item_position").cast("int").alias("item_position"),
        parse_instant(t["time"]).alias("time"), t["accountNumber"].alias("account_number"),
        t["type"].alias("type"), parse_instant(t["tradeDate"]).alias("trade_date"),
        N.to_long(t["positionId"]).alias("position_id"), N.to_long(t["orderId"]).alias("order_id"),
        N.to_double(t["netAmount"]).alias("net_amount"), i["symbol"].alias("symbol"),
        N.to_double(i["quantity"]).alias("quantity"), N.to_double(i["price"]).alias("price"),
        N.to_double(i["commission"]).alias("commission"), i["description"].alias("description"))


# --------------------------------------------------------------------- orders

def _orders(landed: DataFrame) -> DataFrame:
    return (parsed_payloads(landed, "orders")
            .select("payload_id", "fetched_at", F.posexplode("doc").alias("order_position", "o")))


def order_timestamps(landed: DataFrame) -> DataFrame:
    """Entered and close times of every landed order as UTC instants."""
    o = F.col("o")
    return _orders(landed).select(
        "payload_id", F.col("order_position").cast("int").alias("order_position"),
        N.to_long(o["orderId"]).alias("order_id"),
        parse_instant(o["enteredTime"]).alias("entered_time"),
        parse_instant(o["closeTime"]).alias("close_time"))


def raw_orders(landed: DataFrame, start=None, end=None) -> DataFrame:
    """Each landed order as its JSON text, with id and entered time, filtered on entry time."""
    orders = (landed.where((F.col("dataset") == "orders") & is_parseable("body"))
              .select("payload_id", "fetched_at",
                      F.posexplode(F.from_json("body", "array<string>")).alias("order_position",
                                                                               "order_json")))
    rows = orders.select(
        "payload_id", F.col("order_position").cast("int").alias("order_position"),
        N.to_long(F.get_json_object("order_json", "$.orderId")).alias("order_id"),
        parse_instant(F.get_json_object("order_json", "$.enteredTime")).alias("entered_time"),
        "fetched_at", "order_json")
    if start is not None:
        rows = rows.where(F.col("entered_time") >= F.lit(start).cast("timestamp"))
    if end is not None:
        rows = rows.where(F.col("entered_time") <= F.lit(end).cast("timestamp"))
    return rows


def landed_orders(landed: DataFrame) -> DataFrame:
    """Every landed order ``o`` with its id and place in the landings."""
    return _orders(landed).select(N.to_long(F.col("o.orderId")).alias("order_id"), "fetched_at",
                                  "payload_id", F.col("order_position").alias("position"), "o")


def last_of(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The last row by ``order`` of each key; rows with a null key are left out."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return (df.dropna(subset=keys).withColumn("_rn", F.row_number().over(w))
            .where("_rn = 1").drop("_rn"))


def order_headers(orders: DataFrame) -> DataFrame:
    """The header of each given order."""
    o = F.col("o")
    return orders.select(
        "order_id", *LANDING_ORDER,
        o["accountNumber"].alias("account_number"), o["session"].alias("session"),
        o["duration"].alias("duration"), o["orderType"].alias("order_type"),
        o["complexOrderStrategyType"].alias("complex_order_strategy_type"),
        N.to_double(o["quantity"]).alias("quantity"),
        N.to_double(o["filledQuantity"]).alias("filled_quantity"),
        N.to_double(o["remainingQuantity"]).alias("remaining_quantity"),
        N.to_double(o["price"]).alias("price"),
        o["orderStrategyType"].alias("order_strategy_type"),
        N.to_bool(o["cancelable"]).alias("cancelable"), N.to_bool(o["editable"]).alias("editable"),
        o["status"].alias("status"), parse_instant(o["enteredTime"]).alias("entered_time"),
        parse_instant(o["closeTime"]).alias("close_time"))


def order_legs(orders: DataFrame) -> DataFrame:
    """The instruments that each given order buys or sells."""
    leg = F.col("l")
    return (orders.select("order_id", "payload_id", "fetched_at",
                          F.explode("o.orderLegCollection").alias("l"))
            .select("order_id", N.to_long(leg["legId"]).alias("leg_id"), "payload_id",
                    "fetched_at", leg["orderLegType"].alias("order_leg_type"),
                    leg["instrument"]["symbol"].alias("symbol"),
                    leg["instrument"]["assetType"].alias("asset_type"),
                    N.to_long(leg["instrument"]["instrumentId"]).alias("vendor_instrument_id"),
                    leg["instruction"].alias("instruction"),
                    leg["positionEffect"].alias("position_effect"),
                    N.to_double(leg["quantity"]).alias("quantity"),
                    leg["quantityType"].alias("quantity_type")))


def _activities(orders: DataFrame) -> DataFrame:
    rows = (orders.select("order_id", F.posexplode("o.orderActivityCollection").alias("at", "a"))
            .withColumn("activity_id", N.to_long(F.col("a.activityId"))))
    return last_of(rows, ["order_id", "activity_id"], ["at"])


def order_activities(orders: DataFrame) -> DataFrame:
    """What happened to each given order; the last of a repeated activity counts."""
    a = F.col("a")
    return _activities(orders).select(
        "order_id", "activity_id", a["activityType"].alias("activity_type"),
        a["executionType"].alias("execution_type"),
        N.to_double(a["quantity"]).alias("activity_quantity"),
        N.to_double(a["orderRemainingQuantity"]).alias("order_remaining_quantity"))


def execution_legs(orders: DataFrame) -> DataFrame:
    """The executions of each activity; the last of a repeated leg counts."""
    e = F.col("e")
    rows = (_activities(orders)
            .select("order_id", "activity_id", F.posexplode("a.executionLegs").alias("at", "e"))
            .withColumn("leg_id", N.to_long(e["legId"])))
    return last_of(rows, ["order_id", "activity_id", "leg_id"], ["at"]).select(
        "order_id", "activity_id", "leg_id", N.to_double(e["price"]).alias("price"),
        N.to_double(e["quantity"]).alias("leg_quantity"),
        N.to_double(e["mismarkedQuantity"]).alias("mismarked_quantity"),
        N.to_long(e["instrumentId"]).alias("vendor_instrument_id"),
        parse_instant(e["time"]).alias("exec_time"))


# ------------------------------------------------------------------ load audit

def load_audit_rows(landed: DataFrame) -> DataFrame:
    """One audit row per landing: dataset, times, parameters as JSON, parse status."""
    ok = is_parseable("body")
    return landed.select(
        F.col("payload_id").alias("id"), F.col("dataset").alias("dataset_name"),
        F.col("fetched_at").alias("requested_at"), F.col("fetched_at").alias("completed_at"),
        F.to_json("request_params").alias("request_params"),
        F.when(ok, "succeeded").otherwise("failed").alias("status"),
        F.when(ok, F.lit(None).cast("string")).otherwise(F.lit(UNPARSEABLE)).alias("notes"))
