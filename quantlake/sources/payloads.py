"""Landed vendor responses: declared body schemas, parsing and quarantine.

A landing record is ``(payload_id, dataset, fetched_at, request_params,
body)``.  Bodies are parsed with a declared schema, never inferred.  Leaves
whose vendor type wanders (numbers as text, whole-valued decimals) are
declared as strings and converted by :mod:`quantlake.functions.numbers`.
A body that is not valid JSON parses to nothing and is routed to the
reject table (``operators.ingest.landing_rejects``); it never fails the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantlake.schemas import BALANCE_FIELD_MAP, FUNDAMENTAL_FIELD_MAP, POSITION_FIELD_MAP

S = T.StringType()
TEXT_MAP = T.MapType(S, S)


def _struct(names: list[str], types: dict[str, T.DataType] | None = None) -> T.StructType:
    types = types or {}
    return T.StructType([T.StructField(n, types.get(n, S)) for n in names])


INSTRUMENTS_BODY = T.StructType([T.StructField("instruments", T.ArrayType(
    _struct(["symbol", "assetType", "cusip", "description", "exchange"])))])

# The fundamental block is read as a map so that ``{}`` and a missing block
# can be told apart from a block of nulls.
FUNDAMENTALS_BODY = T.StructType([T.StructField("instruments", T.ArrayType(
    _struct(["symbol", "assetType", "fundamental"], {"fundamental": TEXT_MAP})))])

# Quotes are keyed by symbol; each value is parsed separately so that an
# odd entry (such as ``errors``) cannot spoil the rest of the payload.
QUOTE_ENTRY = _struct(
    ["symbol", "assetMainType", "assetSubType", "quoteType", "ssid", "realtime", "quote"],
    {"quote": TEXT_MAP})

CANDLES_BODY = T.StructType([
    T.StructField("symbol", S), T.StructField("empty", S),
    T.StructField("previousClose", S), T.StructField("previousCloseDate", S),
    T.StructField("candles", T.ArrayType(
        _struct(["open", "high", "low", "close", "volume", "datetime"]))),
])

_POSITION = T.StructType(
    [T.StructField(k, S) for k, _ in POSITION_FIELD_MAP]
    + [T.StructField("instrument", _struct(["assetType", "symbol", "cusip", "description", "type"]))])

ACCOUNT = T.StructType([
    T.StructField("securitiesAccount", T.StructType([
        T.StructField("accountNumber", S), T.StructField("type", S),
        T.StructField("roundTrips", S), T.StructField("isDayTrader", S),
        T.StructField("isClosingOnlyRestricted", S), T.StructField("pfcbFlag", S),
        T.StructField("positions", T.ArrayType(_POSITION)),
        T.StructField("initialBalances", TEXT_MAP),
        T.StructField("currentBalances", TEXT_MAP),
        T.StructField("projectedBalances", TEXT_MAP),
    ])),
    T.StructField("aggregatedBalance", TEXT_MAP),
])
ACCOUNTS_BODY = T.ArrayType(ACCOUNT)

ACCOUNT_NUMBERS_BODY = T.ArrayType(_struct(["accountNumber", "hashValue"]))

TRANSACTIONS_BODY = T.ArrayType(T.StructType(
    [T.StructField(n, S) for n in ["activityId", "time", "accountNumber", "type", "tradeDate",
                                   "positionId", "orderId", "netAmount"]]
    + [T.StructField("transferItems", T.ArrayType(
        _struct(["symbol", "quantity", "price", "commission", "description"])))]))

_ORDER_LEG = T.StructType(
    [T.StructField(n, S) for n in ["orderLegType", "legId", "instruction", "positionEffect",
                                   "quantity", "quantityType"]]
    + [T.StructField("instrument", _struct(["symbol", "assetType", "instrumentId", "cusip"]))])
_EXECUTION_LEG = _struct(["legId", "price", "quantity", "mismarkedQuantity", "instrumentId", "time"])
_ORDER_ACTIVITY = T.StructType(
    [T.StructField(n, S) for n in ["activityType", "activityId", "executionType", "quantity",
                                   "orderRemainingQuantity"]]
    + [T.StructField("executionLegs", T.ArrayType(_EXECUTION_LEG))])
ORDER_HEADER_FIELDS = [
    "orderId", "accountNumber", "session", "duration", "orderType", "complexOrderStrategyType",
    "quantity", "filledQuantity", "remainingQuantity", "price", "orderStrategyType",
    "cancelable", "editable", "status", "enteredTime", "closeTime",
]
ORDERS_BODY = T.ArrayType(T.StructType(
    [T.StructField(n, S) for n in ORDER_HEADER_FIELDS]
    + [T.StructField("orderLegCollection", T.ArrayType(_ORDER_LEG)),
       T.StructField("orderActivityCollection", T.ArrayType(_ORDER_ACTIVITY))]))

BODY_SCHEMAS: dict[str, T.DataType] = {
    "instruments": INSTRUMENTS_BODY,
    "fundamentals": FUNDAMENTALS_BODY,
    "quotes": TEXT_MAP,
    "candles": CANDLES_BODY,
    "accounts": ACCOUNTS_BODY,
    "account_numbers": ACCOUNT_NUMBERS_BODY,
    "transactions": TRANSACTIONS_BODY,
    "orders": ORDERS_BODY,
}

UNPARSEABLE = "unparseable"


def is_parseable(body: str | Column = "body") -> Column:
    """True when the body is one complete JSON value of any size.

    The body is read as a list entry with another entry behind it, which must be
    the second, and as a list in an object with a field behind it, which must still
    be found.  So several values and trailing text are errors.  Repeated keys are valid.
    Spark's reader also takes single quotes around text, which JSON does not.
    """
    b = F.col(body) if isinstance(body, str) else body
    alone = F.json_array_length(F.concat(F.lit("["), b, F.lit(",1]"))) == 2
    ends = F.get_json_object(F.concat(F.lit('{"body":['), b, F.lit('],"end":1}')), "$.end").isNotNull()
    quoted = b.contains("'") & F.regexp_replace(b, r'"(?:[^"\\]++|\\.)*+"', "").contains("'")
    return F.coalesce(alone & ends & ~quoted, F.lit(False))


def parsed_payloads(landed: DataFrame, dataset: str) -> DataFrame:
    """Parseable landings of one dataset with the body parsed into ``doc``.

    Repeated landings of the same response keep their own ``payload_id``
    and yield their own rows.
    """
    return (landed.where((F.col("dataset") == dataset) & is_parseable("body"))
            .select("payload_id", "fetched_at", "request_params",
                    F.from_json("body", BODY_SCHEMAS[dataset]).alias("doc")))
