"""View and lookup jobs: dimension, latest snapshots, coverage, universes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantlake.operators import candles as C
from quantlake.operators import views as V
from quantlake.plans.common import CURRENT_CANDLES_CTE
from quantlake.schemas import FUNDAMENTAL_FIELDS, QUOTE_FIELDS
from quantlake.sources.tables import read_table

# Parameters of the fund-constituent screen.
FUND_ISINS = ["XS0000FNDA11", "XS0000FNDB22", "XS0000FNDC33"]
FUND_EXCHANGES = ["NAS", "NYS"]


def _t(spark, root, name):
    return read_table(spark, root, name)


def dim_instrument(spark: SparkSession, root: str) -> DataFrame:
    """Instrument dimension: the master with id named instrument_id."""
    return V.dim_instrument(_t(spark, root, "instrument_master"))


DIM_INSTRUMENT_SQL = """
SELECT id AS instrument_id, symbol, asset_type, cusip, description, exchange, asset_main_type,
       asset_sub_type, quote_type, ssid, realtime, first_seen_at, last_seen_at
FROM instrument_master"""


def active_watch_list(spark: SparkSession, root: str) -> DataFrame:
    """Active watch-list symbols, sorted."""
    return V.active_watch_list(_t(spark, root, "watch_list"))


ACTIVE_WATCH_LIST_SQL = "SELECT symbol FROM watch_list WHERE is_active ORDER BY symbol"


def fact_price_daily(spark: SparkSession, root: str) -> DataFrame:
    """Current vendor daily candles with instrument attributes and frequency code."""
    return V.fact_price_daily(_t(spark, root, "price_history"), _t(spark, root, "instrument_master"))


FACT_PRICE_DAILY_SQL = f"""
WITH {CURRENT_CANDLES_CTE}
SELECT c.instrument_id, i.symbol, i.asset_type, i.description, 'daily' AS frequency_type_code,
       c.frequency, c.candle_time, CAST(timezone('UTC', c.candle_time) AS DATE) AS trade_date,
       c.open, c.high, c.low, c.close, c.volume, c.previous_close, c.previous_close_time
FROM current_candles c JOIN instrument_master i ON i.id = c.instrument_id
WHERE c.frequency_type = 2 AND c.frequency = 1"""


def fact_quote_latest(spark: SparkSession, root: str) -> DataFrame:
    """Newest whole quote row per instrument."""
    return V.fact_quote_latest(_t(spark, root, "quote_history"), _t(spark, root, "instrument_master"))


def _latest_sql(table: str, fields: list[tuple[str, str]]) -> str:
    cols = ", ".join(f"q.{n}" for n, _ in fields)
    return f"""
WITH latest AS (
    SELECT * FROM {table}
    QUALIFY row_number() OVER (PARTITION BY instrument_id ORDER BY as_of_time DESC) = 1
)
SELECT q.instrument_id, i.symbol, i.asset_type, q.as_of_time, {cols}
FROM latest q LEFT JOIN instrument_master i ON i.id = q.instrument_id"""


FACT_QUOTE_LATEST_SQL = _latest_sql("quote_history", QUOTE_FIELDS)


def fact_fundamental_latest(spark: SparkSession, root: str) -> DataFrame:
    """Newest whole fundamentals row per instrument."""
    return V.fact_fundamental_latest(_t(spark, root, "fundamental_history"),
                                     _t(spark, root, "instrument_master"))


FACT_FUNDAMENTAL_LATEST_SQL = _latest_sql("fundamental_history", FUNDAMENTAL_FIELDS)


def instrument_coverage(spark: SparkSession, root: str) -> DataFrame:
    """First and last vendor daily date for every instrument."""
    return V.instrument_coverage(_t(spark, root, "instrument_master"),
                                 _t(spark, root, "price_history"))


INSTRUMENT_COVERAGE_SQL = """
SELECT i.id AS instrument_id, i.symbol, i.description,
       CAST(timezone('UTC', min(p.candle_time)) AS DATE) AS available_start,
       CAST(timezone('UTC', max(p.candle_time)) AS DATE) AS available_end
FROM instrument_master i
LEFT JOIN price_history p ON p.instrument_id = i.id AND p.frequency_type = 2 AND p.frequency = 1
GROUP BY i.id, i.symbol, i.description"""


def fund_constituents(spark: SparkSession, root: str) -> DataFrame:
    """Equities listed on NAS or NYS held by any of the three screened funds."""
    return V.fund_constituents(_t(spark, root, "equity_listings"), _t(spark, root, "fund_holdings"),
                               _t(spark, root, "fund_listings"), FUND_ISINS, FUND_EXCHANGES)


FUND_CONSTITUENTS_SQL = """
SELECT isin, exchangeid, symbol FROM equity_listings
WHERE exchangeid IN ('NAS', 'NYS')
  AND isin IN (SELECT isin FROM fund_holdings WHERE fundid IN (
      SELECT fundid FROM fund_listings
      WHERE isin IN ('XS0000FNDA11', 'XS0000FNDB22', 'XS0000FNDC33')))"""


def symbol_universe(spark: SparkSession, root: str) -> DataFrame:
    """Symbols to update: active watch list plus every known symbol."""
    return V.symbol_universe(_t(spark, root, "watch_list"), _t(spark, root, "instrument_master"))


SYMBOL_UNIVERSE_SQL = """
SELECT symbol FROM (
    SELECT symbol FROM watch_list WHERE is_active
    UNION SELECT symbol FROM instrument_master) u
WHERE symbol IS NOT NULL ORDER BY symbol"""


def symbol_universe_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Symbols to backfill: active watch list, else every known symbol."""
    return V.symbol_universe_fallback(_t(spark, root, "watch_list"),
                                      _t(spark, root, "instrument_master"))


SYMBOL_UNIVERSE_FALLBACK_SQL = """
SELECT DISTINCT symbol FROM watch_list WHERE is_active AND symbol IS NOT NULL
UNION
SELECT DISTINCT symbol FROM instrument_master
WHERE symbol IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM watch_list WHERE is_active AND symbol IS NOT NULL)
ORDER BY symbol"""


def normalize_asset_types(spark: SparkSession, root: str) -> DataFrame:
    """The master with exchange-traded collective investments recoded to ETF."""
    return V.normalize_asset_types(_t(spark, root, "instrument_master"))


NORMALIZE_ASSET_TYPES_SQL = """
SELECT id, symbol,
       CASE WHEN asset_type = 'COLLECTIVE_INVESTMENT' AND asset_sub_type = 'EXCHANGE_TRADED_FUND'
            THEN 'ETF' ELSE asset_type END AS asset_type
FROM instrument_master"""


def minute_high_water_marks(spark: SparkSession, root: str) -> DataFrame:
    """Latest 1-minute candle time per instrument."""
    return C.high_water_marks(_t(spark, root, "price_history"))


MINUTE_HIGH_WATER_MARKS_SQL = """
SELECT instrument_id, max(candle_time) AS latest_candle_time
FROM price_history WHERE frequency_type = 1 AND frequency = 1 GROUP BY instrument_id"""


def dedupe_candles(spark: SparkSession, root: str) -> DataFrame:
    """First landing of every candle, ordered by candle time then key."""
    return C.first_landing(_t(spark, root, "price_history"),
                           ["candle_time", "instrument_id", "frequency_type", "frequency"], ordered=True)


DEDUPE_CANDLES_SQL = """
SELECT * FROM price_history
QUALIFY row_number() OVER (
    PARTITION BY instrument_id, frequency_type, frequency, candle_time ORDER BY fetched_at) = 1
ORDER BY candle_time, instrument_id, frequency_type, frequency"""


def candle_census(spark: SparkSession, root: str) -> DataFrame:
    """Current candles per candle time for the newest 1,000 candle times."""
    return C.candle_census(_t(spark, root, "price_history"))


CANDLE_CENSUS_SQL = """
SELECT candle_time, count(*) AS candles FROM (
    SELECT DISTINCT instrument_id, frequency_type, frequency, candle_time FROM price_history) k
GROUP BY candle_time ORDER BY candle_time DESC LIMIT 1000"""
