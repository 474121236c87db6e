"""Snapshot and star-join views over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.functions.text import normalize_asset_type
from quantlake.functions.time import utc_date
from quantlake.operators.candles import current_candles, vendor_daily_candles
from quantlake.operators.joins import broadcast_if_small, latest_per_key
from quantlake.schemas import FREQUENCY_TYPES

DIM_COLUMNS = [
    "instrument_id", "symbol", "asset_type", "cusip", "description", "exchange",
    "asset_main_type", "asset_sub_type", "quote_type", "ssid", "realtime",
    "first_seen_at", "last_seen_at",
]


def dim_instrument(instruments: DataFrame) -> DataFrame:
    """The security master with ``id`` named ``instrument_id``."""
    return instruments.withColumnRenamed("id", "instrument_id").select(*DIM_COLUMNS)


def active_watch_list(watch_list: DataFrame) -> DataFrame:
    """Active watch-list symbols in byte order."""
    return watch_list.where(F.col("is_active")).select("symbol").orderBy("symbol")


def frequency_type_codes(spark) -> DataFrame:
    return spark.createDataFrame(FREQUENCY_TYPES, "frequency_type smallint, frequency_type_code string")


def fact_price_daily(candles: DataFrame, instruments: DataFrame) -> DataFrame:
    """Current vendor daily candles with their instrument and frequency code."""
    spark = candles.sparkSession
    daily = current_candles(vendor_daily_candles(candles))
    dim = broadcast_if_small(instruments.select(
        F.col("id").alias("instrument_id"), "symbol", "asset_type", "description"))
    codes = F.broadcast(frequency_type_codes(spark))
    return (daily.join(dim, "instrument_id").join(codes, "frequency_type")
            .select("instrument_id", "symbol", "asset_type", "description",
                    "frequency_type_code", "frequency", "candle_time",
                    utc_date("candle_time").alias("trade_date"), "open", "high", "low",
                    "close", "volume", "previous_close", "previous_close_time"))


def _with_instrument(latest: DataFrame, instruments: DataFrame) -> DataFrame:
    dim = broadcast_if_small(instruments.select(
        F.col("id").alias("instrument_id"), "symbol", "asset_type"))
    rest = [c for c in latest.columns if c != "instrument_id"]
    return latest.join(dim, "instrument_id", "left").select(
        "instrument_id", "symbol", "asset_type", *rest)


def fact_quote_latest(quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Newest whole quote row per instrument with symbol and asset type."""
    return _with_instrument(latest_per_key(quotes, ["instrument_id"], "as_of_time"), instruments)


def fact_fundamental_latest(fundamentals: DataFrame, instruments: DataFrame) -> DataFrame:
    """Newest whole fundamentals row per instrument with symbol and asset type."""
    return _with_instrument(latest_per_key(fundamentals, ["instrument_id"], "as_of_time"),
                            instruments)


def daily_coverage(candles: DataFrame) -> DataFrame:
    """First and last UTC date of vendor daily candles per instrument."""
    return (vendor_daily_candles(candles)
            .groupBy("instrument_id")
            .agg(F.min("candle_time").alias("_first"), F.max("candle_time").alias("_last"))
            .select("instrument_id", utc_date("_first").alias("available_start"),
                    utc_date("_last").alias("available_end")))


def instrument_coverage(instruments: DataFrame, candles: DataFrame) -> DataFrame:
    """Coverage dates for every instrument; null when it has no daily candles.

    Candles are aggregated to one row per instrument before the join.
    """
    cov = broadcast_if_small(daily_coverage(candles))
    return (instruments.select(F.col("id").alias("instrument_id"), "symbol", "description")
            .join(cov, "instrument_id", "left"))


def fund_constituents(equities: DataFrame, holdings: DataFrame, funds: DataFrame,
                      fund_isins: list[str], exchanges: list[str]) -> DataFrame:
    """Listed equities on the given exchanges held by any of the given funds.

    Semi joins keep the listing bag as it is: repeated listings stay, while
    repeated holdings do not multiply rows.
    """
    fund_ids = funds.where(F.col("isin").isin(fund_isins)).select("fundid")
    held = holdings.join(fund_ids, "fundid", "left_semi").select("isin")
    return (equities.where(F.col("exchangeid").isin(exchanges))
            .join(held, "isin", "left_semi")
            .select("isin", "exchangeid", "symbol"))


def symbol_universe(watch_list: DataFrame, instruments: DataFrame) -> DataFrame:
    """Active watch-list symbols together with every known symbol, distinct and sorted."""
    active = watch_list.where(F.col("is_active")).select("symbol")
    return (active.unionByName(instruments.select("symbol")).where(F.col("symbol").isNotNull())
            .distinct().orderBy("symbol"))


def symbol_universe_fallback(watch_list: DataFrame, instruments: DataFrame) -> DataFrame:
    """Active watch-list symbols, or every known symbol when none is active."""
    active = (watch_list.where(F.col("is_active") & F.col("symbol").isNotNull())
              .select("symbol").distinct())
    chosen = active if not active.isEmpty() else (
        instruments.where(F.col("symbol").isNotNull()).select("symbol").distinct())
    return chosen.orderBy("symbol")


def normalize_asset_types(instruments: DataFrame) -> DataFrame:
    """The master with exchange-traded collective investments recoded to ETF."""
    return instruments.select(
        "id", "symbol", normalize_asset_type("asset_type", "asset_sub_type").alias("asset_type"))
