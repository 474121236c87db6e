"""Bar rollup jobs: New York daily and hourly OHLCV bars of 1-minute candles."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.functions.time import local_bucket_start, utc_date
from quantlake.operators.bars import ohlcv_bars, reconcile_daily_bars, refresh_bars, refresh_window
from quantlake.operators.candles import current_candles
from quantlake.streaming.candles import BAR_SORT
from quantlake.sources import sinks
from quantlake.plans.common import CURRENT_CANDLES_CTE, bars_sql
from quantlake.sources.tables import read_table

OHLCV_DAILY_SQL = f"WITH {CURRENT_CANDLES_CTE}\n{bars_sql('day')}"
OHLCV_HOURLY_SQL = f"WITH {CURRENT_CANDLES_CTE}\n{bars_sql('hour')}"


def ohlcv_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars per instrument and New York calendar day over the whole history."""
    return ohlcv_bars(read_table(spark, root, "price_history"), "day")


def ohlcv_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly bars per instrument and New York local hour."""
    return ohlcv_bars(read_table(spark, root, "price_history"), "hour")


def daily_bar_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Days on which vendor daily candles and bars of minute candles agree, differ or are missing."""
    return reconcile_daily_bars(read_table(spark, root, "price_history"))


# Stored bar tables are partitioned by the UTC date of the bucket, so a
# refresh rewrites only the dates its window touches.
BAR_PARTITIONS = ["bucket_date"]


def write_bar_table(bars: DataFrame, path: str) -> None:
    """Store bars partitioned by bucket date (replacing any table at ``path``)."""
    sinks.write_table(bars.withColumn("bucket_date", utc_date("bucket_start")), path, "replace",
                      BAR_PARTITIONS, BAR_SORT)


def refresh_bar_table(spark: SparkSession, path: str, candles: DataFrame, grain: str,
                      refreshed_at, end=None, start=None) -> DataFrame:
    """Refresh a stored bar table in place and return it.

    The window comes from the stored bars (latest bucket minus one grain);
    bars recomputed from candles in the window replace stored ones, and
    only the bucket dates the window touches are rewritten.  Rerunning with
    the same inputs leaves the table unchanged.
    """
    stored = spark.read.parquet(path)
    lo, hi = refresh_window(stored.drop(*BAR_PARTITIONS), candles, grain, start=start, end=end,
                            now=refreshed_at)
    if lo is None:
        return stored.drop(*BAR_PARTITIONS)
    lo_date = spark.range(1).select(utc_date(F.lit(lo).cast("timestamp"))).first()[0]
    touched = stored.where(F.col("bucket_date") >= F.lit(lo_date)).drop(*BAR_PARTITIONS)
    new = refresh_bars(touched, candles, grain, lo, hi, refreshed_at)
    sinks.rewrite_partitions(spark, new.withColumn("bucket_date", utc_date("bucket_start")),
                             path, BAR_PARTITIONS, BAR_SORT)
    return spark.read.parquet(path).drop(*BAR_PARTITIONS)


# Clock of the refresh runs.
REFRESH_NOW = datetime(2024, 12, 1, tzinfo=timezone.utc)


def refresh_window_for(spark: SparkSession, root: str, grain: str, start=None, end=None,
                       now=REFRESH_NOW):
    """(start, end) of a refresh of the ``grain`` bars rolled from a data folder's candles.

    The latest bar is the bucket of the latest 1-minute candle, so nothing is rolled up.
    """
    candles = read_table(spark, root, "price_history")
    latest = (candles.where((F.col("frequency_type") == 1) & (F.col("frequency") == 1))
              .agg(F.max("candle_time").alias("t")).select(local_bucket_start("t", grain).alias("bucket_start")))
    return refresh_window(latest, candles, grain, start=start, end=end, now=now)


def refresh_window_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per grain: the refresh window for bars rolled from the whole candle feed.

    Start is the latest stored bucket minus one grain, moved back to its
    local bucket start; end is the run clock.
    """
    rows = [(g, *refresh_window_for(spark, root, g)) for g in ("day", "hour")]
    return spark.createDataFrame(rows, "grain string, window_start timestamp, "
                                       "window_end timestamp")


def refresh_source_rows(spark: SparkSession, root: str, grain: str = "day") -> DataFrame:
    """Current 1-minute candles a ``grain`` refresh reads: ``start <= candle_time < end``.

    The bounds are literals, so the scan skips row groups outside them.
    """
    lo, hi = refresh_window_for(spark, root, grain)
    candles = current_candles(read_table(spark, root, "price_history")
                              .where((F.col("frequency_type") == 1) & (F.col("frequency") == 1)))
    if lo is None:
        return candles.limit(0)
    window = F.col("candle_time") >= F.lit(lo).cast("timestamp")
    if hi is not None:
        window = window & (F.col("candle_time") < F.lit(hi).cast("timestamp"))
    return candles.where(window)
