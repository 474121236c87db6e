"""OHLCV bars in local calendar buckets, batch and incremental.

A bar is one aggregate per (instrument, local bucket).  The current version
of each candle is chosen inside the same hash partitioning as the bar, so a
rollup costs one shuffle: rows are clustered by (instrument, bucket), the
version pick groups by (instrument, bucket, candle time) and the bar groups
by (instrument, bucket) without moving data again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantlake.functions.time import NEW_YORK, local_bucket_start, utc_date
from quantlake.operators.candles import current_candles, vendor_daily_candles
from quantlake.schemas import BAR_COLUMNS
from quantlake.session import checkpoint_root

_MEASURES = ["open", "high", "low", "close", "volume", "previous_close", "previous_close_time"]


def bar_aggregates() -> list[Column]:
    """Bar columns from one row per candle time within a bucket."""
    return [
        F.min_by("open", "candle_time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "candle_time").alias("close"),
        F.avg("close").alias("avg_price"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.max_by("previous_close", "candle_time").alias("previous_close"),
        F.max_by("previous_close_time", "candle_time").alias("previous_close_time"),
        F.count(F.lit(1)).cast("int").alias("source_candle_count"),
        F.min("candle_time").alias("source_min_candle_time"),
        F.max("candle_time").alias("source_max_candle_time"),
    ]


def ohlcv_bars(candles: DataFrame, grain: str, zone: str = NEW_YORK,
               frequency_type: int = 1, frequency: int = 1) -> DataFrame:
    """Bars per instrument and local ``grain`` ('hour' or 'day') bucket.

    ``candles`` is the raw feed (any number of versions per candle).  Only
    candles of the given frequency type and frequency count; the latest
    landing of each candle is the one used.  No trading-session filter
    applies.
    """
    rows = (candles
            .where((F.col("frequency_type") == frequency_type) & (F.col("frequency") == frequency))
            .select("instrument_id", "candle_time", "fetched_at", *_MEASURES)
            .withColumn("bucket_start", local_bucket_start("candle_time", grain, zone))
            .repartition("instrument_id", "bucket_start"))
    current = (rows.groupBy("instrument_id", "bucket_start", "candle_time")
               .agg(*[F.max_by(c, "fetched_at").alias(c) for c in _MEASURES]))
    return (current.groupBy("instrument_id", "bucket_start").agg(*bar_aggregates())
            .select(*BAR_COLUMNS))


_GRAIN_INTERVAL = {"day": "INTERVAL 1 DAY", "hour": "INTERVAL 1 HOUR"}


def refresh_window(stored: DataFrame, candles: DataFrame, grain: str, zone: str = NEW_YORK,
                   start=None, end=None, now=None):
    """(start, end) instants of an incremental refresh.

    Start is the explicit value, else the latest stored bucket over the
    whole table minus one grain, else the earliest 1-minute candle; it is
    then moved back to the start of its local bucket.  End is the explicit
    value, else ``now``.  Both come back as scalars so that the candle scan
    gets literal bounds and Parquet row groups outside them are skipped.
    """
    if start is None:
        row = stored.agg((F.max("bucket_start") - F.expr(_GRAIN_INTERVAL[grain])).alias("s")).first()
        start = row["s"] if row else None
    if start is None:
        start = (candles.where((F.col("frequency_type") == 1) & (F.col("frequency") == 1))
                 .agg(F.min("candle_time")).first()[0])
    if end is None:
        end = now
    if start is None:
        return None, end
    spark = candles.sparkSession
    bucket = spark.range(1).select(local_bucket_start(F.lit(start).cast("timestamp"), grain, zone)
                                   .alias("b")).first()["b"]
    return bucket, end


def refresh_bars(stored: DataFrame, candles: DataFrame, grain: str, start, end,
                 refreshed_at, zone: str = NEW_YORK) -> DataFrame:
    """Recompute the bars of candles in ``[start, end)`` and replace them in ``stored``.

    Stored bars not recomputed stay unchanged, so a rerun with the same
    inputs gives the same table.  Candles older than ``start`` are never
    read, even if they landed late.
    """
    if start is None:
        return stored
    checkpoint_root(candles.sparkSession)
    window = (F.col("candle_time") >= F.lit(start).cast("timestamp"))
    if end is not None:
        window = window & (F.col("candle_time") < F.lit(end).cast("timestamp"))
    fresh = (ohlcv_bars(candles.where(window), grain, zone)
             .withColumn("refreshed_at", F.lit(refreshed_at).cast("timestamp")).checkpoint())
    kept = stored.join(fresh.select("instrument_id", "bucket_start"),
                       ["instrument_id", "bucket_start"], "left_anti")
    return kept.unionByName(fresh.select(*stored.columns))


def reconcile_daily_bars(candles: DataFrame) -> DataFrame:
    """Vendor daily candles beside daily bars rolled from minute candles, and whether they agree."""
    measures = ["open", "high", "low", "close", "volume"]
    key = ["instrument_id", "trade_date"]
    vendor = (current_candles(vendor_daily_candles(candles)).withColumn("trade_date", utc_date("candle_time"))
              .groupBy(*key).agg(*[F.max_by(c, "candle_time").alias(f"vendor_{c}") for c in measures]))
    minute = ohlcv_bars(candles, "day").select(
        "instrument_id", utc_date(F.from_utc_timestamp("bucket_start", NEW_YORK)).alias("trade_date"),
        *[F.col(c).alias(f"minute_{c}") for c in measures])
    both = (vendor.withColumn("in_vendor", F.lit(True))
            .join(minute.withColumn("in_minute", F.lit(True)), key, "full"))
    agree = F.lit(True)
    for c in measures:
        agree = agree & F.col(f"vendor_{c}").eqNullSafe(F.col(f"minute_{c}"))
    status = (F.when(F.col("in_minute").isNull(), "vendor_only").when(F.col("in_vendor").isNull(), "minute_only")
              .when(agree, "equal").otherwise("different"))
    return both.select(*key, status.alias("status"), *[f"{side}_{c}" for side in ("vendor", "minute") for c in measures])
