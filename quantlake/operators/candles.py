"""Operators over the candle feed: versions, repeats, marks and census.

The feed lands the same candle several times.  All "pick one version per
key" operators are hash aggregates with ``max_by``/``min_by`` on primitive
columns, so Spark combines repeats map-side before the one shuffle on the
candle key; a hot instrument spreads over its many candle times.  Only
an ordered result of ``first_landing`` is picked from sorted rows instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.schemas import CANDLE_KEY


def _pick_version(df: DataFrame, keys: list[str], order: str, latest: bool) -> DataFrame:
    pick = F.max_by if latest else F.min_by
    extreme = F.max if latest else F.min
    values = [c for c in df.columns if c not in keys and c != order]
    aggs = [pick(c, order).alias(c) for c in values] + [extreme(order).alias(order)]
    return df.groupBy(*keys).agg(*aggs).select(*df.columns)


def current_candles(candles: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per candle key, the version with the latest ``fetched_at``.

    Rows tied on key and ``fetched_at`` are copies, so any of them is the
    answer; null measures of the winner stay null.
    """
    return _pick_version(candles, keys or CANDLE_KEY, "fetched_at", latest=True)


def first_landing(candles: DataFrame, keys: list[str] | None = None, ordered: bool = False) -> DataFrame:
    """Per candle key, the version with the earliest ``fetched_at``.

    An ``ordered`` result is sorted by ``keys``.  The rows are then shuffled only once, by
    ranges of the keys, and each range is sorted before the pick.  The pick takes whole rows,
    because Spark streams such an aggregate over the sorted rows and holds no table of keys.
    """
    keys = keys or CANDLE_KEY
    if not ordered:
        return _pick_version(candles, keys, "fetched_at", latest=False)
    values = [c for c in candles.columns if c not in keys and c != "fetched_at"]
    first = (candles.repartitionByRange(*keys).groupBy(*keys)
             .agg(F.min("fetched_at").alias("fetched_at"), F.min_by(F.struct(*values), "fetched_at").alias("_first")))
    return first.select(*[F.col(f"_first.{c}").alias(c) if c in values else c for c in candles.columns]).orderBy(*keys)


def first_in_load(rows: DataFrame, keys: list[str] | None = None,
                  order: tuple[str, ...] = ("fetched_at", "payload_id", "position")) -> DataFrame:
    """Per candle key, the first copy of a load in landing, response and element order.

    A response can repeat a candle; the first element wins, as does the
    earliest landing across responses.  One ``min`` over a struct led by the
    order columns keeps it a single map-side-combined aggregate.
    """
    keys = keys or CANDLE_KEY
    values = [c for c in rows.columns if c not in keys and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])).alias("_b")
    return rows.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_b.{c}").alias(c) for c in (*order, *values)]).select(*rows.columns)


def minute_candles(candles: DataFrame, frequency: int | None = 1) -> DataFrame:
    """Minute candles (frequency type 1), optionally of one frequency."""
    cond = F.col("frequency_type") == 1
    if frequency is not None:
        cond = cond & (F.col("frequency") == frequency)
    return candles.where(cond)


def vendor_daily_candles(candles: DataFrame) -> DataFrame:
    """Vendor daily candles (frequency type 2, frequency 1)."""
    return candles.where((F.col("frequency_type") == 2) & (F.col("frequency") == 1))


def high_water_marks(candles: DataFrame, name: str = "latest_candle_time") -> DataFrame:
    """Latest 1-minute candle time per instrument: the mark for incremental loads."""
    return (minute_candles(candles).groupBy("instrument_id")
            .agg(F.max("candle_time").alias(name)))


def candle_census(candles: DataFrame, newest: int = 1000) -> DataFrame:
    """Current candles per candle time over all instruments and frequencies, newest first.

    The limit is the feature: a top-k of candle times, planned as
    ``TakeOrderedAndProject`` over the per-time counts.
    """
    per_key = candles.select(*CANDLE_KEY).distinct()
    return (per_key.groupBy("candle_time").agg(F.count(F.lit(1)).alias("candles"))
            .orderBy(F.col("candle_time").desc()).limit(newest))
