"""Candles here are made up for the tests."""

from datetime import datetime
from pathlib import Path

import pytest
from quantlake.operators.bars import ohlcv_bars
from quantlake.operators.candles import first_landing
from quantlake.schemas import PRICE_HISTORY


def candles(spark, rows):
    """Rows of instrument, frequency type, candle time, close and fetch time."""
    names = PRICE_HISTORY.names
    values = [dict(instrument_id=i, frequency_type=k, frequency=1, candle_time=t, open=c, high=c, low=c, close=c, volume=1,
                   fetched_at=f) for i, k, t, c, f in rows]
    return spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], PRICE_HISTORY)


def files(path):
    return {str(p.relative_to(path)): p.stat().st_mtime_ns for p in Path(path).rglob("*.parquet")}


def day(year, n=1):
    return datetime(year, 3, n)


def closes(rows):
    return sorted((r.instrument_id, r.frequency_type, r.candle_time, r.close) for r in rows.collect())


def damage(folder):
    """Overwrite the files of a folder with text made up for the test, so that opening one fails."""
    for f in Path(folder).glob("*.parquet"):
        f.write_bytes(b"made up for the test, not a Parquet file")


def test_first_landings_in_order_are_those_of_the_plain_pick(spark):
    a, b = day(2024, 1), day(2024, 2)
    rows = [(2, 1, a, 5.0, b), (2, 1, a, None, a), (2, 1, a, None, a), (1, 1, b, 1.0, a), (1, 1, a, 2.0, None),
            (1, 1, a, 3.0, b), (3, 1, a, 4.0, None), (None, 1, a, 6.0, a), (None, 1, a, 7.0, b), (1, 1, None, 8.0, a)]
    feed = candles(spark, rows)
    keys = ["candle_time", "instrument_id", "frequency_type", "frequency"]
    got = first_landing(feed, keys, ordered=True)
    assert got.columns == feed.columns and got.collect() == first_landing(feed).orderBy(*keys).collect()
    assert [(r.instrument_id, r.close) for r in got.collect()] == [(1, 8.0), (None, 6.0), (1, 3.0), (2, None), (3, None), (1, 1.0)]
    assert first_landing(feed.limit(0), keys, ordered=True).count() == 0
