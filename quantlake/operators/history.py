"""Planning and trimming of candle history loads, as table-wide jobs.

Load ranges, request windows and stop rules are computed for every
instrument at once.  Windows are generated with ``sequence`` per instrument
(a handful of rows each), and candles are reduced to one row per
(instrument, window) before any window function runs, so a hot instrument
never puts its candles in one task.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantlake.functions.time import epoch_millis, instant_text, utc_date
from quantlake.operators.candles import (current_candles, first_landing, high_water_marks,
                                         vendor_daily_candles)
from quantlake.operators.joins import broadcast_if_small
from quantlake.schemas import CANDLE_KEY, DAY_PERIODS, MINUTE_FREQUENCIES, PRICE_HISTORY, VALID_FREQUENCIES, VALID_PERIODS, \
    YEAR_PERIODS

# Minute history is requested in windows of ten days less a minute.
FORWARD_WINDOW = timedelta(days=10)
# Backfills walk back in windows of ten whole days and stop after six empty ones.
BACKWARD_WINDOW_DAYS = 10
EMPTY_WINDOWS_TO_STOP = 6
# Daily history is requested in windows of up to 20 years from 2000-01-01.
YEARLY_WINDOW_YEARS = 20
DAILY_HISTORY_START = date(2000, 1, 1)


def _ts(v) -> Column:
    return F.lit(v).cast("timestamp")


def _smallest_at_least(x: Column, choices: list[int]) -> Column:
    """The smallest choice >= x (x <= 0 gives the first); beyond the last, the last."""
    expr = F.lit(choices[-1])
    for c in reversed(choices):
        expr = F.when(x <= c, F.lit(c)).otherwise(expr)
    return expr


def incremental_load_ranges(instruments: DataFrame, candles: DataFrame, requested_start: datetime,
                            requested_end: datetime, now: datetime) -> DataFrame:
    """Per instrument, the minute range still to load after its high-water mark."""
    marks = broadcast_if_small(high_water_marks(candles, "mark"))
    start = F.greatest(_ts(requested_start), F.col("mark"))
    end = F.least(_ts(requested_end), _ts(now))
    return (instruments.select(F.col("id").alias("instrument_id"))
            .join(marks, "instrument_id", "left")
            .select("instrument_id", "mark", start.alias("start_time"), end.alias("end_time"),
                    (start > end).alias("is_current")))


def export_load_ranges(instruments: DataFrame, candles: DataFrame, now: datetime) -> DataFrame:
    """Default load bounds rendered as instants, UTC text, UTC dates and epoch ms."""
    end = now.replace(second=0, microsecond=0)
    default_start = end - FORWARD_WINDOW + timedelta(minutes=1)
    marks = broadcast_if_small(high_water_marks(candles, "mark"))
    b = (instruments.select(F.col("id").alias("instrument_id"))
         .join(marks, "instrument_id", "left")
         .select("instrument_id", F.coalesce("mark", _ts(default_start)).alias("start_time"),
                 _ts(end).alias("end_time")))
    return b.select("instrument_id", "start_time", "end_time",
                    instant_text("start_time").alias("start_text"),
                    instant_text("end_time").alias("end_text"),
                    utc_date("start_time").alias("start_date"), utc_date("end_time").alias("end_date"),
                    epoch_millis("start_time").alias("start_ms"),
                    epoch_millis("end_time").alias("end_ms"))


def forward_load_windows(ranges: DataFrame) -> DataFrame:
    """Request windows of ten days less a minute covering each [start_time, end_time].

    A reversed range gives none (it is filtered before ``sequence``, which
    would throw on it).
    """
    step_us = int(FORWARD_WINDOW.total_seconds() * 1_000_000)
    span_us = F.unix_micros("end_time") - F.unix_micros("start_time")
    w = (ranges.where(F.col("start_time") <= F.col("end_time"))
         .select("instrument_id", "start_time", "end_time",
                 F.explode(F.sequence(F.lit(0), F.floor(span_us / step_us).cast("int")))
                 .alias("window_index")))
    ws = F.timestamp_micros(F.unix_micros("start_time") + F.col("window_index") * step_us)
    w = w.withColumn("window_start", ws).withColumn(
        "window_end", F.least(F.col("window_start") + F.expr("INTERVAL 10 DAYS")
                              - F.expr("INTERVAL 1 MINUTE"), F.col("end_time")))
    days = F.ceil((F.unix_micros("window_end") - F.unix_micros("window_start")) / 86_400_000_000)
    return w.select("instrument_id", F.col("window_index").cast("int"), "window_start",
                    "window_end", _smallest_at_least(days, DAY_PERIODS).cast("int").alias("period"))


def backward_window_index(d: str | Column, end_date: date,
                          days: int = BACKWARD_WINDOW_DAYS) -> Column:
    """Index of the whole-day window going back from ``end_date`` that holds date ``d``."""
    return F.floor(F.datediff(F.lit(end_date), d) / days).cast("int")


def _window_bounds(end_date: date, days: int) -> list[Column]:
    k = F.col("window_index")
    return [F.date_sub(F.lit(end_date), k * days + days - 1).alias("window_start"),
            F.date_sub(F.lit(end_date), k * days).alias("window_end")]


def backward_load_windows(candles: DataFrame, end_date: date, days: int = BACKWARD_WINDOW_DAYS,
                          extra: int = EMPTY_WINDOWS_TO_STOP) -> DataFrame:
    """Windows 0 .. (window of the oldest minute candle) + ``extra`` per instrument."""
    oldest = (candles.where(F.col("frequency_type") == 1).groupBy("instrument_id")
              .agg(F.min("candle_time").alias("_oldest")))
    last = backward_window_index(utc_date("_oldest"), end_date, days) + extra
    return (oldest.where(last >= 0)
            .select("instrument_id", F.explode(F.sequence(F.lit(0), last)).alias("window_index"))
            .select("instrument_id", F.col("window_index").cast("int"),
                    *_window_bounds(end_date, days)))


def yearly_load_windows(instruments: DataFrame, candles: DataFrame, default_end: date,
                        start: date = DAILY_HISTORY_START,
                        years: int = YEARLY_WINDOW_YEARS) -> DataFrame:
    """Windows of up to ``years`` years from ``start`` to each instrument's latest daily candle."""
    latest = broadcast_if_small(
        candles.where(F.col("frequency_type") == 2).groupBy("instrument_id")
        .agg(utc_date(F.max("candle_time")).alias("_last")))
    r = (instruments.select(F.col("id").alias("instrument_id"))
         .join(latest, "instrument_id", "left")
         .select("instrument_id", F.lit(start).alias("_start"),
                 F.coalesce("_last", F.lit(default_end)).alias("_end"))
         .where(F.col("_start") <= F.col("_end")))
    w = r.select("instrument_id", "_end", F.posexplode(
        F.sequence("_start", "_end", F.expr(f"INTERVAL {years} YEARS")))
        .alias("window_index", "window_start"))
    we = F.least(F.date_sub(F.add_months("window_start", 12 * years), 1), F.col("_end"))
    w = w.withColumn("window_end", we)
    touched = F.year("window_end") - F.year("window_start") + 1
    return w.select("instrument_id", F.col("window_index").cast("int"), "window_start",
                    "window_end", _smallest_at_least(touched, YEAR_PERIODS).cast("int")
                    .alias("period"))


def finest_available_frequency(candles: DataFrame, end_date: date,
                               days: int = BACKWARD_WINDOW_DAYS) -> DataFrame:
    """Per instrument and backward window, the finest minute frequency with candles."""
    k = backward_window_index(utc_date("candle_time"), end_date, days)
    per_freq = (candles.where((F.col("frequency_type") == 1)
                              & F.col("frequency").isin(*MINUTE_FREQUENCIES))
                .select("instrument_id", k.alias("window_index"), "frequency", "candle_time")
                .where(F.col("window_index") >= 0)
                .groupBy("instrument_id", "window_index", "frequency")
                .agg(F.count_distinct("candle_time").alias("candles")))
    best = per_freq.groupBy("instrument_id", "window_index").agg(
        F.min("frequency").alias("frequency"),
        F.min_by("candles", "frequency").alias("candles"))
    return best.select("instrument_id", "window_index", *_window_bounds(end_date, days),
                       F.col("frequency").cast("smallint"), F.col("candles").cast("bigint"))


def empty_streak_cutoff(candles: DataFrame, end_date: date, days: int = BACKWARD_WINDOW_DAYS,
                        streak: int = EMPTY_WINDOWS_TO_STOP) -> DataFrame:
    """Where a backward walk stops: the first window ending a run of ``streak`` empty ones.

    Current minute candles are counted per (instrument, window) first; the
    run is a sliding ``sum`` over at most a few dozen windows per instrument.
    """
    minute = current_candles(candles.where(F.col("frequency_type") == 1)
                             .select("instrument_id", "frequency_type", "frequency",
                                     "candle_time", "fetched_at"))
    counts = (minute.select("instrument_id", backward_window_index(
        utc_date("candle_time"), end_date, days).alias("window_index"))
        .where(F.col("window_index") >= 0)
        .groupBy("instrument_id", "window_index").agg(F.count(F.lit(1)).alias("_n")))
    windows = backward_load_windows(candles, end_date, days, streak).select(
        "instrument_id", "window_index")
    w = windows.join(counts, ["instrument_id", "window_index"], "left").withColumn(
        "_empty", F.col("_n").isNull().cast("int"))
    run = Window.partitionBy("instrument_id").orderBy("window_index").rowsBetween(
        1 - streak, Window.currentRow)
    w = w.withColumn("_run", F.sum("_empty").over(run))
    stops = (w.where(F.col("_run") == streak).groupBy("instrument_id")
             .agg(F.min("window_index").alias("stop_index")))
    return (w.join(stops, "instrument_id").where(F.col("window_index") <= F.col("stop_index"))
            .groupBy("instrument_id", "stop_index")
            .agg(F.count_if(F.col("_n").isNotNull()).cast("int").alias("windows_with_data"),
                 F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("candles"))
            .select("instrument_id", F.col("stop_index").cast("int"), "windows_with_data",
                    "candles"))


CLIP_COLUMNS = ["instrument_id", "candle_time", "open", "high", "low", "close", "volume",
                "fetched_at"]


def clip_candles_to_instants(candidates: DataFrame, bounds: DataFrame) -> DataFrame:
    """Candles inside per-instrument bounds, first landing per candle time.

    ``bounds`` has ``instrument_id, lower, upper, include_lower``: a first
    request window excludes its lower bound, later ones include it.
    """
    b = broadcast_if_small(bounds)
    lower_ok = F.when(F.col("include_lower"), F.col("candle_time") >= F.col("lower")).otherwise(
        F.col("candle_time") > F.col("lower"))
    kept = (candidates.join(b, "instrument_id")
            .where(lower_ok & (F.col("candle_time") <= F.col("upper")))
            .select(*CLIP_COLUMNS))
    return first_landing(kept, ["instrument_id", "candle_time"]).orderBy(
        "instrument_id", "candle_time")


def clip_candles_to_dates(candles: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Minute candles in the inclusive UTC date range, first landing per candle."""
    lo = datetime(start_date.year, start_date.month, start_date.day)
    hi = datetime(end_date.year, end_date.month, end_date.day) + timedelta(days=1)
    kept = candles.where((F.col("frequency_type") == 1)
                         & (F.col("candle_time") >= _ts(lo)) & (F.col("candle_time") < _ts(hi)))
    cols = ["instrument_id", "frequency", "candle_time", "open", "high", "low", "close",
            "volume", "fetched_at"]
    return first_landing(kept.select(*cols), ["instrument_id", "frequency", "candle_time"])


def covered_daily_rows(candles: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Daily candles in range whose instrument has any minute candle that UTC date.

    The minute side is reduced to distinct (instrument, date) pairs before the
    semi join.
    """
    in_range = utc_date("candle_time").between(F.lit(start_date), F.lit(end_date))
    days = (candles.where((F.col("frequency_type") == 1) & in_range)
            .select("instrument_id", utc_date("candle_time").alias("_d")).distinct())
    return (candles.where((F.col("frequency_type") == 2) & in_range)
            .withColumn("_d", utc_date("candle_time"))
            .join(days, ["instrument_id", "_d"], "left_semi").drop("_d"))


def prune_covered_daily(candles: DataFrame, start_date: date, end_date: date
                        ) -> tuple[DataFrame, DataFrame]:
    """(candles without covered daily rows, one count row per removed candle)."""
    removed = covered_daily_rows(candles, start_date, end_date)
    report = removed.groupBy("instrument_id", "candle_time").agg(
        F.count(F.lit(1)).alias("removed_rows"))
    keys = report.select("instrument_id", "candle_time").withColumn("frequency_type",
                                                                    F.lit(2).cast("smallint"))
    pruned = candles.join(keys, ["instrument_id", "frequency_type", "candle_time"], "left_anti")
    return pruned, report


REASONS = ["bad_period_type", "bad_period", "bad_frequency_type", "bad_frequency",
           "minute_needs_day"]


def _valid_pair(kind: Column, value: Column, table: dict[str, list[str]]) -> Column:
    ok = F.lit(False)
    for k, values in table.items():
        ok = ok | ((kind == k) & value.isin(*values))
    return F.coalesce(ok, F.lit(False))


def validate_history_requests(requests: DataFrame) -> DataFrame:
    """Each price-history request with ``valid`` and the first failing check."""
    pt, p = F.col("period_type"), F.col("period")
    ft, f = F.col("frequency_type"), F.col("frequency")
    checks = [
        ("bad_period_type", F.coalesce(pt.isin(*VALID_PERIODS), F.lit(False))),
        ("bad_period", _valid_pair(pt, p, VALID_PERIODS)),
        ("bad_frequency_type", F.coalesce(ft.isin(*VALID_FREQUENCIES), F.lit(False))),
        ("bad_frequency", _valid_pair(ft, f, VALID_FREQUENCIES)),
        ("minute_needs_day", F.coalesce((ft != "minute") | (pt == "day"), F.lit(False))),
    ]
    reason = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        reason = F.when(~ok, F.lit(name)).otherwise(reason)
    return requests.select(*requests.columns, reason.isNull().alias("valid"),
                           reason.alias("reason"))


def load_summary(candle_payloads: DataFrame) -> DataFrame:
    """Per request frequency (and in total): symbols, rows, oldest candle, empty responses.

    ``candle_payloads`` has one row per parsed candle response with
    ``frequency_type, frequency, requested_symbol, symbol, candle_rows,
    oldest_candle``.
    """
    loaded = F.when(F.col("candle_rows") > 0, F.col("symbol"))
    aggs = [F.count_distinct("requested_symbol").alias("requested_symbols"),
            F.count_distinct(loaded).alias("loaded_symbols"),
            F.coalesce(F.sum("candle_rows"), F.lit(0)).cast("bigint").alias("candle_rows"),
            F.min("oldest_candle").alias("oldest_candle"),
            F.count_if(F.col("candle_rows") == 0).alias("empty_responses")]
    per = candle_payloads.groupBy("frequency_type", "frequency").agg(*aggs)
    total = candle_payloads.agg(*aggs).select(F.lit(None).cast("string").alias("frequency_type"),
                                              F.lit(None).cast("string").alias("frequency"), "*")
    return per.unionByName(total).select(
        "frequency_type", "frequency", *[F.col(c).cast("bigint") if c != "oldest_candle"
                                         else F.col(c) for c in
                                         ["requested_symbols", "loaded_symbols", "candle_rows",
                                          "oldest_candle", "empty_responses"]])


def daily_history_gaps(candles: DataFrame) -> DataFrame:
    """Runs of trading days on which an instrument lacks a daily candle.

    A trading day is one with a daily candle of any instrument.  Days are numbered, so
    a gap is a jump between successive numbers; there is one row per calendar day to
    number and to broadcast, however large the feed.
    """
    held = vendor_daily_candles(candles).select("instrument_id", utc_date("candle_time").alias("day")).distinct()
    days = held.select("day").distinct().select("day", F.row_number().over(Window.orderBy("day")).alias("n"))
    w = Window.partitionBy("instrument_id").orderBy("n")
    jumps = (held.join(F.broadcast(days), "day").select("instrument_id", "n", F.lag("n").over(w).alias("before"))
             .where("n > before + 1"))
    first = days.select(F.col("day").alias("gap_start"), (F.col("n") - 1).alias("before"))
    last = days.select(F.col("day").alias("gap_end"), (F.col("n") + 1).alias("n"))
    return (jumps.join(F.broadcast(first), "before").join(F.broadcast(last), "n")
            .select("instrument_id", "gap_start", "gap_end", (F.col("n") - F.col("before") - 1).alias("missing_days")))


def universe_load_report(universe: DataFrame, instruments: DataFrame, marks: DataFrame, landed_candles: DataFrame,
                         start: datetime, end: datetime) -> DataFrame:
    """What a minute-candle update from ``start`` to ``end`` finds for every symbol of the universe.

    An instrument is loaded after its high-water mark.  A symbol without an
    instrument is reported as unknown.
    """
    start, end = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    rows = (universe.join(instruments.select("symbol", F.col("id").alias("instrument_id")), "symbol", "left")
            .join(marks, "instrument_id", "left")
            .withColumn("load_from", F.when(F.col("instrument_id").isNotNull(),
                                            F.greatest(start, "latest_candle_time"))))
    landed = (landed_candles.where("frequency_type_code = 'minute' AND frequency = 1")
              .select("symbol", "candle_time").where(F.col("candle_time") <= end).distinct())
    found = (rows.join(landed, "symbol").where(F.col("candle_time") > F.col("load_from"))
             .groupBy("instrument_id").agg(F.count("*").alias("new_candles")))
    new = F.coalesce("new_candles", F.lit(0))
    status = (F.when(F.col("instrument_id").isNull(), "unknown").when(F.col("load_from") > end, "current")
              .when(new > 0, "loaded").otherwise("empty"))
    return rows.join(found, "instrument_id", "left").select(
        "symbol", "instrument_id", "load_from", new.alias("new_candles"), status.alias("status"))


def missing_candles(candles: DataFrame, store: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Landed candles of these UTC dates, both included, whose key the store lacks.

    It doesn't matter where an instrument's latest stored candle lies, so gaps behind it
    are found too.  Of a key landed repeatedly the latest landing counts, within it the
    first position.
    """
    inside = utc_date("candle_time").between(F.lit(start_date), F.lit(end_date))
    place = F.struct("fetched_at", "payload_id", -F.col("position"))
    columns = [c for c in PRICE_HISTORY.names if c not in CANDLE_KEY]
    landed = (candles.where(inside & F.col("frequency").isNotNull())
              .groupBy(*CANDLE_KEY).agg(F.max_by(F.struct(*columns), place).alias("_c"))
              .select(*CANDLE_KEY, "_c.*"))
    return landed.join(store.where(inside).select(*CANDLE_KEY), CANDLE_KEY, "left_anti")
