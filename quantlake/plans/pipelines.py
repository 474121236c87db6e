"""Scheduled loads: market update, account snapshot, daily and minute history backfills.

Each pipeline reads landed vendor responses, keeps the dimensions current,
appends snapshot facts and merges candles into a partitioned candle store,
then returns a load summary (one row per dataset).  Table paths are
parameters; the ``(spark, root)`` entry points run against working copies
of a data folder's tables in a new folder under the shared checkpoint
folder, so the stored tables are never modified.  Given the output folder of
an earlier run, they go on from its tables.  The market update and the account
load then read only landing files that have come since, so a rerun adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.functions.text import normalize_asset_type
from quantlake.functions.time import utc_date
from quantlake.operators import dimension as D
from quantlake.operators import history as H
from quantlake.operators import ingest as I
from quantlake.operators import tables as W
from quantlake.operators.joins import broadcast_if_small
from quantlake.operators.candles import first_in_load, high_water_marks
from quantlake.operators.views import symbol_universe_fallback
from quantlake.plans.accounts import load_accounts
from quantlake.plans.ingest import store_rejects
from quantlake.schemas import (BALANCE_BLOCKS, BALANCE_FIELD_MAP, CANDLE_KEY, FUNDAMENTAL_HISTORY,
                               INSTRUMENT, POSITION_FIELD_MAP, PRICE_HISTORY,
                               QUOTE_HISTORY)
from quantlake.session import work_path
from quantlake.sources import sinks
from quantlake.sources.tables import read_table, table_path
from quantlake.streaming.candles import (CANDLE_PARTITIONS, CANDLE_SORT, candle_period,
                                         read_store, reload_candles, upsert_candles)
from quantlake.streaming.landings import load_new_landings

UTC = timezone.utc
# Clock of the scheduled runs.
RUN_TIME = datetime(2024, 12, 1, tzinfo=UTC)
BACKFILL_END = date(2024, 11, 29)

SUMMARY_SCHEMA = "dataset string, rows bigint"
MARKET_COUNTS = ["instruments_new", "instruments_in_feed", "fundamentals_appended", "quotes_appended",
                 "minute_candles_upserted", "instruments_with_new_candles"]
ACCOUNT_COUNTS = ["accounts", "instruments_new", "positions_appended", "positions_rejected",
                  "balance_rows_appended", "aggregated_balances_appended"]


def _summary(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], SUMMARY_SCHEMA)


def seed_candle_store(candles: DataFrame, path: str) -> None:
    """Write candles as a store partitioned like the streaming candle store."""
    sinks.write_table(candles.select(*PRICE_HISTORY.names).withColumn("candle_period",
                                                                      candle_period()),
                      path, "replace", CANDLE_PARTITIONS, CANDLE_SORT)


def _working_copies(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Paths of the master and the candle store below ``out``, copied there unless an earlier run did."""
    paths = {"instrument_master": f"{out}/instrument_master", "price_history": f"{out}/price_history"}
    if not sinks.path_exists(spark, f"{paths['instrument_master']}/_SUCCESS"):
        sinks.write_table(read_table(spark, root, "instrument_master"), paths["instrument_master"],
                          "replace")
    if not sinks.path_exists(spark, f"{paths['price_history']}/_SUCCESS"):
        seed_candle_store(read_table(spark, root, "price_history"), paths["price_history"])
    return paths


def _current_master(spark: SparkSession, master_path: str, out: str) -> DataFrame:
    """The security master as the last load into ``out`` left it, else the given one."""
    newer = f"{out}/instrument_master_new"
    return spark.read.parquet(newer if sinks.path_exists(spark, newer) else master_path)


def _append(rows: DataFrame, path: str, load: int | None = None) -> int:
    """Append rows computed once and return their number.

    The rows of a numbered load have a partition of their own, which a repeated load replaces.
    """
    rows = rows.checkpoint(eager=True)
    if load is None:
        sinks.write_table(rows, path, "append")
    else:
        sinks.write_table(rows, f"{path}/load={load}", "replace")
    return rows.count()


def _load_once(spark: SparkSession, root: str, out: str, counts: list[str],
               run: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """Run a load over the landing files new since the last run into ``out``; its summary, 0 without any."""
    total = dict.fromkeys(counts, 0)

    def load(landed: DataFrame, number: int) -> None:
        landed = landed.checkpoint(eager=True)
        for name, rows in run(landed, number).collect():
            # accounts are counted over the whole table, all else for each load
            total[name] = rows if name == "accounts" else total[name] + rows

    load_new_landings(spark, table_path(root, "landed_payloads"), f"{out}/landings_loaded", load)
    return _summary(spark, total)


# ----------------------------------------------------------- market update

def run_market_update(spark: SparkSession, landed: DataFrame, master_path: str, store_path: str,
                      out: str, now: datetime = RUN_TIME, start: datetime | None = None,
                      symbols: list[str] | None = None, load: int | None = None) -> DataFrame:
    """Refresh instruments, append fundamentals and quotes, upsert new minute candles.

    1. Instrument payloads upsert the dimension (new keys get new ids; only
       cusip, description, exchange and last-seen change on known ones).
    2. Quote attributes enrich every asset type with that symbol.
    3. Fundamentals resolve by (symbol, asset type), quotes by symbol, and
       both are appended.
    4. Minute candles newer than each instrument's high-water mark and not
       after ``now`` are deduplicated (first landing wins within the load)
       and merged into the candle store (latest landing wins across loads).
       Marks are read only from store partitions on or after the load's
       first candle date.

    ``start`` leaves out candles up to that time, ``symbols`` everything of other
    symbols.  ``load`` numbers the load, so that a repeated one appends nothing twice.
    """
    def asked(rows: DataFrame) -> DataFrame:
        return rows if symbols is None else rows.where(F.col("symbol").isin(symbols))

    before = _current_master(spark, master_path, out)
    feed = D.latest_rows(asked(I.ingest_instruments(landed)), D.INSTRUMENT_KEY,
                         ["last_seen_at", "payload_id", "position"])
    supplied = ["cusip", "description", "exchange", "first_seen_at", "last_seen_at"]
    master = D.upsert_dimension(before, feed, D.INSTRUMENT_KEY, supplied)
    attrs = D.latest_rows(asked(I.ingest_quote_attributes(landed)), ["symbol"],
                          ["last_seen_at", "payload_id"])
    master = D.enrich_by_symbol(master, attrs, ["asset_main_type", "asset_sub_type", "quote_type",
                                                "ssid", "realtime", "last_seen_at"])
    master = W.conform_to_table(master, INSTRUMENT).checkpoint(eager=True)

    fundamentals = W.conform_to_table(D.resolve_by_key(asked(I.ingest_fundamentals(landed)), master),
                                      FUNDAMENTAL_HISTORY)
    quotes = W.conform_to_table(D.resolve_by_symbol(asked(I.ingest_quotes(landed)), master),
                                QUOTE_HISTORY)
    n_fundamentals = _append(fundamentals, f"{out}/fundamental_history", load)
    n_quotes = _append(quotes, f"{out}/quote_history", load)

    minute = D.coded_candles(asked(I.ingest_candles(landed)).where(
        F.col("frequency_type_code") == "minute"), master)
    if start is not None:
        minute = minute.where(F.col("candle_time") > F.lit(start).cast("timestamp"))
    # Only marks at or after the load's earliest candle can reject one of
    # its candles, so the store is read from that date's partition on.
    first_day = minute.agg(F.min(utc_date("candle_time"))).first()[0]
    stored = read_store(spark, store_path).where(F.col("frequency_type") == 1)
    if first_day is not None:
        stored = stored.where(F.col("candle_period") >= F.lit(first_day))
    marks = high_water_marks(stored, "_mark")
    fresh = (minute.join(marks, "instrument_id", "left")
             .where((F.col("_mark").isNull() | (F.col("candle_time") > F.col("_mark")))
                    & (F.col("candle_time") <= F.lit(now).cast("timestamp"))))
    fresh = W.conform_to_table(first_in_load(fresh), PRICE_HISTORY)
    loaded = upsert_candles(spark, fresh, store_path)
    n_instruments = master.join(before.select("id"), "id", "left_anti").count()
    sinks.write_table(master, f"{out}/instrument_master_new", "replace")
    return _summary(spark, {
        "instruments_new": n_instruments,
        "instruments_in_feed": feed.count(),
        "fundamentals_appended": n_fundamentals,
        "quotes_appended": n_quotes,
        "minute_candles_upserted": loaded.count(),
        "instruments_with_new_candles": loaded.select("instrument_id").distinct().count(),
    })


def market_data_update(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Scheduled market update over working copies of a data folder's tables.

    A further run into the same ``out`` loads only landing files that are new since.
    """
    out = out or work_path(spark, "market_update")
    paths = _working_copies(spark, root, out)
    return _load_once(spark, root, out, MARKET_COUNTS, lambda landed, load: run_market_update(
        spark, landed, paths["instrument_master"], paths["price_history"], out, load=load))


# --------------------------------------------------------- account snapshot

def run_account_snapshot_load(spark: SparkSession, landed: DataFrame, master_path: str,
                              out: str, load: int | None = None) -> DataFrame:
    """Upsert accounts and held instruments, then append positions and balances.

    Every account of every payload is loaded (not only the first), and the
    aggregated balance carries its account id.  Positions and balances whose
    account or instrument cannot be resolved are written to reject tables.
    ``load`` numbers the load, so that a repeated one appends nothing twice.
    """
    store_rejects(landed.where(F.col("dataset") == "accounts"), out)
    accounts = load_accounts(landed, out).checkpoint(eager=True)
    n_accounts = accounts.count()

    before = _current_master(spark, master_path, out)
    held = D.latest_rows(I.instruments_from_positions(landed), D.INSTRUMENT_KEY, ["last_seen_at"])
    master = W.conform_to_table(
        D.upsert_dimension(before, held, D.INSTRUMENT_KEY,
                           ["cusip", "description", "first_seen_at", "last_seen_at"]),
        INSTRUMENT).checkpoint(eager=True)
    n_instruments = master.join(before.select("id"), "id", "left_anti").count()
    sinks.write_table(master, f"{out}/instrument_master_new", "replace")

    acct_ids = broadcast_if_small(accounts.select(F.col("id").alias("account_id"), "account_number"))
    positions = I.ingest_positions(landed).withColumn(
        "asset_type", normalize_asset_type("asset_type", "instrument_type"))
    resolved = D.resolve_by_key(positions.join(acct_ids, "account_number"), master)
    rejects = positions.join(resolved.select("payload_id", "account_position", "position"),
                             ["payload_id", "account_position", "position"], "left_anti")
    measures = [c for _, c in POSITION_FIELD_MAP]
    n_positions = _append(resolved.select("as_of_time", "account_id", "instrument_id", *measures),
                          f"{out}/position", load)
    n_rejects = _append(rejects, f"{out}/position_rejects", load)

    balances = I.ingest_balances(landed).join(acct_ids, "account_number")
    fields = [c for _, c in BALANCE_FIELD_MAP]
    n_balances = sum(_append(balances.where(F.col("block") == block).select("as_of_time", "account_id", *fields),
                             f"{out}/account_{block}_balances", load) for _, block in BALANCE_BLOCKS)
    aggregated = I.ingest_aggregated_balance(landed).join(acct_ids, "account_number").select(
        "as_of_time", "account_id", "current_liquidation_value", "liquidation_value")
    n_aggregated = _append(aggregated, f"{out}/aggregated_balance", load)
    return _summary(spark, {
        "accounts": n_accounts,
        "instruments_new": n_instruments,
        "positions_appended": n_positions,
        "positions_rejected": n_rejects,
        "balance_rows_appended": n_balances,
        "aggregated_balances_appended": n_aggregated,
    })


def account_snapshot_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load every landed account payload against the stored master.

    A further run into the same ``out`` loads only landing files that are new since.
    """
    out = out or work_path(spark, "account_load")
    return _load_once(spark, root, out, ACCOUNT_COUNTS, lambda landed, load: run_account_snapshot_load(
        spark, landed, table_path(root, "instrument_master"), out, load))


# ------------------------------------------------------------- backfills

def _universe_instruments(watch_list: DataFrame, master: DataFrame) -> DataFrame:
    universe = symbol_universe_fallback(watch_list, master)
    return master.join(universe, "symbol", "left_semi")


def run_daily_history_backfill(spark: SparkSession, landed: DataFrame, watch_list: DataFrame,
                               master: DataFrame, store_path: str, start_date: date | None = None,
                               end_date: date | None = None) -> DataFrame:
    """Replace the daily candles of loaded universe instruments with the landed daily history.

    Minute and weekly candles, and daily candles of instruments not in the
    load, are untouched; only partitions with loaded instruments are rewritten.
    ``start_date`` and ``end_date`` limit the history that is loaded, both included.
    """
    if start_date and end_date and start_date > end_date:
        raise ValueError(f"start_date {start_date} is after end_date {end_date}")
    instruments = _universe_instruments(watch_list, master)
    load = D.coded_candles(I.ingest_candles(landed).where(F.col("frequency_type_code") == "daily"),
                           instruments)
    if start_date:
        load = load.where(utc_date("candle_time") >= F.lit(start_date))
    if end_date:
        load = load.where(utc_date("candle_time") <= F.lit(end_date))
    load = reload_candles(spark, W.conform_to_table(first_in_load(load), PRICE_HISTORY), store_path)
    return _summary(spark, {
        "symbols_in_universe": instruments.select("symbol").distinct().count(),
        "instruments_loaded": load.select("instrument_id").distinct().count(),
        "daily_candles_loaded": load.count(),
        "daily_candles_stored": read_store(spark, store_path).where(F.col("frequency_type") == 2).count(),
    })


def daily_history_backfill(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily history backfill against a working copy of the candle store."""
    out = out or work_path(spark, "daily_backfill")
    paths = _working_copies(spark, root, out)
    return run_daily_history_backfill(spark, read_table(spark, root, "landed_payloads"),
                                      read_table(spark, root, "watch_list"),
                                      spark.read.parquet(paths["instrument_master"]),
                                      paths["price_history"])


def run_minute_history_backfill(spark: SparkSession, landed: DataFrame, watch_list: DataFrame,
                                master: DataFrame, store_path: str, end_date: date = BACKFILL_END,
                                prune_covered_daily: bool = True, window_days: int = H.BACKWARD_WINDOW_DAYS,
                                empty_windows: int = H.EMPTY_WINDOWS_TO_STOP) -> DataFrame:
    """Backward minute backfill: finest frequency per window, stop after empty windows, upsert.

    Landed minute candles of universe instruments are placed in windows of
    ``window_days`` going back from ``end_date``; per window only the finest
    frequency is kept; windows after ``empty_windows`` empty ones in a row are dropped; the
    rest is merged into the store.  Daily candles on dates the loaded
    minutes cover are then pruned (opt-out).
    """
    instruments = _universe_instruments(watch_list, master)
    rows = D.coded_candles(I.ingest_candles(landed).where(F.col("frequency_type_code") == "minute"),
                           instruments)
    rows = W.conform_to_table(first_in_load(rows), PRICE_HISTORY)
    finest = H.finest_available_frequency(rows, end_date, window_days).select(
        "instrument_id", "window_index", F.col("frequency").alias("_finest"))
    stops = H.empty_streak_cutoff(rows, end_date, window_days, empty_windows).select("instrument_id", "stop_index")
    k = H.backward_window_index(utc_date("candle_time"), end_date, window_days)
    kept = (rows.withColumn("window_index", k)
            .join(finest, ["instrument_id", "window_index"])
            .where(F.col("frequency") == F.col("_finest"))
            .join(stops, "instrument_id")
            .where(F.col("window_index") <= F.col("stop_index"))
            .select(*PRICE_HISTORY.names)).checkpoint(eager=True)
    loaded = upsert_candles(spark, kept, store_path)
    counts = {"symbols_in_universe": instruments.select("symbol").distinct().count(),
              "instruments_loaded": kept.select("instrument_id").distinct().count(),
              "minute_candles_upserted": loaded.count()}
    if prune_covered_daily and counts["minute_candles_upserted"]:
        lo, hi = kept.agg(utc_date(F.min("candle_time")), utc_date(F.max("candle_time"))).first()
        store = read_store(spark, store_path)
        scope = store.where(F.col("frequency_type").isin(1, 2)).drop("candle_period")
        removed = H.covered_daily_rows(scope.join(kept.select("instrument_id").distinct(),
                                                  "instrument_id", "left_semi"), lo, hi)
        removed = removed.select(*CANDLE_KEY).distinct().checkpoint(eager=True)
        counts["daily_candles_pruned"] = removed.count()
        if counts["daily_candles_pruned"]:
            touched = F.broadcast(removed.withColumn("candle_period", candle_period())
                                  .select(*CANDLE_PARTITIONS).distinct())
            parts = store.join(touched, CANDLE_PARTITIONS, "left_semi")
            remaining = parts.join(removed, CANDLE_KEY, "left_anti").checkpoint(eager=True)
            before = {tuple(r) for r in touched.collect()}
            after = {tuple(r) for r in remaining.select(*CANDLE_PARTITIONS).distinct().collect()}
            if after:
                sinks.rewrite_partitions(spark, remaining, store_path, CANDLE_PARTITIONS,
                                         CANDLE_SORT)
            sinks.remove_own_partitions(spark, store_path, [dict(zip(CANDLE_PARTITIONS, p))
                                                            for p in before - after])
    return _summary(spark, counts)


def minute_history_backfill(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Minute history backfill against a working copy of the candle store."""
    out = out or work_path(spark, "minute_backfill")
    paths = _working_copies(spark, root, out)
    return run_minute_history_backfill(spark, read_table(spark, root, "landed_payloads"),
                                       read_table(spark, root, "watch_list"),
                                       spark.read.parquet(paths["instrument_master"]),
                                       paths["price_history"])


# ------------------------------------------------------------- gap repair

def repair_candle_gaps(spark: SparkSession, landed: DataFrame, symbols: DataFrame, master: DataFrame,
                       store_path: str, start_date: date, end_date: date) -> DataFrame:
    """Add landed candles of ``symbols`` that the store lacks, and return them.

    Stored candles never change.  Only keys of partitions in the range are read.
    """
    asked = broadcast_if_small(symbols.select("symbol").distinct())
    candles = D.coded_candles(I.ingest_candles(landed).join(asked, "symbol", "left_semi"), master)
    periods = F.col("candle_period").between(F.trunc(F.lit(start_date), "year"), F.lit(end_date))
    missing = H.missing_candles(candles, read_store(spark, store_path).where(periods), start_date, end_date)
    missing = W.conform_to_table(missing, PRICE_HISTORY).checkpoint(eager=True)
    sinks.write_table(missing.withColumn("candle_period", candle_period()), store_path, "append",
                      CANDLE_PARTITIONS, CANDLE_SORT)
    return missing


def candle_gap_repair(spark: SparkSession, root: str, out: str | None = None, start_date: date = date(2024, 9, 3),
                      end_date: date = BACKFILL_END) -> DataFrame:
    """Fill the gaps of active watch-list symbols in a working copy of the candle store."""
    paths = _working_copies(spark, root, out or work_path(spark, "gap_repair"))
    return repair_candle_gaps(spark, read_table(spark, root, "landed_payloads"),
                              read_table(spark, root, "watch_list").where("is_active"),
                              spark.read.parquet(paths["instrument_master"]), paths["price_history"],
                              start_date, end_date)
