"""Ingestion jobs: landed vendor responses of a data folder to typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.operators import ingest as I
from quantlake.operators.joins import broadcast_if_small
from quantlake.plans.orders import load_orders
from quantlake.session import work_path
from quantlake.sources import sinks
from quantlake.sources.tables import read_table


def _landed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_payloads")


def store_rejects(landed: DataFrame, out: str) -> DataFrame:
    """Add the rejects of these landings to the reject table below ``out`` and return the table."""
    path = f"{out}/landing_rejects"
    sinks.append_new(I.landing_rejects(landed), path, I.REJECT_KEY)
    return landed.sparkSession.read.parquet(path)


def landing_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The reject table: landings that can't be parsed and instrument items without a key."""
    return store_rejects(_landed(spark, root), out or work_path(spark, "landing"))


def _accepted(spark: SparkSession, root: str, dataset: str, out: str | None) -> DataFrame:
    """The stored landings, once the rejects of ``dataset`` are in the reject table below ``out``."""
    landed = _landed(spark, root)
    store_rejects(landed.where(F.col("dataset") == dataset), out or work_path(spark, "landing"))
    return landed


def ingest_instruments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Security-master rows from landed instrument payloads."""
    return I.ingest_instruments(_accepted(spark, root, "instruments", out))


def ingest_fundamentals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed fundamental rows from landed fundamental payloads."""
    return I.ingest_fundamentals(_accepted(spark, root, "fundamentals", out))


def ingest_quotes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed quote rows from landed symbol-keyed quote payloads."""
    return I.ingest_quotes(_accepted(spark, root, "quotes", out))


def ingest_quote_attributes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Reference attributes per quoted symbol."""
    return I.ingest_quote_attributes(_accepted(spark, root, "quotes", out))


def ingest_candles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Candle rows from landed price-history payloads."""
    return I.ingest_candles(_accepted(spark, root, "candles", out))


def ingest_accounts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Account headers with their hash value."""
    return I.ingest_accounts(_accepted(spark, root, "accounts", out))


def ingest_positions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per holding of every landed account."""
    return I.ingest_positions(_accepted(spark, root, "accounts", out))


def instruments_from_positions(spark: SparkSession, root: str) -> DataFrame:
    """Dimension rows derived from all holdings."""
    return I.instruments_from_positions(_landed(spark, root))


def ingest_balances(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed balance rows per account and non-empty block, also stored as one table a block."""
    out = out or work_path(spark, "landing")
    balances = I.ingest_balances(_accepted(spark, root, "accounts", out)).checkpoint()
    for block, rows in I.balance_tables(balances).items():
        sinks.append_new(rows, f"{out}/account_{block}_balances", ["payload_id", "account_number"])
    return balances


def ingest_aggregated_balance(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Aggregated liquidation values per account."""
    return I.ingest_aggregated_balance(_accepted(spark, root, "accounts", out))


def unpivot_balances(spark: SparkSession, root: str) -> DataFrame:
    """Balance blocks melted to (block, field, value text)."""
    return I.unpivot_balances(_landed(spark, root))


def pivot_balances(spark: SparkSession, root: str) -> DataFrame:
    """Melted balances pivoted back to one typed row per account and block."""
    return I.pivot_balances(I.unpivot_balances(_landed(spark, root)))


def trade_transactions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Transfer items of TRADE transactions."""
    return I.trade_transactions(_accepted(spark, root, "transactions", out))


def normalize_feed_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Order entered and close times as UTC instants."""
    return I.order_timestamps(_landed(spark, root))


def load_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The audit table, with one row added for each landed payload it lacks."""
    path = f"{out or work_path(spark, 'landing')}/load_audit"
    sinks.append_new(I.load_audit_rows(_landed(spark, root)), path, ["id"])
    return spark.read.parquet(path)


def order_history_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge landed orders into the stored order tables and return the headers."""
    return load_orders(_landed(spark, root), out or work_path(spark, "orders"))["orders"]


def order_executions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge landed orders into the stored order tables and return all activities with their executions."""
    tables = load_orders(_landed(spark, root), out or work_path(spark, "orders"))
    keys = ["order_id", "activity_id"]
    return (tables["order_activity"].join(tables["execution_leg"], keys, "left")
            .select(*keys, "activity_type", "execution_type", "activity_quantity",
                    "order_remaining_quantity", "leg_id", "price", "leg_quantity",
                    "mismarked_quantity", "vendor_instrument_id", "exec_time"))


def ingest_transactions(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """TRADE transfer items whose trade time lies in ``[start, end]`` (either side open)."""
    rows = I.trade_transactions(_landed(spark, root))
    if start is not None:
        rows = rows.where(F.col("time") >= F.lit(start).cast("timestamp"))
    if end is not None:
        rows = rows.where(F.col("time") <= F.lit(end).cast("timestamp"))
    return rows


def ingest_orders(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Every landed order entered in ``[start, end]`` (either side open), as raw JSON text.

    Orders are not capped per call; each keeps its landing and its place in
    the response so a later merge can pick the latest landing.
    """
    return I.raw_orders(_landed(spark, root), start, end)


def normalize_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order legs with the instrument id of their (symbol, asset type), null when unknown.

    Legs keep the vendor's own instrument id next to ours.
    """
    legs = I.order_legs(I.landed_orders(_landed(spark, root)))
    master = read_table(spark, root, "instrument_master").select(
        F.col("id").alias("instrument_id"), "symbol", "asset_type")
    return legs.join(broadcast_if_small(master), ["symbol", "asset_type"], "left")
