"""Key resolution jobs: landed rows joined to the dimensions that give them their ids.

Before facts are stored, natural keys are swapped for surrogate ids: account
numbers for account ids, ``(symbol, asset_type)`` (or the symbol alone, for
quotes) for instrument ids.  Each job here runs one of those joins over a
data folder's landings and stored dimension, so it can be checked and timed
on its own; the scheduled pipelines use the same operators.  The dimension
side is narrowed to its key and id columns and broadcast only when a count
proves it small; otherwise Spark shuffles both sides on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.functions.text import normalize_asset_type
from quantlake.operators import dimension as D
from quantlake.operators import ingest as I
from quantlake.operators import tables as W
from quantlake.operators.joins import broadcast_if_small
from quantlake.plans.accounts import load_accounts
from quantlake.schemas import FUNDAMENTAL_HISTORY, POSITION_FIELD_MAP, QUOTE_HISTORY
from quantlake.session import work_path
from quantlake.sources.tables import read_table

ACCOUNT_KEY = ["account_number"]


def _landed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_payloads")


def _master(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "instrument_master")


def account_ids(landed: DataFrame, out: str | None = None) -> DataFrame:
    """``(account_id, account_number)`` as the account table below ``out`` has them.

    Landed accounts that the table lacks are loaded into it first.
    """
    accounts = load_accounts(landed, out or work_path(landed.sparkSession, "accounts"))
    return accounts.select(F.col("id").alias("account_id"), *ACCOUNT_KEY)


def attach_account_hash(spark: SparkSession, root: str) -> DataFrame:
    """Account headers left-joined to the hash of their latest number listing.

    Accounts without a listed number keep a null hash.
    """
    landed = _landed(spark, root)
    headers = I.ingest_accounts(landed).drop("hash_value")
    hashes = broadcast_if_small(I.account_hashes(landed))
    return headers.join(hashes, "account_number", "left")


def resolve_position_keys(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Positions with account id by number and instrument id by (symbol, asset type).

    Asset types are normalized first (funds listed as collective
    investments become ETF).  Positions whose account or instrument is
    unknown drop out; :func:`position_key_rejects` lists them.
    """
    landed = _landed(spark, root)
    positions = I.ingest_positions(landed).withColumn(
        "asset_type", normalize_asset_type("asset_type", "instrument_type"))
    accounts = broadcast_if_small(account_ids(landed, out))
    resolved = D.resolve_by_key(positions.join(accounts, ACCOUNT_KEY), _master(spark, root))
    measures = [c for _, c in POSITION_FIELD_MAP]
    return resolved.select("payload_id", "account_position", "position", "as_of_time",
                           "account_id", "instrument_id", *measures)


def position_key_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Positions that :func:`resolve_position_keys` drops, with their natural keys."""
    landed = _landed(spark, root)
    positions = I.ingest_positions(landed).withColumn(
        "asset_type", normalize_asset_type("asset_type", "instrument_type"))
    kept = resolve_position_keys(spark, root).select("payload_id", "account_position", "position")
    return positions.join(kept, ["payload_id", "account_position", "position"], "left_anti")


def resolve_balance_keys(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Balance rows with the account number replaced by the account id."""
    landed = _landed(spark, root)
    accounts = broadcast_if_small(account_ids(landed, out))
    return I.ingest_balances(landed).join(accounts, ACCOUNT_KEY).drop(*ACCOUNT_KEY)


def resolve_fundamental_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fundamental rows keyed by instrument id through (symbol, asset type), as stored."""
    facts = D.resolve_by_key(I.ingest_fundamentals(_landed(spark, root)), _master(spark, root))
    return W.conform_to_table(facts, FUNDAMENTAL_HISTORY)


def resolve_quote_keys(spark: SparkSession, root: str) -> DataFrame:
    """Quote rows keyed by instrument id through the symbol alone, as stored.

    The quote feed carries no asset type, so a symbol listed under two
    asset types gives each of them the quote.
    """
    facts = D.resolve_by_symbol(I.ingest_quotes(_landed(spark, root)), _master(spark, root))
    return W.conform_to_table(facts, QUOTE_HISTORY)


QUOTE_ATTRIBUTES = ["asset_main_type", "asset_sub_type", "quote_type", "ssid", "realtime",
                    "last_seen_at"]


def enrich_instruments_from_quotes(spark: SparkSession, root: str) -> DataFrame:
    """The security master with quote reference attributes applied by symbol.

    The latest quote landing per symbol wins; instruments whose symbol was
    not quoted keep their attributes, and no instrument is added.
    """
    attrs = D.latest_rows(I.ingest_quote_attributes(_landed(spark, root)), ["symbol"],
                          ["last_seen_at", "payload_id"])
    return D.enrich_by_symbol(_master(spark, root), attrs, QUOTE_ATTRIBUTES)


def requested_instruments(spark: SparkSession, root: str) -> DataFrame:
    """Instruments of the master whose (symbol, asset type) a landed instrument payload listed."""
    fetched = I.ingest_instruments(_landed(spark, root)).select(*D.INSTRUMENT_KEY).distinct()
    return _master(spark, root).join(broadcast_if_small(fetched), D.INSTRUMENT_KEY, "left_semi")
