"""The stored account table and what accounts earned."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.operators import holdings
from quantlake.operators import ingest as I
from quantlake.operators import portfolio
from quantlake.operators.tables import number_in_order
from quantlake.plans.analytics import return_volatility
from quantlake.plans.views import fact_fundamental_latest
from quantlake.session import checkpoint_root, work_path
from quantlake.sources import sinks
from quantlake.sources.tables import read_table

ATTRIBUTES = ["account_type", "round_trips", "is_day_trader", "is_closing_only_restricted", "pfcb_flag"]
ACCOUNT_COLUMNS = ["id", "account_number", "hash_value", *ATTRIBUTES]
_PLACE = "fetched_at timestamp, payload_id bigint, position int"
_LISTINGS = f"account_number string, hash_value string, {_PLACE}"
_ACCOUNTS = ("id bigint, account_number string, account_type string, round_trips int, is_day_trader boolean, "
             f"is_closing_only_restricted boolean, pfcb_flag boolean, {_PLACE}")


def _stored(spark: SparkSession, path: str, schema: str) -> tuple[DataFrame, int]:
    """The table as the last load left it, and the number of that load."""
    if not sinks.path_exists(spark, path):
        return spark.createDataFrame([], schema), 0
    versions = spark.read.schema(f"{schema}, load int").parquet(path)
    last = versions.agg(F.coalesce(F.max("load"), F.lit(0))).first()[0]
    return versions.where(F.col("load") == last).drop("load"), last


def load_accounts(landed: DataFrame, out: str) -> DataFrame:
    """Upsert landed accounts into the account table below ``out`` and return the table.

    New accounts are numbered on from the highest id, in order of their first landing,
    then of their number; an id never changes.  Attributes come from the latest
    landing ever loaded, the hash from the latest listing, even one that was loaded
    before the account.  Each load adds a whole version to ``account_versions``, from
    which the next one starts; ``securities_account`` is then replaced by it and lists
    every account once.
    """
    spark = landed.sparkSession
    checkpoint_root(spark)
    known, load = _stored(spark, f"{out}/account_versions", _ACCOUNTS)
    listings, listed = _stored(spark, f"{out}/account_listing", _LISTINGS)

    headers = I.account_headers(landed).where("account_number IS NOT NULL").checkpoint()
    new = (headers.groupBy("account_number").agg(F.min("fetched_at").alias("first_seen"))
           .join(known, "account_number", "left_anti"))
    top = known.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    ids = known.select("id", "account_number").unionByName(
        number_in_order(new, ["first_seen", "account_number"])
        .select((F.lit(top) + F.col("_n") + 1).cast("bigint").alias("id"), "account_number"))
    columns = ["account_number", *ATTRIBUTES, *I.LANDING_ORDER]
    latest = I.last_of(known.select(*columns).unionByName(headers.select(*columns)),
                       ["account_number"], I.LANDING_ORDER)
    accounts = ids.join(latest, "account_number").checkpoint()
    hashes = I.latest_hashes(listings.unionByName(I.listed_hashes(landed))).checkpoint()
    sinks.write_table(hashes.withColumn("load", F.lit(listed + 1)), f"{out}/account_listing", "append", ["load"])
    sinks.write_table(accounts.withColumn("load", F.lit(load + 1)), f"{out}/account_versions", "append", ["load"])
    table = accounts.join(hashes.select("account_number", "hash_value"), "account_number", "left").select(*ACCOUNT_COLUMNS)
    sinks.write_table(table, f"{out}/securities_account", "replace")
    return table


def securities_accounts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The account table after loading every landed account."""
    return load_accounts(read_table(spark, root, "landed_payloads"), out or work_path(spark, "accounts"))


def portfolio_performance(spark: SparkSession, root: str) -> DataFrame:
    """Return of every account from snapshot to snapshot, without deposits and withdrawals."""
    return portfolio.performance(read_table(spark, root, "landed_payloads"))


def realized_gains(spark: SparkSession, root: str) -> DataFrame:
    """Profit or loss of every closing trade, first in, first out."""
    return portfolio.realized_gains(read_table(spark, root, "landed_payloads"))


def _holdings(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return holdings.latest_holdings(read_table(spark, root, "landed_payloads"), read_table(spark, root, "instrument_master"))


def holding_correlations(spark: SparkSession, root: str) -> DataFrame:
    """How diversified each account is: correlations of what it holds."""
    return holdings.holding_correlations(_holdings(spark, root), return_volatility(spark, root))


def expected_dividends(spark: SparkSession, root: str, start: date = date(2024, 12, 1),
                       end: date = date(2025, 11, 30)) -> DataFrame:
    """Dividends that each account can expect from what it holds."""
    return holdings.expected_dividends(_holdings(spark, root), fact_fundamental_latest(spark, root), start, end)
