"""What accounts hold now: how their instruments move together and what they will pay."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.functions.text import normalize_asset_type
from quantlake.functions.time import utc_date
from quantlake.operators import ingest as I
from quantlake.operators.joins import broadcast_if_small


def latest_holdings(landed: DataFrame, instruments: DataFrame) -> DataFrame:
    """``account_number, instrument_id, quantity`` of each account's latest snapshot, short positions negative.

    Positions without an instrument and those that cancel out are left out.  An account
    whose latest snapshot lists no position holds nothing, whatever it held before.
    """
    snapshot = (I.account_headers(landed).where("account_number IS NOT NULL").groupBy("account_number")
                .agg(F.max(F.struct(F.col("fetched_at").alias("as_of_time"), "payload_id")).alias("latest"))
                .select("account_number", "latest.*"))
    known = broadcast_if_small(instruments.groupBy("symbol", "asset_type").agg(F.min("id").alias("instrument_id")))
    owned = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    return (I.ingest_positions(landed).withColumn("asset_type", normalize_asset_type("asset_type", "instrument_type"))
            .join(snapshot, ["account_number", "as_of_time", "payload_id"])
            # a landing stored twice counts once
            .dropDuplicates(["account_number", "account_position", "position"])
            .join(known, ["symbol", "asset_type"]).groupBy("account_number", "instrument_id")
            .agg(F.sum(owned("long_quantity") - owned("short_quantity")).alias("quantity")).where("quantity <> 0"))


def holding_correlations(holdings: DataFrame, returns: DataFrame) -> DataFrame:
    """Correlation of daily returns for every two instruments that an account holds.

    ``common_days`` counts the days on which both have a return.  The correlation is
    null with fewer than two of them, or if one instrument's return never changes.
    Pairs held by many accounts are computed once.
    """
    held = holdings.select("account_number", "instrument_id").checkpoint()
    pairs = (held.withColumnRenamed("instrument_id", "instrument_a")
             .join(held.withColumnRenamed("instrument_id", "instrument_b"), "account_number")
             .where("instrument_a < instrument_b"))
    days = (returns.where("daily_return IS NOT NULL").select("instrument_id", "candle_time", "daily_return")
            .join(broadcast_if_small(held.select("instrument_id").distinct()), "instrument_id", "left_semi").checkpoint())
    side = lambda s: days.withColumnsRenamed({"instrument_id": f"instrument_{s}", "daily_return": s})
    both = (pairs.select("instrument_a", "instrument_b").distinct().join(side("a"), "instrument_a")
            .join(side("b"), ["instrument_b", "candle_time"]))
    spread = F.stddev_pop("a") * F.stddev_pop("b")
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    together = both.groupBy("instrument_a", "instrument_b").agg(
        F.count("*").alias("common_days"),
        F.when(varies, F.try_divide(F.covar_pop("a", "b"), spread)).alias("correlation"))
    return (pairs.join(together, ["instrument_a", "instrument_b"], "left")
            .select("account_number", "instrument_a", "instrument_b",
                    F.coalesce("common_days", F.lit(0)).alias("common_days"), "correlation"))


def expected_dividends(holdings: DataFrame, fundamentals: DataFrame, start: date, end: date) -> DataFrame:
    """Payments that each holding can expect from ``start`` to ``end``, both included.

    They fall on the next pay date and, for a yearly frequency of 1, 2, 4 or 12, every
    12 / frequency months from it.  All are counted from that first date, so a payment on
    the 31st returns to the 31st after a shorter month.
    """
    terms = (fundamentals.where("next_dividend_pay_date IS NOT NULL AND dividend_pay_amount > 0")
             .select("instrument_id", utc_date("next_dividend_pay_date").alias("first"), "dividend_pay_amount",
                     F.when(F.col("dividend_freq").isin(1, 2, 4, 12), (12 / F.col("dividend_freq")).cast("int")).alias("step"))
             .dropDuplicates(["instrument_id"]))
    months = lambda to: (F.year(F.lit(to)) - F.year("first")) * 12 + F.month(F.lit(to)) - F.month("first")
    first = F.greatest(F.lit(0), F.floor(months(start) / F.col("step")).cast("int"))
    last = F.greatest(first, F.ceil(months(end) / F.col("step")).cast("int"))
    number = F.explode(F.when(F.col("step").isNull(), F.array(F.lit(0))).otherwise(F.sequence(first, last)))
    paid = (terms.withColumn("number", number)
            .withColumn("pay_date", F.add_months("first", F.coalesce("step", F.lit(0)) * F.col("number")))
            .where(F.col("pay_date").between(F.lit(start), F.lit(end))))
    return (holdings.join(broadcast_if_small(paid.select("instrument_id", "pay_date", "dividend_pay_amount")), "instrument_id")
            .select("account_number", "instrument_id", "pay_date", "quantity",
                    (F.col("quantity") * F.col("dividend_pay_amount")).alias("amount")))
