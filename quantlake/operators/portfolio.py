"""What accounts earned: returns between snapshots and gains realized by closing trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.functions import numbers as N
from quantlake.functions.time import parse_instant
from quantlake.operators import ingest as I

# Wide enough for any balance, narrow enough that differences keep all ten digits.
_AMOUNT = "decimal(28,10)"
# Transactions of these types change what an account holds, not what was paid in.
_EARNED = ["TRADE", "DIVIDEND_OR_INTEREST"]


def performance(landed: DataFrame) -> DataFrame:
    """One row per account snapshot: value, money paid in since the last one, and returns.

    A period without a previous value, or with 0 as that, has no return.  The total
    return chains all periods so far.
    """
    snapshots = (I.ingest_aggregated_balance(landed)
                 .where("account_number IS NOT NULL AND liquidation_value IS NOT NULL")
                 .groupBy("account_number", F.col("as_of_time").alias("time"))
                 .agg(F.max_by("liquidation_value", "payload_id").try_cast(_AMOUNT).alias("value")))
    t = F.col("t")
    flows = (I.latest_transactions(I.landed_transactions(landed))
             .where(~F.coalesce(t["type"].isin(_EARNED), F.lit(False)))
             .select(t["accountNumber"].alias("account_number"), parse_instant(t["time"]).alias("time"),
                     N.to_decimal(t["netAmount"]).try_cast(_AMOUNT).alias("flow"))
             .dropna().groupBy("account_number", "time").agg(F.sum("flow").try_cast(_AMOUNT).alias("flow")))
    w = Window.partitionBy("account_number").orderBy("time")
    paid = F.coalesce(F.sum("flow").over(w).try_cast(_AMOUNT), F.lit(0).cast(_AMOUNT))
    rows = (snapshots.unionByName(flows, allowMissingColumns=True).withColumn("paid", paid)
            .where("value IS NOT NULL")
            .withColumns({"last_value": F.lag("value").over(w), "last_paid": F.lag("paid").over(w)})
            .withColumn("net_flow", F.coalesce(F.col("paid") - F.col("last_paid"), F.lit(0)).cast(N.DECIMAL_TYPE)))
    gained = (F.col("value") - F.col("net_flow").cast(_AMOUNT)).cast("double")
    rows = rows.withColumn("period_return", F.when(
        F.col("last_value") != 0, gained / F.col("last_value").cast("double") - 1))
    return rows.select("account_number", F.col("time").alias("as_of_time"),
                       F.col("value").cast(N.DECIMAL_TYPE).alias("value"), "net_flow", "period_return",
                       (F.coalesce(F.product(1 + F.col("period_return")).over(w), F.lit(1.0)) - 1)
                       .alias("total_return"))


def realized_gains(landed: DataFrame) -> DataFrame:
    """One row per lot and trade that closes it, wholly or in part.

    First in, first out means that the n-th unit an account ever bought of a symbol
    belongs to the n-th it sold, whichever came first.  So purchases and sales are laid
    out along their running totals, and each stretch between two ends is one match.
    """
    key, trade = ["account_number", "symbol"], ["time", "activity_id", "item_position"]
    size = F.col("quantity").try_cast(_AMOUNT)
    trades = (I.trade_items(I.latest_transactions(I.landed_transactions(landed)))
              .dropna(subset=[*key, "time", "quantity"]).where("quantity <> 0")
              .select(*key, (F.col("quantity") > 0).alias("buys"), F.abs(size).alias("size"),
                      F.struct(*trade, "price").alias("trade")))
    by_side = Window.partitionBy(*key, "buys").orderBy("trade").rowsBetween(Window.unboundedPreceding, 0)
    ends = trades.withColumn("end", F.sum("size").over(by_side).try_cast(_AMOUNT))
    along = Window.partitionBy(*key).orderBy("end", "buys")
    # the next one ahead is the last one seen from behind, which needs no second look at the rest
    behind = (Window.partitionBy(*key).orderBy(F.desc("end"), F.desc("buys"))
              .rowsBetween(Window.unboundedPreceding, 0))
    matches = (ends.select(
        *key, (F.col("end") - F.coalesce(F.lag("end").over(along), F.lit(0))).cast("double").alias("quantity"),
        F.last(F.when(F.col("buys"), F.col("trade")), ignorenulls=True).over(behind).alias("buy"),
        F.last(F.when(~F.col("buys"), F.col("trade")), ignorenulls=True).over(behind).alias("sale"))
        .where("quantity > 0 AND buy IS NOT NULL AND sale IS NOT NULL")
        .withColumns({"open": F.least("buy", "sale"), "close": F.greatest("buy", "sale")}))
    return matches.select(
        *key, F.col("open.activity_id").alias("open_activity_id"), F.col("open.item_position").alias("open_item_position"),
        F.col("close.activity_id").alias("close_activity_id"), F.col("close.item_position").alias("close_item_position"),
        F.col("open.time").alias("open_time"), F.col("close.time").alias("close_time"), "quantity",
        F.col("open.price").alias("open_price"), F.col("close.price").alias("close_price"),
        (F.col("quantity") * (F.col("sale.price") - F.col("buy.price"))).alias("gain"))
