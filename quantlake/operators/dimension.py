"""Keeping the instrument and account dimensions current, and resolving facts to their ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.operators.joins import broadcast_if_small
from quantlake.operators.tables import assign_surrogate_ids, frequency_type_dictionary

INSTRUMENT_KEY = ["symbol", "asset_type"]


def latest_rows(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the last by ``order`` (``row_number`` plans a partial group limit)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def upsert_dimension(master: DataFrame, feed: DataFrame, keys: list[str], supplied: list[str],
                     id_column: str = "id", first_seen: str | None = "first_seen_at"
                     ) -> DataFrame:
    """New keys get new ids; matched rows take only the columns the feed supplies.

    ``feed`` holds at most one row per key.  Columns the feed does not
    supply keep their stored value (a new row gets null for them), and a
    matched row keeps its ``first_seen`` time.  Stored rows that share a key all
    stay, each under its own id.
    """
    new = assign_surrogate_ids(master, feed, keys, id_column).where("is_new").drop("is_new")
    f = feed.select(*keys, *[F.col(c).alias(f"_f_{c}") for c in supplied],
                    F.lit(True).alias("_in_feed"))
    rows = master.withColumn("_in_master", F.lit(True)).unionByName(new, allowMissingColumns=True)
    j = rows.join(f, keys, "left")
    cols = []
    for c in master.columns:
        if c == id_column or c in keys or c not in supplied:
            cols.append(F.col(c))
        elif c == first_seen:
            cols.append(F.when(F.col("_in_master"), F.col(c)).otherwise(F.col(f"_f_{c}")).alias(c))
        else:
            cols.append(F.when(F.col("_in_feed"), F.col(f"_f_{c}")).otherwise(F.col(c)).alias(c))
    return j.select(*cols)


def enrich_by_symbol(master: DataFrame, attributes: DataFrame, supplied: list[str]) -> DataFrame:
    """Apply quote attributes to every asset type sharing the symbol; never adds instruments."""
    a = attributes.select("symbol", *[F.col(c).alias(f"_a_{c}") for c in supplied],
                          F.lit(True).alias("_hit"))
    j = master.join(broadcast_if_small(a), "symbol", "left")
    return j.select(*[F.when(F.col("_hit"), F.col(f"_a_{c}")).otherwise(F.col(c)).alias(c)
                      if c in supplied else F.col(c) for c in master.columns])


def resolve_by_symbol(facts: DataFrame, master: DataFrame) -> DataFrame:
    """Attach ``instrument_id`` by symbol alone: a symbol listed under two asset types
    matches both (the quote feed has no asset type)."""
    dim = broadcast_if_small(master.select(F.col("id").alias("instrument_id"), "symbol"))
    return facts.join(dim, "symbol")


def resolve_by_key(facts: DataFrame, master: DataFrame) -> DataFrame:
    """Attach ``instrument_id`` by (symbol, asset_type); misses are dropped."""
    dim = broadcast_if_small(master.select(F.col("id").alias("instrument_id"), *INSTRUMENT_KEY))
    return facts.join(dim, INSTRUMENT_KEY)


def coded_candles(candles: DataFrame, master: DataFrame) -> DataFrame:
    """Ingested candle rows with frequency-type ids and instrument ids.

    Codes outside the dictionary and symbols unknown to the master drop out.
    """
    codes = F.broadcast(frequency_type_dictionary(candles.sparkSession)
                        .select(F.col("code").alias("frequency_type_code"),
                                F.col("id").alias("frequency_type")))
    return resolve_by_symbol(candles.join(codes, "frequency_type_code"), master)
