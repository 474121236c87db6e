"""The stored order tables: headers, legs, activities and execution legs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.operators import ingest as I
from quantlake.session import checkpoint_root
from quantlake.sources import sinks

# Orders are stored by a hash of their id, so a load rewrites only the parts it changes.
ORDER_BUCKETS = 64
# Each table with the column that tells a row from the place-holder of an order without rows.
# Headers come last: they tell a later load which orders are complete.
_TABLES = {"order_leg": (I.order_legs, "payload_id"),
           "order_activity": (I.order_activities, "activity_id"),
           "execution_leg": (I.execution_legs, "leg_id"),
           "orders": (I.order_headers, "payload_id")}


def load_orders(landed: DataFrame, out: str) -> dict[str, DataFrame]:
    """Upsert landed orders by id into the four tables below ``out`` and return these.

    The latest landing of an order replaces all its rows, an older one or a rerun
    changes nothing.  An order without rows in a table has a place-holder there, so
    that a rewritten part is never empty; the returned tables leave it out.
    """
    spark = landed.sparkSession
    checkpoint_root(spark)
    fresh = I.last_of(I.landed_orders(landed), ["order_id"], I.LANDING_ORDER)
    if sinks.path_exists(spark, f"{out}/orders"):
        stored = spark.read.parquet(f"{out}/orders").select(
            "order_id", F.struct(*I.LANDING_ORDER).alias("stored"))
        newer = F.col("stored").isNull() | (F.struct(*I.LANDING_ORDER) > F.col("stored"))
        fresh = fresh.join(stored, "order_id", "left").where(newer).drop("stored")
    fresh = fresh.checkpoint()
    ids = fresh.select("order_id", F.pmod(F.xxhash64("order_id"), F.lit(ORDER_BUCKETS)).cast("int").alias("bucket"))
    buckets = [r.bucket for r in ids.select("bucket").distinct().collect()]
    tables = {}
    for name, (flatten, marker) in _TABLES.items():
        path = f"{out}/{name}"
        rows = ids.join(flatten(fresh), "order_id", "left")
        if sinks.path_exists(spark, path):
            kept = spark.read.schema(rows.schema).parquet(path).where(F.col("bucket").isin(buckets))
            rows = rows.unionByName(kept.join(ids.select("order_id"), "order_id", "left_anti"))
        if buckets:
            sinks.rewrite_partitions(spark, rows, path, ["bucket"], ["order_id"])
            tables[name] = spark.read.schema(rows.schema).parquet(path)
        else:
            tables[name] = (spark.read.schema(rows.schema).parquet(path)
                            if sinks.path_exists(spark, path) else rows)
        tables[name] = tables[name].where(F.col(marker).isNotNull()).drop("bucket")
    return tables
