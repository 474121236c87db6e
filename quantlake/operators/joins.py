"""Join helpers: size-checked broadcast and latest-row-per-key."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantlake.session import checkpoint_root

# Dimension sides at or below this many rows and this estimated size are
# broadcast; larger ones shuffle.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024

_FIXED_WIDTH = (T.NumericType, T.BooleanType, T.TimestampType, T.DateType, T.TimestampNTZType)


# Plan nodes that make a side worth materializing before it is counted.
_DERIVED = re.compile(r"^[\s:+\-]*(Aggregate|Join|Window|Generate|Expand|Sort)\b", re.M)


def _is_derived(df: DataFrame) -> bool:
    return bool(_DERIVED.search(df._jdf.queryExecution().optimizedPlan().toString()))


def _row_bytes(df: DataFrame):
    """Estimated in-memory width of each row: 8 bytes per value plus text and nested sizes."""
    parts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(c), F.lit(0)) + 8)
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            parts.append(F.coalesce(F.octet_length(F.to_json(F.struct(c))), F.lit(0)) + 8)
        else:
            parts.append(F.lit(8))
    total = F.lit(16)
    for p in parts:
        total = total + p
    return total


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast ``df`` only when one counting job proves it small in rows and bytes.

    The job counts the rows and sums their estimated width (text by its UTF-8
    length) within each task, so only one total a task is moved.  A side computed by aggregates, joins
    or windows is checkpointed first into the shared checkpoint folder, so
    the proof and the join read the same stored rows instead of computing
    them twice.  A plain (pruned, filtered) scan is counted directly.
    Beyond either bound the frame is returned as is and Spark plans a
    shuffle join.
    """
    if _is_derived(df):
        checkpoint_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    n, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(_row_bytes(df)), F.lit(0))).first()
    return F.broadcast(df) if n <= max_rows and size <= max_bytes else df


def latest_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Whole row with the greatest ``order`` per key (ties are copies).

    Fixed-width rows use a hash aggregate of ``max_by`` (map-side combine,
    no sort).  Rows with text columns use ``row_number() == 1``, which Spark
    plans as a partial ``WindowGroupLimit`` before the shuffle, so even a hot
    key moves at most one row per input task.
    """
    values = [f for f in df.schema.fields if f.name not in keys and f.name != order]
    if all(isinstance(f.dataType, _FIXED_WIDTH) for f in values):
        aggs = [F.max_by(f.name, order).alias(f.name) for f in values]
        return df.groupBy(*keys).agg(F.max(order).alias(order), *aggs).select(*df.columns)
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return (df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .drop("_rn"))
