"""Keyed table maintenance as pure DataFrame functions.

Parquet tables have no MERGE, UPDATE or DELETE, so every mutation is a
function ``(target, changes) -> new target``; :mod:`quantlake.sources.sinks`
writes the result, touching only the partitions that changed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantlake.operators.joins import broadcast_if_small
from quantlake.schemas import CANDLE_KEY, FREQUENCY_TYPES, MINUTE_FREQUENCIES


class RepeatedKeyError(ValueError):
    """A batch holds one key more than once, so no single row can win."""


# ------------------------------------------------------------------ conform

def conform_to_table(batch: DataFrame, target: T.StructType,
                     defaults: dict[str, object] | None = None) -> DataFrame:
    """Cut a batch to the target's columns in the target's order.

    Extra columns are dropped, present ones are cast to the declared type,
    and missing ones take their default (null when none is declared).
    """
    defaults = defaults or {}
    have = set(batch.columns)
    cols = []
    for f in target.fields:
        if f.name in have:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return batch.select(*cols)


# ------------------------------------------------------------------- upserts

def assert_unique_keys(batch: DataFrame, keys: list[str]) -> None:
    """Raise when a key occurs twice in the batch (checked on the batch only)."""
    dup = batch.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise RepeatedKeyError(f"key {dup[0].asDict()} occurs {dup[0]['count']} times in the batch")


def upsert_by_key(store: DataFrame, batch: DataFrame, keys: list[str],
                  update_columns: list[str] | None = None, check_keys: bool = True) -> DataFrame:
    """Insert new keys; on a match overwrite ``update_columns`` with batch values, nulls included.

    ``None`` or ``[]`` means every non-key column of the batch.  Store
    columns outside the update list keep their stored value on a match.
    A batch small enough to broadcast is matched where the store's rows are, so
    what is shuffled grows with the batch alone.  Rerunning with the same batch
    gives the same table.
    """
    if check_keys:
        assert_unique_keys(batch, keys)
    values = [c for c in store.columns if c not in keys]
    given = [c for c in batch.columns if c not in keys]
    update = set(update_columns or given)
    changes = broadcast_if_small(batch.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in given],
                                              F.lit(True).alias("_in_batch")))
    kept = store.join(changes, keys, "left").select(*keys, *[
        F.when(F.col("_in_batch"), F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c)
        if c in update and c in given else F.col(c) for c in values])
    matched = store.select(*keys).join(changes.select(*keys), keys, "left_semi").distinct()
    added = batch.join(matched, keys, "left_anti")
    return kept.select(*store.columns).unionByName(added.select(*[c for c in store.columns if c in batch.columns]),
                                                   allowMissingColumns=True)


def insert_if_absent(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Add source keys the target lacks; existing rows stay as they are."""
    new = source.select(*keys).dropDuplicates(keys).join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new, allowMissingColumns=True)


def latest_version(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Per key the row with the greatest ``order``; rows tied there are copies."""
    values = [c for c in df.columns if c not in keys and c != order]
    aggs = [F.max_by(c, order).alias(c) for c in values]
    return df.groupBy(*keys).agg(F.max(order).alias(order), *aggs).select(*df.columns)


# -------------------------------------------------------------- watch list

def merge_watch_list(watch_list: DataFrame, stock_list: DataFrame,
                     run_time: datetime) -> tuple[DataFrame, DataFrame]:
    """Merge the legacy list into the watch list; returns (merged, rejected source rows).

    A source symbol seen more than once is not applied.  On a match the
    name is overwritten (null included), the asset type only by a non-null
    value, and the activity flag and date are kept.  New symbols are active
    from ``run_time``.
    """
    counts = stock_list.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    src = stock_list.join(counts, "symbol")
    rejects = src.where(F.col("_n") > 1).drop("_n")
    single = src.where(F.col("_n") == 1).select(
        "symbol", F.col("symbol_name").alias("_s_name"), F.col("type").alias("_s_type"),
        F.lit(True).alias("_in_src"))
    j = watch_list.withColumn("_in_tgt", F.lit(True)).join(single, "symbol", "full")
    merged = j.select(
        "symbol",
        F.when(F.col("_in_src"), F.col("_s_name")).otherwise(F.col("symbol_name")).alias("symbol_name"),
        F.coalesce(F.col("_s_type"), F.col("asset_type")).alias("asset_type"),
        F.when(F.col("_in_tgt"), F.col("is_active")).otherwise(F.lit(True)).alias("is_active"),
        F.when(F.col("_in_tgt"), F.col("added_at")).otherwise(
            F.lit(run_time).cast("timestamp")).alias("added_at"))
    return merged, rejects


def update_where(df: DataFrame, values: dict[str, object],
                 conditions: dict[str, object]) -> DataFrame:
    """Set constant ``values`` on rows where every condition column equals its value.

    A null column (or a null condition value) never matches.
    """
    match: Column = F.lit(True)
    for c, v in conditions.items():
        match = match & F.coalesce(F.col(c) == F.lit(v), F.lit(False))
    return df.withColumns({c: F.when(match, F.lit(v).cast(df.schema[c].dataType))
                          .otherwise(F.col(c)) for c, v in values.items()})


# ---------------------------------------------------------- surrogate keys

def number_in_order(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``_n`` = 0, 1, 2, ... over the rows in ascending ``keys`` order.

    Rows are range-partitioned on the keys and checkpointed, so each range
    keeps its partition id; each range is numbered on its own and shifted by
    the row count of all earlier ranges (one count per range, gathered on
    the driver).  No step puts all rows in one task.
    """
    spark = df.sparkSession
    ranged = (df.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    offsets, total = [], 0
    for part, n in sorted(tuple(r) for r in ranged.groupBy("_part").count().collect()):
        offsets.append((part, total))
        total += n
    off = F.broadcast(spark.createDataFrame(offsets, "_part int, _offset bigint"))
    w = Window.partitionBy("_part").orderBy(*keys)
    return (ranged.join(off, "_part")
            .withColumn("_n", F.col("_offset") + F.row_number().over(w) - 1)
            .drop("_part", "_offset"))


def assign_surrogate_ids(existing: DataFrame, candidates: DataFrame,
                         keys: tuple[str, ...] | list[str] = ("symbol", "asset_type"),
                         id_column: str = "id") -> DataFrame:
    """Existing rows keep their id; new natural keys are numbered above the maximum.

    New keys are numbered 1, 2, 3 above the current maximum in byte order
    of the key, by :func:`number_in_order`.
    """
    k = list(keys)
    present = F.lit(True)
    for c in k:
        present = present & F.col(c).isNotNull()
    new = (candidates.select(*k).where(present).dropDuplicates(k)
           .join(existing.select(*k), k, "left_anti"))
    top = existing.agg(F.coalesce(F.max(id_column), F.lit(0))).first()[0]
    numbered = (number_in_order(new, k)
                .select((F.lit(top) + F.col("_n") + 1).cast("bigint").alias(id_column), *k,
                        F.lit(True).alias("is_new")))
    return existing.select(id_column, *k, F.lit(False).alias("is_new")).unionByName(numbered)


# -------------------------------------------------------------- constraints

VIOLATIONS = ["duplicate_key", "exact_repeat", "orphan_instrument", "bad_frequency_type",
              "bad_frequency", "null_ohlc", "high_below_low"]


def candle_violation_flags(candles: DataFrame, instruments: DataFrame) -> DataFrame:
    """Candle rows with one boolean column per row-level violation."""
    ids = broadcast_if_small(instruments.select(F.col("id").alias("instrument_id"))
                             .distinct().withColumn("_known", F.lit(True)))
    ft, fr = F.col("frequency_type"), F.col("frequency")
    minute_ok = fr.isin(*MINUTE_FREQUENCIES)
    return (candles.join(ids, "instrument_id", "left").withColumns({
        "orphan_instrument": F.col("_known").isNull(),
        "bad_frequency_type": ~ft.isin(*[c for c, _ in FREQUENCY_TYPES]),
        "bad_frequency": F.when(ft == 1, ~minute_ok).otherwise(fr != 1),
        "null_ohlc": F.col("open").isNull() | F.col("high").isNull() | F.col("low").isNull()
        | F.col("close").isNull(),
        "high_below_low": F.coalesce(F.col("high") < F.col("low"), F.lit(False)),
    }).drop("_known"))


def constraint_violations(candles: DataFrame, instruments: DataFrame,
                          keys: list[str] | None = None) -> DataFrame:
    """Each distinct candle row under every kind of violation it has, with its number of ``copies``.

    A repeated key lists all of its rows.  The feed is read once and shuffled once,
    by key, which also brings the copies of a row together.
    """
    keys = keys or CANDLE_KEY
    rows = (candles.repartition(*keys).groupBy(*candles.columns).agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("_of_key", F.sum("copies").over(Window.partitionBy(*keys))))
    flags = candle_violation_flags(rows, instruments).withColumns(
        {"duplicate_key": F.col("_of_key") > 1, "exact_repeat": F.col("copies") > 1})
    kinds = F.array_compact(F.array(*[F.when(F.col(k), F.lit(k)) for k in VIOLATIONS]))
    return flags.select(F.explode(kinds).alias("violation"), "copies", *candles.columns)


def violation_counts(violations: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """How often each kind occurs, 0 included: keys if repeated, spare copies if exact, else rows."""
    repeated = F.col("violation") == "duplicate_key"
    counts = violations.groupBy("violation").agg(
        F.count_distinct(F.when(repeated, F.struct(*(keys or CANDLE_KEY)))).alias("keys"),
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("kinds"))
    n = (F.when(repeated, F.col("keys")).when(F.col("violation") == "exact_repeat", F.col("rows") - F.col("kinds"))
         .otherwise(F.col("rows")))
    every = violations.sparkSession.createDataFrame([(k,) for k in VIOLATIONS], "violation string")
    return (every.join(F.broadcast(counts.select("violation", n.alias("violations"))), "violation", "left")
            .fillna(0, "violations"))


# ----------------------------------------------------------- cascade delete

def cascade_delete(instruments: DataFrame, children: dict[str, DataFrame],
                   doomed: DataFrame, blockers: dict[str, DataFrame] | None = None
                   ) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """Remove the ``doomed`` instrument ids and their child rows.

    Returns the new parent table, the new child tables and one report row
    per removed instrument with the child rows removed with it.  An
    instrument referenced by a blocking table (positions, order legs) is
    reported as blocked and kept, together with its children.
    """
    ids = doomed.select(F.col("instrument_id")).distinct()
    blocked_ids = None
    for b in (blockers or {}).values():
        hit = b.select("instrument_id").distinct().join(ids, "instrument_id", "left_semi")
        blocked_ids = hit if blocked_ids is None else blocked_ids.unionByName(hit).distinct()
    report = ids
    if blocked_ids is not None:
        report = report.join(blocked_ids.withColumn("blocked", F.lit(True)), "instrument_id",
                             "left")
    else:
        report = report.withColumn("blocked", F.lit(None).cast("boolean"))
    report = report.withColumn("blocked", F.coalesce(F.col("blocked"), F.lit(False)))
    removable = report.where(~F.col("blocked")).select("instrument_id")
    rm = broadcast_if_small(removable)
    new_children = {n: c.join(rm, "instrument_id", "left_anti") for n, c in children.items()}
    for name, child in children.items():
        counts = child.join(rm, "instrument_id", "left_semi").groupBy("instrument_id").agg(
            F.count(F.lit(1)).alias(f"{name}_removed"))
        report = report.join(counts, "instrument_id", "left").withColumn(
            f"{name}_removed", F.coalesce(F.col(f"{name}_removed"), F.lit(0)).cast("bigint"))
    new_parent = instruments.join(rm.withColumnRenamed("instrument_id", "id"), "id", "left_anti")
    return new_parent, new_children, report


# ---------------------------------------------------------------- migration

class UnknownCodeError(ValueError):
    """A text code is missing from the dictionary it is recoded by."""


def frequency_type_dictionary(spark) -> DataFrame:
    return spark.createDataFrame(FREQUENCY_TYPES, "id smallint, code string")


def recode_frequency_type(legacy: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Text frequency types to dictionary ids, frequency narrowed to smallint.

    A null code or one outside the dictionary fails the job when the plan runs
    (``raise_error``), so nothing is written.  The dictionary is a handful
    of rows and is broadcast.
    """
    d = F.broadcast(dictionary.select(F.col("code").alias("_code"), F.col("id").alias("_id")))
    j = legacy.join(d, legacy["frequency_type"] == d["_code"], "left")
    code = F.when(F.col("_id").isNotNull(), F.col("_id")).otherwise(F.raise_error(F.concat(
        F.lit("unknown frequency type code: "), F.coalesce("frequency_type", F.lit("null"))))
        .cast("smallint"))
    out = [code.cast("smallint").alias("frequency_type") if c == "frequency_type"
           else F.col(c).cast("smallint").alias("frequency") if c == "frequency"
           else F.col(c) for c in legacy.columns]
    return j.select(*out)


def evolve_schema(df: DataFrame, drop: list[str], casts: dict[str, str] | None = None,
                  add: dict[str, tuple[str, object]] | None = None) -> DataFrame:
    """Drop columns, narrow types and add missing columns with defaults."""
    out = df.drop(*drop)
    if casts:
        out = out.withColumns({c: F.col(c).cast(t) for c, t in casts.items()})
    for c, (t, default) in (add or {}).items():
        if c not in out.columns:
            out = out.withColumn(c, F.lit(default).cast(t))
    return out


# ---------------------------------------------------------------- retention

def retention_purge(candles: DataFrame, horizon: datetime, frequency_type: int = 1) -> DataFrame:
    """Drop candles of ``frequency_type`` older than ``horizon``; keep everything else."""
    old = (F.col("frequency_type") == frequency_type) & (F.col("candle_time") < F.lit(horizon))
    return candles.where(~old)
