"""Writers for stored tables: write modes, partition-scoped rewrites, CSV export.

Rewrites never read and overwrite the same files in one job: changed
partitions are first written to a staging folder, then swapped in with
dynamic partition overwrite, so only those partitions are replaced.  This
assumes one writer per table and is not atomic across partitions, so every
job that uses it is safe to rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantlake.session import work_path

WRITE_MODES = {"fail": "errorifexists", "replace": "overwrite", "append": "append"}


class TargetExistsError(RuntimeError):
    """Mode ``fail`` was asked for and the target already exists."""


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def crowded_folders(spark: SparkSession, path: str, most_files: int) -> list[str]:
    """Folders of the table at ``path`` that hold more than ``most_files`` files.

    The files are listed and not opened: this format reads a file only for its content column.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    folders = files.groupBy(F.regexp_replace("path", "/[^/]*$", "").alias("folder")).count()
    return [r["folder"] for r in folders.where(F.col("count") > most_files).collect()]


def write_table(df: DataFrame, path: str, mode: str = "append",
                partition_by: list[str] | None = None,
                sort_by: list[str] | None = None) -> None:
    """Write with the loader's modes: ``fail``, ``replace`` or ``append``.

    ``fail`` raises before anything is written when the target exists.
    ``sort_by`` orders rows within each written partition (after the
    partition columns), so Parquet statistics can skip row groups.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {sorted(WRITE_MODES)}")
    if mode == "fail" and path_exists(df.sparkSession, path):
        raise TargetExistsError(f"target {path} exists")
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    df = _sorted(df, partition_by, sort_by)
    writer = df.write.mode(WRITE_MODES[mode])
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_new(rows: DataFrame, path: str, keys: list[str]) -> None:
    """Append those rows whose keys the table at ``path`` lacks, so a rerun adds nothing.

    Null keys equal each other.
    """
    spark = rows.sparkSession
    if path_exists(spark, path):
        stored = spark.read.schema(rows.schema).parquet(path).select(*[F.col(k).alias(f"_{k}") for k in keys])
        same = F.lit(True)
        for k in keys:
            same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
        rows = rows.join(stored, same, "left_anti")
    write_table(rows, path)


def _sorted(df: DataFrame, partition_by: list[str] | None, sort_by: list[str] | None) -> DataFrame:
    if not sort_by:
        return df
    return df.sortWithinPartitions(*(partition_by or []), *sort_by)


def rewrite_partitions(spark: SparkSession, new_rows: DataFrame, path: str,
                       partition_by: list[str], sort_by: list[str] | None = None) -> None:
    """Replace exactly the partitions present in ``new_rows``; others are not touched.

    ``new_rows`` may be computed from the table at ``path``; it is staged
    first so that the overwrite never reads the files it replaces, and the
    staging copy is removed once the swap is done.  The rebalance hint lets
    adaptive execution write few files per partition while still splitting
    a skewed one.
    """
    staging = work_path(spark, "staging")
    (_sorted(new_rows.hint("rebalance", *partition_by), partition_by, sort_by)
     .write.mode("overwrite").partitionBy(*partition_by).parquet(staging))
    (_sorted(spark.read.schema(new_rows.schema).parquet(staging), partition_by, sort_by)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    _delete(spark, staging)


def publish(spark: SparkSession, staging: str, path: str) -> None:
    """Give a complete folder its final name in one step; ``path`` must not exist yet."""
    jvm = spark.sparkContext._jvm
    source, target = (jvm.org.apache.hadoop.fs.Path(p) for p in (staging, path))
    fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target):
        raise TargetExistsError(f"target {path} exists")
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"could not move {staging} to {path}")


def _delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created (a staging copy), once it is no longer read."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def remove_own_partitions(spark: SparkSession, path: str, specs: list[dict[str, object]]) -> int:
    """Delete partition folders of a table this run created (emptied partitions).

    Dynamic overwrite cannot empty a partition, so a job that removes every
    row of one drops its folder here.  Only call it on a table folder made
    by the same run.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    for spec in specs:
        sub = "/".join(f"{k}={v}" for k, v in spec.items())
        p = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{sub}")
        fs = p.getFileSystem(conf)
        if fs.exists(p) and fs.delete(p, True):
            removed += 1
    return removed


def empty_partition(rows: DataFrame, path: str, spec: dict[str, object]) -> None:
    """Overwrite one partition of a table that has the columns of ``rows`` with no rows.

    A dynamic overwrite replaces only partitions that get rows.
    """
    sub = "/".join(f"{k}={v}" for k, v in spec.items())
    rows.drop(*spec).limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{sub}")


def _csv_ready(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.date_format(F.to_utc_timestamp(f.name, F.current_timezone()),
                                      "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """CSV folders with a header line, one folder per partition value.

    UTF-8, comma separated, timestamps as ISO-8601 UTC text, nulls as empty
    fields.  Rows are first rebalanced on the partition columns, so a folder
    gets about one file (adaptive execution still splits an oversized one)
    instead of one per upstream task.
    """
    (_csv_ready(df).hint("rebalance", *partition_by).write.mode("errorifexists")
     .partitionBy(*partition_by)
     .option("header", True).option("encoding", "UTF-8").option("sep", ",")
     .option("nullValue", "").option("emptyValue", "\"\"").csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV folders written by :func:`export_csv` back with declared types."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (spark.read.schema(text_schema).option("header", True).option("encoding", "UTF-8")
           .option("nullValue", "").csv(path))
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.col(f.name).try_cast("timestamp").alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return raw.select(*cols)
