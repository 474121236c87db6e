"""Read the stored Parquet tables of a data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def register_views(spark: SparkSession, root: str, names: list[str]) -> None:
    """Register stored tables as temp views so SQL can run over them."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
