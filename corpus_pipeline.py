"""From raw documents to a training mix: five stages, each working on what the one before kept.

Toxic documents go, then all but one of each class of near-duplicates, then
documents with benchmark items.  Personal data is replaced, and the sources are
interleaved at their target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantlake.llm.decontamination import drop_leaked
from quantlake.llm.mixing import in_mix_order, mix, target_weights
from quantlake.llm.near_duplicates import keep_first_copies
from quantlake.llm.privacy import replace_personal_data
from quantlake.llm.toxicity import drop_toxic
from quantlake.session import work_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_toxic(spark, docs, sf_dir)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_first_copies(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_leaked(spark, docs, sf_dir)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return replace_personal_data(docs, "quantlake")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return in_mix_order(mix(docs, target_weights(docs)))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_copies),
    ("decontamination", without_benchmarks),
    ("personal_data", without_personal_data),
    ("mixing", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each one's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
