"""Training text from chat logs that store a conversation again after every turn.

Each snapshot repeats the turns before it.  Hashes of turn prefixes reveal which
stored conversations begin longer ones; only the longest are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Turns with their ``position`` from 1 and the hashes of all turns up to them.

    Repeated rows count once.  Turns that share a number follow in order of role
    and text, a null number comes first, a null role or text reads as empty.  Rows
    without a conversation id are left out.
    """
    clean = (turns.where("conv_id IS NOT NULL")
             .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text")).distinct())
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    # each turn is hashed with its position, so their combination depends on the order
    place = clean.withColumn("position", F.row_number().over(order))
    for name, seed in (("prefix_1", "a"), ("prefix_2", "b")):
        place = place.withColumn(name, F.bit_xor(F.xxhash64(F.lit(seed), "position", "role", "text")).over(
            order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return place


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Numbered turns of the conversations that no longer one begins with.

    Of equal conversations the one with the smallest id stays.
    """
    numbered = numbered_turns(turns)
    key = ["position", "prefix_1", "prefix_2"]
    last = (numbered.groupBy("conv_id").agg(F.max(F.struct(*key)).alias("last"), F.max("position").alias("turns"))
            .select("conv_id", "last.*"))
    lengths = last.select("conv_id", F.col("position").alias("turns"))
    inner = (numbered.select("conv_id", *key).join(lengths, "conv_id").where("position < turns")
             .select(*key).distinct())
    kept = last.groupBy(*key).agg(F.min("conv_id").alias("conv_id")).join(inner, key, "left_anti")
    return numbered.join(kept.select("conv_id"), "conv_id", "left_semi")


def render(numbered: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``text`` with a marked-up line of role and text for each turn.

    Markers inside a turn's text are broken up, so that no text can pose as a turn.
    """
    safe = lambda c: F.regexp_replace(F.trim(c), r"<\|(im_start|im_end)\|>", "<| $1 |>")
    line = F.concat(F.lit(START), safe("role"), F.lit("\n"), safe("text"), F.lit(END))
    return (numbered.groupBy("conv_id")
            .agg(F.count("*").alias("n_turns"), F.array_sort(F.collect_list(F.struct("position", line.alias("line"))))
                 .alias("lines"))
            .select("conv_id", "n_turns", F.array_join("lines.line", "\n").alias("text")))


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """The stored conversations as training text, without those that longer ones contain."""
    return render(maximal_conversations(spark.read.parquet(f"{root}/conversations.parquet")))
