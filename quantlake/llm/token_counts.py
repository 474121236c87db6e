"""Token counts of documents, without making token ids for them.

A tokenizer works on each run of non-space text by itself.  So every distinct run
is tokenized once, and a document's count is the sum over its runs of how often
each occurs times its tokens.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
REMEMBERED_RUNS = 500_000


def token_count(text: Column, tokenizer_json: str) -> Column:
    """Tokens of a text under a tokenizer that never joins text across white space.

    Special tokens are neither added nor treated otherwise than the tokenizer does
    by default.  Null and empty texts have none.  ``tokenizer_json`` is the
    tokenizer's definition, which goes to the executors with the plan.
    """
    @F.arrow_udf("long")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"       # each core has a task of its own
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokens: dict[str, int] = {}
        for column in columns:
            totals = []
            for start in range(0, len(column), 256):
                frequencies = [Counter((t or "").replace("\n", " ").split(" "))
                               for t in column.slice(start, 256).to_pylist()]
                if len(tokens) > REMEMBERED_RUNS:
                    tokens = {}                              # bounds memory; runs are then counted again
                new = list({run for f in frequencies for run in f if run not in tokens})
                tokens.update(zip(new, map(len, tokenizer.encode_batch_fast(new, add_special_tokens=False))))
                totals += [sum(tokens[run] * n for run, n in f.items()) for f in frequencies]
            yield pa.array(totals, pa.int64())

    return count(text)


def document_tokens(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Bytes and tokens of every stored document, and whether they exceed the context length."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, TOKENIZER), encoding="utf-8") as file:
        definition = file.read()
    text = F.coalesce("text", F.lit(""))
    return (spark.read.parquet(f"{root}/documents.parquet")
            .select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                    token_count(text, definition).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))
