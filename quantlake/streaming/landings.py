"""Load landed vendor responses once each, as their files arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def load_new_landings(spark: SparkSession, source: str, progress: str,
                      load: Callable[[DataFrame, int], None], files_per_load: int | None = None) -> None:
    """Pass every landing file that ``progress`` doesn't record yet to ``load``, then stop.

    ``load(landed, number)`` gets all new files together, or ``files_per_load`` at a
    time, with a number that goes up by one.  Files are recorded once it returns.  If
    it fails, the next run repeats it with the same files and number, so it should
    write what it appends under that number.
    """
    source = source.rstrip("/")
    # a stream takes a single file as well as a folder only by a pattern
    pattern = f"{source[:-1]}[{source[-1]}]"
    stream = spark.readStream.schema(spark.read.parquet(source).schema)
    if files_per_load:
        stream = stream.option("maxFilesPerTrigger", files_per_load)
    (stream.parquet(pattern).writeStream.foreachBatch(load)
     .option("checkpointLocation", progress).trigger(availableNow=True).start().awaitTermination())
