"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet", **options) -> None:
    """Write ``df`` replacing only the partitions it contains."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.options(**options).format(fmt).save(path)


def read_or_none(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The dataset at ``path``, or None when nothing has been written there yet."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException:
        return None


def start(stream: DataFrame, handler, checkpoint: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start ``handler(batch_df, batch_id)`` over ``stream`` with a checkpoint.

    ``available_now`` processes everything present and stops (a bounded run);
    otherwise the query triggers every ``processing_time`` (default one hour).
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time or "1 hour")
    return writer.start()


LEDGER = "batch long, location string"


def open_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Entries of finished batches as a stream, each once. The ledger is created if there is none.

    Chained streams hand over through a ledger instead of watching each other's files: a batch that is interrupted
    and done again may leave other files than before, but it gets one entry, written after all its output.
    """
    if read_or_none(spark, ledger) is None:
        spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    return spark.readStream.schema(LEDGER).parquet(ledger)


def is_finished(spark: SparkSession, ledger: str, batch: int) -> bool:
    """Whether a batch has its entry. Its output is in use from then on and must not be written again."""
    entries = read_or_none(spark, ledger)
    return entries is not None and not entries.where(F.col("batch") == batch).isEmpty()


def finish(spark: SparkSession, ledger: str, batch: int, location: str) -> None:
    """Enter a batch whose output is complete. One row is one file, which appears whole or not at all."""
    spark.createDataFrame([(batch, location)], LEDGER).coalesce(1).write.mode("append").parquet(ledger)
