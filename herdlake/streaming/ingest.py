"""Topic -> gated, converted records landed as NDJSON batch files.

The source is any stream of topic records (``value`` binary plus partition
and offset): ``topic_stream`` reads a live topic; ``stream_table`` in
``herdlake.sources.tables`` replays stored topic records. Each micro-batch
is decoded once and written to three places, all keyed by the micro-batch id:

* accepted records as ``<landing>/<YYYY-MM-DD_HH-MM>/batch-<id>/batch_<n>.ndjson``
  (the folder is the UTC flush minute, at most ``records_per_file`` lines per
  file; unknown keys and nulls are kept);
* rejected messages with partition, offset, reason and raw value under
  ``<quarantine>/load_batch=<id>/``;
* accepted records as typed rows under ``<accepted>/load_batch=<id>/``.

The flush minute of a batch is recorded before its files are written, so a
replayed batch lands in the same folder and overwrites its own files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from herdlake.operators import ingest as I
from herdlake.operators.partitioning import spread
from herdlake.schema import DEFAULT_TOPIC, LANDED_SUFFIX, RECORDS_PER_FILE
from herdlake.streaming.common import read_or_none, replace_partitions, start

MESSAGES_PER_TASK = 100_000  # decoded messages are kept in memory, near 1 KB each


def topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str = DEFAULT_TOPIC, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a topic from the earliest offset (needs Spark's Kafka connector on the classpath)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def _flush_minute(spark: SparkSession, landing: str, batch_id: int) -> str:
    log = f"{landing}/_flush_log"
    earlier = read_or_none(spark, log)
    if earlier is not None:
        hit = earlier.where(F.col("load_batch") == batch_id).select("minute").first()
        if hit:
            return hit[0]
    minute = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d_%H-%M")
    entry = spark.createDataFrame([(minute, batch_id)], "minute string, load_batch long")
    replace_partitions(entry, log, ["load_batch"])
    return minute


def name_files(spark: SparkSession, folder: str) -> None:
    """Name the text files just written to ``folder`` ``batch_1.ndjson`` and so on, as loaders and validators expect.

    A replayed batch overwrites the whole folder first, so each name is free.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    written = sorted(f.getPath().getName() for f in files.listStatus(path(folder)) if f.getPath().getName().startswith("part-"))
    for number, name in enumerate(written, 1):
        if not files.rename(path(folder, name), path(folder, f"batch_{number}{LANDED_SUFFIX}")):
            raise OSError(f"{folder}/{name} can't be renamed")


def land_batch(
    batch: DataFrame, batch_id: int, landing: str, quarantine: str, accepted: str | None = None, records_per_file: int = RECORDS_PER_FILE
) -> str:
    """Decode one micro-batch and write its landed files, quarantine rows and, if asked for, typed rows; the folder of its files."""
    spark = batch.sparkSession
    decoded = I.decode_messages(spread(batch, MESSAGES_PER_TASK)).persist()
    try:
        minute = _flush_minute(spark, landing, batch_id)
        lines = decoded.where(F.col("status") == I.ACCEPTED).select(I.landed_text(decoded).alias("value"))
        target = f"{landing}/{minute}/batch-{batch_id}"
        lines.write.mode("overwrite").option("maxRecordsPerFile", records_per_file).text(target)
        name_files(spark, target)
        rejected = I.quarantine_rows(decoded).withColumn("load_batch", F.lit(batch_id).cast("long"))
        replace_partitions(rejected, quarantine, ["load_batch"])
        if accepted:
            typed = I.typed_accepted(decoded).withColumn("load_batch", F.lit(batch_id).cast("long"))
            replace_partitions(typed, accepted, ["load_batch"])
        return target
    finally:
        decoded.unpersist()


def start_ingest(messages: DataFrame, landing: str, quarantine: str, accepted: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run the ingest stream; with ``available_now`` it stops once no new message is left."""
    return start(messages, lambda df, bid: land_batch(df, bid, landing, quarantine, accepted), checkpoint, available_now)


def ingest_report(spark: SparkSession, quarantine: str, accepted: str) -> DataFrame:
    """Accepted and rejected counts over everything the stream has landed."""
    acc = read_or_none(spark, accepted)
    rej = read_or_none(spark, quarantine)
    n_acc = acc.count() if acc is not None else 0
    n_rej = rej.count() if rej is not None else 0
    return spark.createDataFrame([(I.ACCEPTED, n_acc), (I.REJECTED, n_rej)], "status string, messages long")
