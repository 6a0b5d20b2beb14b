"""Streams over the raw readings: alerts for silent collars, and each reading stored once.

Neither keeps a state store or a watermark, as readings can arrive however late.
What has been seen lies in tables, and a batch reads only what it can touch. Its output carries its
number, so a batch that is done again after a failure replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from herdlake.functions.time import utc_date
from herdlake.operators.partitioning import materialize
from herdlake.schema import READINGS_COLUMNS
from herdlake.streaming.common import read_or_none, replace_partitions, start

LIMIT = 6 * 3600.0  # seconds without a reading
COLLAR = "sensor_id_transformed"


def active_spans(spans: DataFrame, limit: float) -> DataFrame:
    """Join each collar's spans (``begin`` to ``end``) that lie no more than ``limit`` apart.

    The result doesn't depend on the order or grouping in which spans are joined, so batches can be merged one by one.
    """
    order = Window.partitionBy(COLLAR).orderBy("begin", "end")
    so_far = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    parted = spans.withColumn("_new", F.coalesce(F.col("begin") - so_far > limit, F.lit(True)).cast("int"))
    parted = parted.withColumn("_span", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return parted.groupBy(COLLAR, "_span").agg(F.min("begin").alias("begin"), F.max("end").alias("end")).drop("_span")


def reading_spans(readings: DataFrame, limit: float) -> DataFrame:
    """Active spans of readings. Those within half a limit become one span before anything is sorted, so a busy collar stays small."""
    at = F.col("timestamp")
    seen = readings.where(F.col(COLLAR).isNotNull() & at.isNotNull() & ~F.isnan(at))
    short = seen.groupBy(COLLAR, F.floor(at / (limit / 2))).agg(F.min(at).alias("begin"), F.max(at).alias("end"))
    return active_spans(short.select(COLLAR, "begin", "end"), limit)


def silences(spans: DataFrame, limit: float) -> DataFrame:
    """Stretches between a collar's spans, and after its last one if that is more than ``limit`` before any collar's latest reading."""
    following = F.lead("begin").over(Window.partitionBy(COLLAR).orderBy("begin"))
    latest = F.lit(spans.agg(F.max("end")).first()[0])
    rows = spans.select(COLLAR, F.col("end").alias("silent_from"), following.alias("silent_to"))
    rows = rows.withColumn("silent_seconds", F.coalesce("silent_to", latest) - F.col("silent_from"))
    return rows.where(F.col("silent_seconds") > limit)


def watch_collars(batch: DataFrame, batch_id: int, spans_path: str, alerts_path: str, limit: float = LIMIT) -> None:
    """Take in one batch of readings and alert for every silence that has no alert yet.

    The spans of all collars, one row per silence and collar, are kept twice: a batch reads those of the one before and writes the others.
    """
    spark = batch.sparkSession
    known, spans = read_or_none(spark, spans_path), reading_spans(batch, limit)
    if known is not None:
        before = known.where((F.col("slot") == (batch_id + 1) % 2) & (F.col("load_batch") == batch_id - 1))
        spans = active_spans(spans.union(before.select(COLLAR, "begin", "end")), limit)
    spans = materialize(spans, "collar-spans")
    found, alerted = silences(spans, limit), read_or_none(spark, alerts_path)
    if alerted is not None:
        earlier = alerted.where(F.col("load_batch") != batch_id).select(COLLAR, "silent_from")
        found = found.join(earlier, [COLLAR, "silent_from"], "left_anti")
    replace_partitions(found.withColumn("load_batch", F.lit(batch_id).cast("long")), alerts_path, ["load_batch"])
    marked = spans.withColumns({"load_batch": F.lit(batch_id).cast("long"), "slot": F.lit(batch_id % 2)})
    replace_partitions(marked, spans_path, ["slot"])


def current_silences(spark: SparkSession, spans_path: str, limit: float = LIMIT) -> DataFrame:
    """Every silence as it stands after all readings that have arrived; late ones may have shortened or cancelled alerts."""
    spans = spark.read.parquet(spans_path)
    last = spans.agg(F.max("load_batch")).first()[0]
    return silences(spans.where(F.col("load_batch") == last), limit)


def start_collar_watch(readings: DataFrame, spans_path: str, alerts_path: str, checkpoint: str, limit: float = LIMIT, **trigger) -> StreamingQuery:
    """Watch a stream of readings for silent collars."""
    return start(readings, lambda df, number: watch_collars(df, number, spans_path, alerts_path, limit), checkpoint, **trigger)


def reading_day() -> Column:
    """The UTC day of a reading's own timestamp, as text; ``none`` without a usable one."""
    at = F.col("timestamp")
    usable = at.between(-6e10, 2e11)  # years 69 to 8307; NaN is above
    return F.when(usable, utc_date(F.timestamp_seconds(F.when(usable, at))).cast("string")).otherwise(F.lit("none"))


def store_once(batch: DataFrame, batch_id: int, path: str) -> None:
    """Append the readings of a batch that aren't stored yet.

    Copies are equal in every column, null to null and NaN to NaN, so they share a day: only the batch's days are read.
    """
    spark = batch.sparkSession
    fresh = materialize(batch.select(READINGS_COLUMNS).dropDuplicates().withColumn("reading_day", reading_day()), "readings-once")
    stored = read_or_none(spark, path)
    if stored is not None:
        days = [row[0] for row in fresh.select("reading_day").distinct().collect()]
        stored = stored.where(F.col("reading_day").cast("string").isin(days) & (F.col("load_batch") != batch_id)).alias("stored")
        same = [F.col(f"fresh.{c}").eqNullSafe(F.col(f"stored.{c}")) for c in READINGS_COLUMNS]
        fresh = fresh.alias("fresh").join(stored, same, "left_anti")
    replace_partitions(fresh.withColumn("load_batch", F.lit(batch_id).cast("long")), path, ["reading_day", "load_batch"])


def start_deduplication(readings: DataFrame, path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Store each reading of a stream once, however late its copies arrive."""
    return start(readings, lambda df, number: store_once(df, number, path), checkpoint, **trigger)
