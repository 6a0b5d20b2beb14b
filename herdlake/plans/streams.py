"""Streaming jobs run to completion over stored tables (replayed as streams).

Each job works in a fresh folder under the session's checkpoint root, runs
with an available-now trigger (process what is there, then stop) and returns
the table it maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from herdlake.operators.ingest import ACCEPTED_COLUMNS
from herdlake.operators.landing import LOADED_COLUMNS
from herdlake.operators.health import FEATURE_COLUMNS
from herdlake.schema import READINGS_COLUMNS
from herdlake.session import scratch_path
from herdlake.sources.tables import stream_table
from herdlake.streaming import collars as SC
from herdlake.streaming import ingest as SI
from herdlake.streaming import readings as SR
from herdlake.streaming.hourly_job import HourlyJob


def stream_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Ingest the stored topic as a stream; the typed accepted records it landed."""
    root = root or scratch_path(spark, "stream-ingest")
    query = SI.start_ingest(
        stream_table(spark, folder, "sensor_messages"),
        f"{root}/landing",
        f"{root}/quarantine",
        f"{root}/accepted",
        f"{root}/checkpoint",
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/accepted").select(*ACCEPTED_COLUMNS)


def stream_readings_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load landed lines as a stream into the readings table; the table's rows."""
    root = root or scratch_path(spark, "stream-load")
    query = SR.start_readings_load(
        stream_table(spark, folder, "landed_lines"), f"{root}/readings", f"{root}/quarantine", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/readings").select(*LOADED_COLUMNS)


def streaming_hourly_rollup(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The hourly rollup maintained from readings read as a stream."""
    root = root or scratch_path(spark, "stream-hourly")
    query = SR.start_hourly_rollup(stream_table(spark, folder, "readings"), f"{root}/partials", f"{root}/hourly", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/hourly").drop("day")


def incremental_features(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The health feature table maintained from readings read as a stream."""
    root = root or scratch_path(spark, "stream-features")
    query = SR.start_incremental_features(
        stream_table(spark, folder, "readings"), f"{root}/partials", f"{root}/hourly", f"{root}/features", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/features").select(*FEATURE_COLUMNS)


def topic_to_features(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The hourly job over the stored topic, from messages to health features; a second run on ``root`` takes in new messages only."""
    job = HourlyJob(spark, root or scratch_path(spark, "hourly-job"))
    job.run(stream_table(spark, folder, "sensor_messages"))
    return job.features()


def silent_collars(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stretches in which a collar sent nothing for more than six hours, from readings read as a stream."""
    root = root or scratch_path(spark, "silent-collars")
    SC.start_collar_watch(stream_table(spark, folder, "readings"), f"{root}/spans", f"{root}/alerts", f"{root}/checkpoint").awaitTermination()
    return SC.current_silences(spark, f"{root}/spans")


def deduplicated_readings(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each distinct reading once, stored from readings read as a stream."""
    root = root or scratch_path(spark, "readings-once")
    SC.start_deduplication(stream_table(spark, folder, "readings"), f"{root}/readings", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/readings").select(READINGS_COLUMNS)
