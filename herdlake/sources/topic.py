"""Publishing readings to a topic as unkeyed UTF-8 JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdlake.functions.time import utc_text
from herdlake.schema import DEFAULT_TOPIC, READINGS_COLUMNS


def reading_messages(readings: DataFrame) -> DataFrame:
    """One ``(key, value)`` message per reading: null key, JSON object of all 14 columns.

    Every column is present in the object (nulls are written as JSON null,
    NaN too, since JSON has no NaN); ``hour_ts`` is ``YYYY-MM-DD HH:MM:SS`` in
    UTC. Serialisation is a JVM expression, so publishing stays a map-only job.
    """
    fields = []
    for f in readings.schema.fields:
        if f.name not in READINGS_COLUMNS:
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        elif isinstance(f.dataType, T.TimestampType):
            c = utc_text(c)
        fields.append(c.alias(f.name))
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return readings.select(F.lit(None).cast("binary").alias("key"), F.encode(value, "UTF-8").alias("value"))


def publish(messages: DataFrame, bootstrap_servers: str, topic: str = DEFAULT_TOPIC) -> None:
    """Send messages to a topic (needs Spark's Kafka connector on the classpath)."""
    messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save()
