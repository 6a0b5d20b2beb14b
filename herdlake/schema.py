"""Schemas, column lists and thresholds shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The six sensor metrics, in the order the scaler and the models use them.
METRICS = [
    "temperature",
    "humidity",
    "activity_level",
    "heart_rate",
    "rumination_minutes",
    "milk_yield",
]

# Keys every landed NDJSON line must hold, in the order the first missing one is reported.
REQUIRED_LINE_KEYS = [
    "temperature",
    "humidity",
    "timestamp",
    "activity_level",
    "heart_rate",
    "rumination_minutes",
    "location_x",
    "location_y",
    "milk_yield",
    "is_ruminating",
    "sensor_id_transformed",
]

# Keys a topic message must carry (a null value is fine) to be accepted.
IDENTITY_KEYS = ["cow_id", "sensor_id_transformed"]

# Columns that must all be non-null for a reading to enter the feature job.
COMPLETE_COLUMNS = [
    "cow_id",
    "temperature",
    "humidity",
    "timestamp",
    "hour_ts",
    "activity_level",
    "heart_rate",
    "rumination_minutes",
    "milk_yield",
    "is_ruminating",
    "sensor_id_transformed",
]

# Anomaly thresholds of the health feature job.
TEMP_ABOVE_HERD = 1.0  # degrees above the herd's hourly mean
HEART_RATE_LOW = 55.0  # beats per minute
HEART_RATE_HIGH = 90.0
RUMINATION_SHARE = 0.8  # of the herd's hourly mean
ACTIVITY_SHARE = 0.7  # of the herd's hourly mean
HEART_RATE_DROP = -15.0  # change since the previous observed hour
RUMINATION_DROP = -30.0

# Health labels.
HEALTHY = "healthy"
AT_RISK = "at-risk"
UNWELL = "unwell"
HEALTH_LABELS = [HEALTHY, AT_RISK, UNWELL]

# Landing defaults: topic name, records per landed file, file suffix.
DEFAULT_TOPIC = "sensor-data"
RECORDS_PER_FILE = 3000
RECORDS_PER_RUN = 30000
LANDED_SUFFIX = ".ndjson"

# A reading as it travels on the topic and in landed files (JSON types).
READING_JSON_SCHEMA = T.StructType(
    [
        T.StructField("cow_id", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("timestamp", T.DoubleType()),
        T.StructField("hour_ts", T.StringType()),
        T.StructField("activity_level", T.DoubleType()),
        T.StructField("heart_rate", T.DoubleType()),
        T.StructField("rumination_minutes", T.DoubleType()),
        T.StructField("location_x", T.DoubleType()),
        T.StructField("location_y", T.DoubleType()),
        T.StructField("milk_yield", T.DoubleType()),
        T.StructField("is_ruminating", T.BooleanType()),
        T.StructField("sensor_id_transformed", T.LongType()),
        T.StructField("temperature_unit", T.StringType()),
    ]
)

# The typed readings table.
READINGS_SCHEMA = T.StructType(
    [
        T.StructField("cow_id", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("timestamp", T.DoubleType()),
        T.StructField("hour_ts", T.TimestampType()),
        T.StructField("activity_level", T.DoubleType()),
        T.StructField("heart_rate", T.DoubleType()),
        T.StructField("rumination_minutes", T.DoubleType()),
        T.StructField("location_x", T.DoubleType()),
        T.StructField("location_y", T.DoubleType()),
        T.StructField("milk_yield", T.DoubleType()),
        T.StructField("is_ruminating", T.BooleanType()),
        T.StructField("sensor_id_transformed", T.LongType()),
        T.StructField("temperature_unit", T.StringType()),
    ]
)

READINGS_COLUMNS = [f.name for f in READINGS_SCHEMA.fields]

# Raw records of a topic, as a topic reader returns them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Lines of landed batch files.
LANDED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
