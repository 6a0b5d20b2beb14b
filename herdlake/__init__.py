"""Herd telemetry analytics on Spark.

Collar readings from dairy cows arrive as JSON messages on a topic, are
gated and landed as NDJSON batch files, loaded into a typed readings
table, rolled up by hour, six hours and day, compared with the herd to
raise anomaly flags and a health label, scaled and clustered, and used to
train and score models for health, next-day milk yield and fertility.

Every job is a DataFrame -> DataFrame function so that batch and streaming
code share one implementation and Catalyst plans the whole pipeline.
"""

__all__ = ["schema", "session"]
