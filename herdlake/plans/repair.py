"""Repair readings that slipped through ingest in Fahrenheit, and the health features they distorted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdlake.functions.time import utc_date, utc_hour
from herdlake.operators.health import FEATURE_COLUMNS, flag_hours, health_features_from_hourly, heart_rate_and_rumination
from herdlake.operators.ingest import fahrenheit_to_celsius
from herdlake.operators.partitioning import materialize
from herdlake.operators.rollups import complete_readings, hourly_rollup, with_herd_means
from herdlake.plans.features import write_feature_table
from herdlake.session import scratch_path
from herdlake.sources.tables import read_table

CHANGING = ["avg_temperature", "temp_flag", "health_status"]


def in_fahrenheit() -> F.Column:
    return F.coalesce(F.col("temperature_unit").isin("F", "f"), F.lit(False))


def in_celsius(readings: DataFrame) -> DataFrame:
    """Readings with every temperature in Celsius."""
    celsius = fahrenheit_to_celsius(F.col("temperature"))
    return readings.withColumns(
        {
            "temperature": F.when(in_fahrenheit(), celsius).otherwise(F.col("temperature")),
            "temperature_unit": F.when(in_fahrenheit(), "C").otherwise(F.col("temperature_unit")),
        }
    )


def changed_features(readings: DataFrame, repaired: DataFrame, hourly: DataFrame, features: DataFrame) -> DataFrame:
    """Cow-hours with a repaired reading, or whose flag or status changes, with their old and new values.

    ``hourly`` and ``features`` are those of ``readings``. Only cow-hours with a repaired reading are averaged anew, and
    only hours that hold one are compared with the herd again. Temperature plays no part in sudden drops, so
    no earlier hours are needed.
    """
    touched = materialize(complete_readings(readings.where(in_fahrenheit())).select("cow_id", "hour_ts").distinct(), "repaired-hours")
    again = repaired.withColumn("hour_ts", utc_hour("hour_ts")).join(touched, ["cow_id", "hour_ts"], "left_semi")
    means = hourly_rollup(again).select("cow_id", "hour_ts", F.struct("avg_temperature").alias("repaired"))
    hours = hourly.join(touched.select("hour_ts").distinct(), "hour_ts", "left_semi").join(means, ["cow_id", "hour_ts"], "left")
    mean = F.when(F.col("repaired").isNotNull(), F.col("repaired.avg_temperature")).otherwise(F.col("avg_temperature"))
    hours = materialize(hours.withColumn("avg_temperature", mean), "hours-again")
    new = flag_hours(with_herd_means(hours).withColumn("previous", heart_rate_and_rumination()))
    new = new.select("cow_id", "feature_hour", *(F.col(c).alias(f"new_{c}") for c in CHANGING))
    marks = touched.select("cow_id", F.col("hour_ts").alias("feature_hour"), F.lit(True).alias("touched"))
    old = features.select("cow_id", "feature_hour", *(F.col(c).alias(f"old_{c}") for c in CHANGING))
    both = old.join(new, ["cow_id", "feature_hour"]).join(marks, ["cow_id", "feature_hour"], "left")
    both = both.where("touched or old_temp_flag != new_temp_flag or old_health_status != new_health_status")
    return both.select("cow_id", "feature_hour", *(f"{age}_{c}" for c in CHANGING for age in ("old", "new")))


def update_features(changes: DataFrame, path: str) -> None:
    """Rewrite the days of the feature table at ``path`` that ``changes`` touch."""
    table = changes.sparkSession.read.parquet(path)
    days = changes.select(utc_date("feature_hour").alias("day")).distinct()
    rows = table.join(days, "day", "left_semi").join(changes.withColumn("changed", F.lit(True)), ["cow_id", "feature_hour"], "left")
    rows = rows.withColumns({c: F.when(F.col("changed"), F.col(f"new_{c}")).otherwise(F.col(c)) for c in CHANGING})
    # Stored first: a table can't be read while it is written.
    write_feature_table(materialize(rows.select(*FEATURE_COLUMNS), "updated-days"), path)


def fahrenheit_repair(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the repaired readings and the feature table brought up to date; the cow-hours that differ.

    Below ``root`` lie the tables ``readings`` and ``features``; they must not exist yet.
    """
    root = (root or scratch_path(spark, "fahrenheit-repair")).rstrip("/")
    readings = read_table(spark, folder, "readings")
    in_celsius(readings).write.parquet(f"{root}/readings")
    hourly = materialize(hourly_rollup(readings), "hourly")
    write_feature_table(health_features_from_hourly(hourly), f"{root}/features")
    features = spark.read.parquet(f"{root}/features")
    changes = materialize(changed_features(readings, spark.read.parquet(f"{root}/readings"), hourly, features), "changed-features")
    update_features(changes, f"{root}/features")
    return changes
