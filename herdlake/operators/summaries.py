"""Dashboard summaries of the health feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdlake.functions.time import utc_date
from herdlake.schema import AT_RISK, HEALTHY, UNWELL

FLAGS = ["temp_flag", "heart_rate_flag", "rumination_flag", "low_activity_flag", "sudden_drop_flag"]


def health_status_hourly_counts(features: DataFrame) -> DataFrame:
    """Cows per hour in each health status (a cow has one feature row per hour)."""
    return features.groupBy("feature_hour", "health_status").agg(F.count(F.lit(1)).alias("cows"))


def daily_flag_counts(features: DataFrame) -> DataFrame:
    """Cow-hours and the count of each anomaly flag per UTC day."""
    return features.groupBy(utc_date("feature_hour").alias("day")).agg(
        F.count(F.lit(1)).alias("cow_hours"),
        *[F.count_if(f).alias(f.replace("_flag", "_flags")) for f in FLAGS],
    )


def status_transitions(features: DataFrame) -> DataFrame:
    """Cow-hours whose status differs from the cow's previous observed hour."""
    w = Window.partitionBy("cow_id").orderBy("feature_hour")
    with_prev = features.select(
        "cow_id",
        "feature_hour",
        F.lag("feature_hour").over(w).alias("previous_hour"),
        F.lag("health_status").over(w).alias("previous_status"),
        "health_status",
    )
    return with_prev.where(F.col("previous_hour").isNotNull() & (F.col("previous_status") != F.col("health_status")))


def cow_health_summary(features: DataFrame) -> DataFrame:
    """Per cow: observed hours, hours in each status, first and last hour."""
    status = F.col("health_status")
    return features.groupBy("cow_id").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if(status == HEALTHY).alias("healthy_hours"),
        F.count_if(status == AT_RISK).alias("at_risk_hours"),
        F.count_if(status == UNWELL).alias("unwell_hours"),
        F.min("feature_hour").alias("first_hour"),
        F.max("feature_hour").alias("last_hour"),
    )


def at_risk_streaks(features: DataFrame, min_hours: int = 3) -> DataFrame:
    """Runs of at least ``min_hours`` consecutive observed cow-hours that are not healthy.

    "Consecutive" follows the cow's observed hours, as the sudden-drop flag
    does: a gap without readings does not end a run. Each run is an island
    found by the difference of two row numbers per cow, so the work is one
    sort of each cow's hourly rows. ``at_risk_hours`` counts the run's hours
    labelled at-risk (the rest are unwell).
    """
    w = Window.partitionBy("cow_id").orderBy("feature_hour")
    sick = F.col("health_status") != F.lit(HEALTHY)
    ws = Window.partitionBy("cow_id", "_sick").orderBy("feature_hour")
    marked = features.select("cow_id", "feature_hour", "health_status", sick.alias("_sick")).withColumn(
        "_island", F.row_number().over(w) - F.row_number().over(ws)
    )
    runs = marked.where("_sick").groupBy("cow_id", "_island").agg(
        F.min("feature_hour").alias("start_hour"),
        F.max("feature_hour").alias("end_hour"),
        F.count(F.lit(1)).alias("hours"),
        F.count_if(F.col("health_status") == AT_RISK).alias("at_risk_hours"),
    )
    return runs.where(F.col("hours") >= min_hours).select("cow_id", "start_hour", "end_hour", "hours", "at_risk_hours")


def heat_stress_hours(features: DataFrame, threshold: float = 94) -> DataFrame:
    """Hours whose temperature-humidity index, from the herd's own means, exceeds ``threshold``, with the fever share.

    NaN values are left out of the means; hours without any temperature or humidity give no row. The
    threshold is for body temperature, not for air.
    """
    hours = features.groupBy("feature_hour").agg(
        *[F.avg(F.when(~F.isnan(c), F.col(c))).alias("herd_" + c) for c in ("avg_temperature", "avg_humidity")],
        F.count("*").alias("cows"),
        F.count_if("temp_flag").alias("fever_cows"),
    )
    t, h = F.col("herd_avg_temperature"), F.col("herd_avg_humidity")
    index = (1.8 * t + 32) - (0.55 - 0.0055 * h) * (1.8 * t - 26)
    hours = hours.withColumn("stress_index", index).withColumn("fever_share", F.col("fever_cows") / F.col("cows"))
    return hours.where(F.col("stress_index") > threshold).select(
        "feature_hour", "herd_avg_temperature", "herd_avg_humidity", "stress_index", "cows", "fever_cows", "fever_share"
    )
