"""Herd-relative anomaly flags, the sudden-drop flag and the health label.

Comparisons follow SQL semantics with one twist: Spark orders NaN above every
number, so ``x < NaN`` would be true. A comparison that touches NaN (or null)
is false here, as the flags are defined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdlake.operators.partitioning import materialize
from herdlake.operators.rollups import HERD_NAMES, HOURLY_MEANS, hourly_rollup, with_herd_means
from herdlake.schema import (
    ACTIVITY_SHARE,
    AT_RISK,
    HEALTHY,
    HEART_RATE_DROP,
    HEART_RATE_HIGH,
    HEART_RATE_LOW,
    RUMINATION_DROP,
    RUMINATION_SHARE,
    TEMP_ABOVE_HERD,
    UNWELL,
)

FEATURE_COLUMNS = [
    "cow_id",
    "feature_hour",
    *HOURLY_MEANS.values(),
    "temp_flag",
    "heart_rate_flag",
    "rumination_flag",
    "low_activity_flag",
    "sudden_drop_flag",
    "health_status",
]


def _finite(*cols: Column) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~F.isnan(c)
    return cond


def greater(a: Column, b: Column) -> Column:
    """``a > b``, false when either side is null or NaN."""
    return F.coalesce((a > b) & _finite(a, b), F.lit(False))


def less(a: Column, b: Column) -> Column:
    """``a < b``, false when either side is null or NaN."""
    return F.coalesce((a < b) & _finite(a, b), F.lit(False))


def health_label(temp_flag: Column, heart_rate_flag: Column, rumination_flag: Column) -> Column:
    """``healthy`` with no fever, heart-rate or rumination flag; ``at-risk`` with fever or
    heart-rate flag; otherwise ``unwell`` (low rumination alone). Activity and
    sudden drops never change the label."""
    return (
        F.when(~temp_flag & ~heart_rate_flag & ~rumination_flag, F.lit(HEALTHY))
        .when(temp_flag | heart_rate_flag, F.lit(AT_RISK))
        .otherwise(F.lit(UNWELL))
    )


def previous_hour_window() -> Window:
    return Window.partitionBy("cow_id").orderBy("hour_ts")


def hourly_deltas(hourly: DataFrame) -> DataFrame:
    """Change of heart rate and rumination since each cow's previous *observed* hour.

    Missing hours are not filled: the previous row may be days old. Both lags
    share one window, so Spark sorts each cow's hours once. A cow has at most
    one row per hour, so the window partition of even the busiest collar stays
    bounded by the number of hours in the table.
    """
    w = previous_hour_window()
    hr, rum = HOURLY_MEANS["heart_rate"], HOURLY_MEANS["rumination_minutes"]
    return hourly.select(
        "cow_id",
        "hour_ts",
        hr,
        rum,
        F.lag("hour_ts").over(w).alias("previous_hour"),
        (F.col(hr) - F.lag(hr).over(w)).alias("heart_rate_change"),
        (F.col(rum) - F.lag(rum).over(w)).alias("rumination_change"),
    )


def heart_rate_and_rumination() -> Column:
    """The two means whose sudden drop raises a flag."""
    return F.struct(F.col(HOURLY_MEANS["heart_rate"]).alias("hr"), F.col(HOURLY_MEANS["rumination_minutes"]).alias("rum"))


def flag_hours(cow_vs_herd: DataFrame) -> DataFrame:
    """Add the five flags and the label to cow-hours that carry their herd means.

    The sudden-drop flag compares with the cow's previous observed hour: the
    one before among the rows, or what a column ``previous`` of
    :func:`heart_rate_and_rumination` says, for rows that aren't all of a cow's hours.
    """
    rows = cow_vs_herd
    if "previous" not in rows.columns:
        rows = rows.withColumn("previous", F.lag(heart_rate_and_rumination()).over(previous_hour_window()))
    with_changes = rows.select(
        "*",
        (F.col(HOURLY_MEANS["heart_rate"]) - F.col("previous.hr")).alias("_hr_change"),
        (F.col(HOURLY_MEANS["rumination_minutes"]) - F.col("previous.rum")).alias("_rum_change"),
    )
    avg = {m: F.col(c) for m, c in HOURLY_MEANS.items()}
    herd = {m: F.col(c) for m, c in HERD_NAMES.items()}
    flagged = with_changes.select(
        "cow_id",
        F.col("hour_ts").alias("feature_hour"),
        *HOURLY_MEANS.values(),
        greater(avg["temperature"], herd["temperature"] + F.lit(TEMP_ABOVE_HERD)).alias("temp_flag"),
        (less(avg["heart_rate"], F.lit(HEART_RATE_LOW)) | greater(avg["heart_rate"], F.lit(HEART_RATE_HIGH))).alias(
            "heart_rate_flag"
        ),
        less(avg["rumination_minutes"], F.lit(RUMINATION_SHARE) * herd["rumination_minutes"]).alias("rumination_flag"),
        less(avg["activity_level"], F.lit(ACTIVITY_SHARE) * herd["activity_level"]).alias("low_activity_flag"),
        (less(F.col("_hr_change"), F.lit(HEART_RATE_DROP)) | less(F.col("_rum_change"), F.lit(RUMINATION_DROP))).alias(
            "sudden_drop_flag"
        ),
    )
    return flagged.withColumn(
        "health_status", health_label(F.col("temp_flag"), F.col("heart_rate_flag"), F.col("rumination_flag"))
    ).select(*FEATURE_COLUMNS)


def health_features_from_hourly(hourly: DataFrame) -> DataFrame:
    """The feature table from a stored or materialized hourly rollup: one row per observed cow-hour."""
    return flag_hours(with_herd_means(hourly))


def health_features(readings: DataFrame) -> DataFrame:
    """Each cow's hourly means, five anomaly flags and health label, hour by hour.

    Plan: one scan (pruned, null filters pushed) -> partial aggregate ->
    shuffle by (cow, hour) -> final aggregate, written once to the checkpoint
    folder -> herd group-by with partial aggregation -> join on the hour
    (broadcast at run time) -> shuffle by cow -> one sort -> previous-hour
    window -> project. No step puts a whole hour or a whole cow's readings in
    one task: a cow has at most one row per hour after the rollup.
    """
    return health_features_from_hourly(materialize(hourly_rollup(readings), "hourly"))
