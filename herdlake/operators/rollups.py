"""Complete-reading filter and the hourly, six-hour, daily and herd rollups.

The coarser rollups average the *hourly means* without weights: a cow's hour
with one reading counts as much as an hour with twenty, and every cow counts
once in the herd mean of its hour. That is part of the meaning of these
tables, so they are computed from the hourly rollup, never from raw readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdlake.functions.time import utc_date, utc_hour, utc_six_hour
from herdlake.schema import COMPLETE_COLUMNS, METRICS

HOURLY_MEANS = {m: f"avg_{m}" for m in METRICS}

SIX_HOUR_NAMES = {
    "temperature": "six_hour_avg_temp",
    "humidity": "six_hour_avg_humidity",
    "activity_level": "six_hour_avg_activity",
    "heart_rate": "six_hour_avg_heart_rate",
    "rumination_minutes": "six_hour_avg_rumination",
    "milk_yield": "six_hour_avg_milk_yield",
}

DAILY_NAMES = {
    "temperature": "daily_avg_temp",
    "humidity": "daily_avg_humidity",
    "activity_level": "daily_avg_activity",
    "heart_rate": "daily_avg_heart_rate",
    "rumination_minutes": "daily_avg_rumination",
    "milk_yield": "daily_avg_milk_yield",
}

HERD_NAMES = {
    "temperature": "herd_avg_temperature",
    "humidity": "herd_avg_humidity",
    "activity_level": "herd_avg_activity_level",
    "heart_rate": "herd_avg_heart_rate",
    "rumination_minutes": "herd_avg_rumination",
    "milk_yield": "herd_avg_milk_yield",
}


def is_complete() -> Column:
    """True when every column the feature job needs is non-null (NaN counts as present)."""
    cond = F.lit(True)
    for c in COMPLETE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def complete_readings(readings: DataFrame) -> DataFrame:
    """Readings usable by the feature job, with ``hour_ts`` truncated to the UTC hour.

    Exact repeats are kept (each counts) and NaN is a value, so ``dropna`` is
    not used. The filter is a conjunction of IS NOT NULL tests that Parquet
    can prune on.
    """
    return (
        readings.where(is_complete())
        .select(
            "cow_id",
            utc_hour("hour_ts").alias("hour_ts"),
            *METRICS,
            "is_ruminating",
        )
    )


def base_projection(readings: DataFrame) -> DataFrame:
    """Complete readings with ``event_ts`` (reading time to whole seconds) beside the hour.

    ``event_ts`` rounds the fractional epoch seconds to the nearest second,
    halves away from zero; Spark's cast alone would truncate, hence the
    explicit ``round``. Grouping always uses
    the supplied ``hour_ts``, so no rollup reads ``event_ts`` and Catalyst
    prunes it from their plans.
    """
    complete = readings.where(is_complete())
    return complete.select(
        "cow_id",
        F.timestamp_seconds(F.round("timestamp").cast("long")).alias("event_ts"),
        utc_hour("hour_ts").alias("hour_ts"),
        *METRICS,
        "is_ruminating",
        "sensor_id_transformed",
    )


def hourly_rollup(readings: DataFrame) -> DataFrame:
    """One row per cow and UTC hour: six metric means, ruminating and record counts.

    The aggregate is algebraic, so Spark combines map-side before the shuffle
    on (cow_id, hour_ts); a cow that sends a third of all readings still spreads
    over one key per hour.
    """
    base = complete_readings(readings)
    return base.groupBy("cow_id", "hour_ts").agg(
        *[F.avg(m).alias(HOURLY_MEANS[m]) for m in METRICS],
        F.count_if(F.col("is_ruminating")).alias("ruminating_count"),
        F.count(F.lit(1)).alias("records_count"),
    )


def _mean_of_hourly(hourly: DataFrame, keys: list, names: dict, count_names: tuple | None) -> DataFrame:
    aggs = [F.avg(HOURLY_MEANS[m]).alias(names[m]) for m in METRICS]
    if count_names:
        aggs += [
            F.sum("ruminating_count").alias(count_names[0]),
            F.sum("records_count").alias(count_names[1]),
        ]
    return hourly.groupBy(*keys).agg(*aggs)


def six_hour_rollup(hourly: DataFrame) -> DataFrame:
    """Each cow's hourly means averaged over epoch-aligned six-hour buckets, counts summed."""
    return _mean_of_hourly(
        hourly.withColumn("six_hour_window", utc_six_hour("hour_ts")),
        ["cow_id", "six_hour_window"],
        SIX_HOUR_NAMES,
        ("six_hour_ruminating_count", "six_hour_record_count"),
    )


def daily_rollup(hourly: DataFrame) -> DataFrame:
    """Each cow's hourly means averaged over UTC days, counts summed (milk yield averaged)."""
    return _mean_of_hourly(
        hourly.withColumn("day", utc_date("hour_ts")),
        ["cow_id", "day"],
        DAILY_NAMES,
        ("daily_ruminating_count", "daily_record_count"),
    )


def herd_benchmarks(hourly: DataFrame) -> DataFrame:
    """The herd's mean of cows' hourly means, one row per hour; the whole table is one herd.

    The aggregate is algebraic: each task combines its cow-hours per hour
    before the shuffle, so the busiest hour costs one partial row per task.
    """
    return _mean_of_hourly(hourly, ["hour_ts"], HERD_NAMES, None)


def with_herd_means(hourly: DataFrame) -> DataFrame:
    """Add the herd's mean of hourly means for each cow-hour's hour.

    The herd table is a partially aggregated group-by (one small partial row
    per task and hour, so even an hour holding a third of all cow-hours costs
    no single task more than its share) joined back on the hour. It has one
    row per hour, so adaptive execution broadcasts it once measured, and falls
    back to a sort-merge join if the hour range were ever too large.
    ``hourly`` should be a stored table or a materialized frame, since it is
    read by both sides.
    """
    return hourly.join(herd_benchmarks(hourly), "hour_ts", "inner")


def cow_hour_vs_herd(hourly: DataFrame) -> DataFrame:
    """Each cow-hour's six means beside the herd's means for the same hour (``hourly`` read twice)."""
    return with_herd_means(hourly).select("cow_id", "hour_ts", *HOURLY_MEANS.values(), *HERD_NAMES.values())
