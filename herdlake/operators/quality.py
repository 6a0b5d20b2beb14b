"""Data-quality reports on the readings table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdlake.functions.time import epoch_seconds_hour, utc_date, utc_hour
from herdlake.operators.rollups import complete_readings, is_complete
from herdlake.schema import METRICS, READINGS_COLUMNS


def _any_nan(cols) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.isnan(F.col(c)), F.lit(False))
    return cond


def readings_completeness(readings: DataFrame) -> DataFrame:
    """Per UTC day of ``hour_ts``: total, complete, incomplete and complete-with-NaN rows.

    Rows without ``hour_ts`` form one row with a null day.
    """
    complete = is_complete()
    return (
        readings.select(utc_date("hour_ts").alias("day"), complete.alias("_complete"), _any_nan(METRICS).alias("_nan"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if("_complete").alias("complete_rows"),
            F.count_if(~F.col("_complete")).alias("incomplete_rows"),
            F.count_if(F.col("_complete") & F.col("_nan")).alias("nan_rows"),
        )
    )


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Groups of rows equal in all 14 columns (null equals null, NaN equals NaN) with two or more copies.

    Grouping keys already treat nulls as one value and NaN as one value; a
    group holding a third of the table is still only one partial count per
    task before the shuffle.
    """
    return (
        readings.groupBy(*READINGS_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def hour_stamp_mismatches(readings: DataFrame) -> DataFrame:
    """Readings whose supplied ``hour_ts`` is not exactly the UTC hour of their ``timestamp``."""
    reading_hour = epoch_seconds_hour("timestamp")
    rows = readings.where(F.col("timestamp").isNotNull() & F.col("hour_ts").isNotNull()).select(
        "cow_id", "timestamp", "hour_ts", reading_hour.alias("reading_hour")
    )
    return rows.where(~F.col("hour_ts").eqNullSafe(F.col("reading_hour")))


def hourly_herd_coverage(readings: DataFrame) -> DataFrame:
    """Per hour: complete readings and the number of distinct cows among them."""
    return complete_readings(readings).groupBy("hour_ts").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("cow_id").alias("cows"),
    )


def approx_active_cows_per_hour(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per hour: exact reading count and a HyperLogLog++ estimate of distinct cows.

    Incomplete rows count as long as ``cow_id`` and ``hour_ts`` are present.
    The sketch is merged map-side, so the cost is one small sketch per task
    and hour whatever the number of cows.
    """
    rows = readings.where(F.col("cow_id").isNotNull() & F.col("hour_ts").isNotNull())
    return rows.groupBy(utc_hour("hour_ts").alias("hour_ts")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("cow_id", rsd).alias("cows_estimate"),
    )


def _stack_metrics(wide: DataFrame, keys: list, fields: list) -> DataFrame:
    """Turn per-metric columns ``<metric>__<field>`` into one row per metric."""
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(m).alias("metric"), *[F.col(f"{m}__{f}").alias(f) for f in fields])
                for m in METRICS
            ]
        )
    )
    return wide.select(*keys, rows.alias("_r")).select(*keys, "_r.*")


def herd_metric_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC day and metric: non-NaN value count and approximate 5th, 50th, 95th percentiles.

    One aggregation per day computes all six metrics' sketches side by side
    (no 6x row expansion); ``accuracy=10000`` keeps the rank error near 0.01%
    of the count, inside the 1% budget.
    """
    base = complete_readings(readings).withColumn("day", utc_date("hour_ts"))
    aggs = []
    for m in METRICS:
        value = F.when(~F.isnan(m), F.col(m))
        aggs.append(F.count(value).alias(f"{m}__n_values"))
        aggs.append(F.percentile_approx(value, [0.05, 0.5, 0.95], accuracy).alias(f"{m}__q"))
    wide = base.groupBy("day").agg(*aggs)
    for m in METRICS:
        wide = wide.withColumns(
            {
                f"{m}__p05": F.col(f"{m}__q")[0],
                f"{m}__p50": F.col(f"{m}__q")[1],
                f"{m}__p95": F.col(f"{m}__q")[2],
            }
        )
    return _stack_metrics(wide, ["day"], ["n_values", "p05", "p50", "p95"])


def approx_median_impute(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per metric: present and missing value counts and an approximate median fill value.

    Null and NaN are missing. One global aggregate carries six quantile
    sketches; the rank error is about ``1/accuracy`` of the present count.
    """
    aggs = []
    for m in METRICS:
        present = F.when(~F.isnan(m), F.col(m))
        aggs.append(F.count(present).alias(f"{m}__present"))
        aggs.append(F.count(F.lit(1)).alias(f"{m}__rows"))
        aggs.append(F.percentile_approx(present, 0.5, accuracy).alias(f"{m}__fill_value"))
    wide = readings.agg(*aggs)
    for m in METRICS:
        wide = wide.withColumn(f"{m}__missing", F.col(f"{m}__rows") - F.col(f"{m}__present"))
    return _stack_metrics(wide, [], ["present", "missing", "fill_value"])


def collar_mismatch_report(readings: DataFrame) -> DataFrame:
    """Per cow and UTC day: readings, readings whose collar id differs from the cow id, and those collars.

    A collar reporting under another cow's id points at a swapped or
    reassigned collar. Rows lacking either id or ``hour_ts`` are left out.
    Only cow-days with at least one mismatch are listed; the collar list is
    the distinct mismatching collar ids, sorted (bounded by the collars worn
    by one cow in one day).
    """
    rows = readings.where(
        F.col("cow_id").isNotNull() & F.col("sensor_id_transformed").isNotNull() & F.col("hour_ts").isNotNull()
    )
    other = F.col("sensor_id_transformed") != F.col("cow_id")
    per_day = rows.groupBy("cow_id", utc_date("hour_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(other).alias("mismatched_readings"),
        F.array_sort(F.collect_set(F.when(other, F.col("sensor_id_transformed")))).alias("other_collars"),
    )
    return per_day.where(F.col("mismatched_readings") > 0)
