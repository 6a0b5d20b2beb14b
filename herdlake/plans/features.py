"""Feature jobs over the readings table: rollups, herd benchmarks, flags, labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from herdlake.functions.time import utc_date
from herdlake.operators import health as H
from herdlake.operators import rollups as R
from herdlake.operators.partitioning import materialize
from herdlake.sources.tables import read_table


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per cow and UTC hour of complete readings: six means and two counts."""
    return R.hourly_rollup(readings(spark, folder))


def six_hour_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Each cow's hourly means averaged over six-hour buckets."""
    return R.six_hour_rollup(R.hourly_rollup(readings(spark, folder)))


def daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Each cow's hourly means averaged over UTC days."""
    return R.daily_rollup(R.hourly_rollup(readings(spark, folder)))


def herd_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """The herd's hourly mean of cows' hourly means."""
    return R.herd_benchmarks(R.hourly_rollup(readings(spark, folder)))


def cow_hour_vs_herd(spark: SparkSession, folder: str) -> DataFrame:
    """Each cow-hour beside the herd's means of the same hour."""
    return R.cow_hour_vs_herd(materialize(R.hourly_rollup(readings(spark, folder)), "hourly"))


def hourly_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Heart-rate and rumination change since each cow's previous observed hour."""
    return H.hourly_deltas(R.hourly_rollup(readings(spark, folder)))


def health_features(spark: SparkSession, folder: str) -> DataFrame:
    """The health feature table: hourly means, five flags and a label per cow-hour."""
    return H.health_features(readings(spark, folder))


def write_by_day(df: DataFrame, path: str, time_column: str, mode: str = "overwrite") -> None:
    """Write a table partitioned by the UTC day of ``time_column``.

    Overwrite is dynamic: only the days present in ``df`` are replaced, so a
    rerun for some days leaves the other days as they are. Rows are
    rebalanced by day before writing: few files per day, while adaptive
    execution splits a day that holds a large share of the rows over several
    tasks instead of one.
    """
    out = df if "day" in df.columns else df.withColumn("day", utc_date(time_column))
    out.hint("rebalance", "day").write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def write_hourly_table(hourly: DataFrame, path: str) -> None:
    """Persist the hourly rollup partitioned by day of ``hour_ts``."""
    write_by_day(hourly, path, "hour_ts")


def write_feature_table(features: DataFrame, path: str) -> None:
    """Persist the feature table partitioned by day of ``feature_hour``."""
    write_by_day(features, path, "feature_hour")
