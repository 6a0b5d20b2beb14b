"""Reports: data quality, herd dashboards, prediction monitoring, training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdlake.operators import change_points as C
from herdlake.operators import health as H
from herdlake.operators import monitoring as M
from herdlake.operators import quality as Q
from herdlake.operators import rollups as R
from herdlake.operators import summaries as S
from herdlake.operators import training as T
from herdlake.operators.partitioning import materialize
from herdlake.sources.tables import read_table
from herdlake.plans.models import export_predictions


def _readings(spark, folder):
    return read_table(spark, folder, "readings")


def _features(spark, folder):
    return H.health_features(_readings(spark, folder))


def readings_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: total, complete, incomplete and NaN-carrying readings."""
    return Q.readings_completeness(_readings(spark, folder))


def duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings present more than once, with their number of copies."""
    return Q.duplicate_readings(_readings(spark, folder))


def hour_stamp_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose hour stamp disagrees with their own timestamp."""
    return Q.hour_stamp_mismatches(_readings(spark, folder))


def hourly_herd_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Complete readings and reporting cows per hour."""
    return Q.hourly_herd_coverage(_readings(spark, folder))


def approx_active_cows_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reporting cows per hour."""
    return Q.approx_active_cows_per_hour(_readings(spark, folder))


def herd_metric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate daily herd percentiles of each metric."""
    return Q.herd_metric_quantiles(_readings(spark, folder))


def approx_median_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median fill values per metric."""
    return Q.approx_median_impute(_readings(spark, folder))


def collar_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cow-days with readings from a collar registered to another id."""
    return Q.collar_mismatch_report(_readings(spark, folder))


def health_status_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cows per hour in each health status."""
    return S.health_status_hourly_counts(_features(spark, folder))


def daily_flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cow-hours and anomaly flags per day."""
    return S.daily_flag_counts(_features(spark, folder))


def heat_stress_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours of heat stress in the herd, with the share of cows in fever."""
    return S.heat_stress_hours(_features(spark, folder))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Cow-hours whose health status changed since the previous observed hour."""
    return S.status_transitions(_features(spark, folder))


def at_risk_streaks(spark: SparkSession, folder: str, min_hours: int = 3) -> DataFrame:
    """Runs of consecutive observed cow-hours that are not healthy, for herd alerts."""
    return S.at_risk_streaks(_features(spark, folder), min_hours)


def cow_health_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each cow's hours by health status."""
    return S.cow_health_summary(_features(spark, folder))


def next_day_yield_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Daily means paired with next-day milk yield."""
    return T.next_day_yield_pairs(R.daily_rollup(R.hourly_rollup(_readings(spark, folder))))


def fertility_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Fertility labels joined to hourly means."""
    return T.fertility_training_rows(_features(spark, folder), read_table(spark, folder, "fertility_labels"))


def prediction_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Label-share drift between consecutive prediction runs."""
    return M.prediction_drift(read_table(spark, folder, "model_predictions"))


def yield_forecast_error(spark: SparkSession, folder: str) -> DataFrame:
    """Error of stored milk-yield forecasts against actual daily yield."""
    daily = R.daily_rollup(R.hourly_rollup(_readings(spark, folder)))
    return M.yield_forecast_error(read_table(spark, folder, "model_predictions"), daily)


def last_reading_before_label(spark: SparkSession, folder: str) -> DataFrame:
    """Fertility observations with each cow's last reading before them."""
    return T.last_reading_before_label(_readings(spark, folder), read_table(spark, folder, "fertility_labels"))


def cow_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Hours when a cow's metrics shift lastingly against the herd."""
    return C.cow_change_points(R.cow_hour_vs_herd(materialize(R.hourly_rollup(_readings(spark, folder)), "hourly")))


def forecast_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Drift between consecutive runs of numeric forecasts."""
    return M.forecast_drift(read_table(spark, folder, "model_predictions"))


def prediction_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Stored health and fertility predictions against what was observed."""
    return M.prediction_confusion(
        read_table(spark, folder, "model_predictions"), _features(spark, folder), read_table(spark, folder, "fertility_labels")
    )


def message_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of accepted topic messages, their value types, and when they appeared."""
    return M.message_field_profile(read_table(spark, folder, "sensor_messages"))


def prediction_export(spark: SparkSession, folder: str, model: str = "cow_health") -> DataFrame:
    """One model's stored predictions as export records."""
    return M.prediction_export(read_table(spark, folder, "model_predictions"), model)


def run_prediction_export(spark: SparkSession, folder: str, path: str, model: str = "cow_health") -> DataFrame:
    """Write one model's stored predictions as NDJSON, one folder per prediction day.

    A rerun replaces the folders of the days it writes and leaves other days.
    """
    rows = M.distinct_predictions(read_table(spark, folder, "model_predictions").where(F.col("model") == model))
    export_predictions(rows.drop("model"), path)
    return spark.read.json(path)
