"""Model jobs: train, hold out the last days, score, and the daily scoring run."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdlake.functions.time import iso_utc, utc_date, utc_text
from herdlake.operators import health as H
from herdlake.operators import models as MD
from herdlake.operators import rollups as R
from herdlake.operators import training as T
from herdlake.operators.partitioning import materialize
from herdlake.session import scratch_path
from herdlake.sources.tables import read_table
from herdlake.streaming.common import finish, read_or_none

PREDICTIONS = "model string, cow_id string, feature_hour timestamp, predicted_label string, predicted_value double, prediction_time timestamp"


def _features(spark, folder):
    """Feature rows, stored: fitting and scoring read them many times."""
    return materialize(H.health_features(read_table(spark, folder, "readings")), "features")


def _save(model: PipelineModel, path: str | None, replace: bool = False) -> None:
    """Store a fitted model; only a job whose purpose is to refresh a stored model replaces one."""
    if path:
        writer = model.write()
        (writer.overwrite() if replace else writer).save(path)


def health_classifier(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Random-forest health labels for the held-out days, beside the true labels."""
    out, model = MD.health_classifier(_features(spark, folder))
    _save(model, model_path)
    return out


def milk_yield_forecast(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Random-forest next-day milk yield for the held-out pairs."""
    hourly = materialize(R.hourly_rollup(read_table(spark, folder, "readings")), "hourly")
    pairs = materialize(T.next_day_yield_pairs(R.daily_rollup(hourly)), "yield-pairs")
    out, model = MD.milk_yield_forecast(pairs, MD.last_full_day(hourly, "hour_ts"))
    _save(model, model_path)
    return out


def fertility_classifier(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Gradient-boosted fertility labels for the held-out last day of labelled hours."""
    features = H.health_features(read_table(spark, folder, "readings"))
    rows = materialize(T.fertility_training_rows(features, read_table(spark, folder, "fertility_labels")), "labelled-hours")
    out, model = MD.fertility_classifier(rows)
    _save(model, model_path)
    return out


def daily_scoring(
    spark: SparkSession,
    folder: str,
    day: dt.date | None = None,
    prediction_time: dt.datetime | None = None,
    retrain: bool = True,
    model_path: str | None = None,
    predictions_path: str | None = None,
    export_path: str | None = None,
) -> DataFrame:
    """Score one day's cow-hours with the health model, retraining it first when asked.

    ``day`` defaults to the last day with features and ``prediction_time`` to
    midnight after it, so a rerun with the same stored model gives the same
    rows. With ``retrain`` the model is fitted on earlier days and stored at
    ``model_path``; otherwise it is loaded from there. Predictions replace the
    rows of the same ``prediction_time`` in ``predictions_path`` and are
    exported as NDJSON under ``export_path``.
    """
    features = _features(spark, folder)
    day = day or features.agg(F.max(utc_date("feature_hour"))).first()[0]
    prediction_time = prediction_time or dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    when = utc_date("feature_hour")
    if retrain:
        model = MD.fit_health_model(features.where(when < F.lit(day)))
        _save(model, model_path, replace=True)
    else:
        if not model_path:
            raise ValueError("model_path is required when retrain is false")
        model = PipelineModel.load(model_path)
    scored = MD.score_health(model, features.where(when == F.lit(day)), prediction_time)
    if predictions_path:
        write_predictions(scored, predictions_path)
    if export_path:
        export_predictions(scored, export_path)
    return scored


DAILY_MODELS = ["cow_health", "milk_yield", "fertility"]


def _fit_or_none(fit, rows: DataFrame) -> PipelineModel | None:
    return None if rows.isEmpty() else fit(rows)


def _publish(spark: SparkSession, models: dict[str, PipelineModel | None], root: str) -> None:
    """Store a set of models under a new version and enter it. Until then, and if storing fails, the earlier set stays in use."""
    version = time.time_ns() // 1000
    for name, model in models.items():
        _save(model, f"{root}/{version}/{name}" if model else None)
    finish(spark, f"{root}/versions", version, ",".join(name for name, model in models.items() if model))


def _published(spark: SparkSession, root: str) -> dict[str, PipelineModel]:
    """The set of models that was stored last."""
    versions = read_or_none(spark, f"{root}/versions")
    if versions is None:
        raise ValueError(f"no models are stored in {root}: run with retrain first")
    latest = versions.orderBy(F.desc("batch")).first()
    return {name: PipelineModel.load(f"{root}/{latest.batch}/{name}") for name in latest.location.split(",") if name}


def daily_model_run(
    spark: SparkSession,
    folder: str,
    day: dt.date | None = None,
    prediction_time: dt.datetime | None = None,
    retrain: bool = True,
    root: str | None = None,
) -> DataFrame:
    """Score one day with the health, milk-yield and fertility models, retraining all three first when asked.

    ``day`` defaults to the last full day and ``prediction_time`` to midnight after it. With ``retrain`` the models are
    fitted on the rows of earlier days; a model without any predicts nothing. They are stored below ``root`` as one set, which comes
    into use only when it is complete. Otherwise the last set is loaded. Rows: one health status and one fertility label
    per cow-hour of the day, and one forecast per cow for the day after. They replace those of the same
    prediction time in the tables ``root/predictions/<model>``, and are exported as NDJSON below ``root/exports``.
    """
    root = (root or scratch_path(spark, "daily-models")).rstrip("/")
    hourly = materialize(R.hourly_rollup(read_table(spark, folder, "readings")), "hourly")
    features, daily = materialize(H.health_features_from_hourly(hourly), "features"), R.daily_rollup(hourly)
    day = day or MD.last_full_day(features, "feature_hour")
    if day is None:  # no complete reading at all
        return spark.createDataFrame([], PREDICTIONS)
    prediction_time = prediction_time or dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    when = utc_date("feature_hour")
    if retrain:
        labelled = T.fertility_training_rows(features, read_table(spark, folder, "fertility_labels"))
        pairs = T.next_day_yield_pairs(daily).where(~F.isnan("next_day_milk_yield"))
        models = {
            "cow_health": _fit_or_none(MD.fit_health_model, features.where(when < F.lit(day))),
            "milk_yield": _fit_or_none(MD.fit_yield_model, materialize(pairs.where(F.col("day") < F.lit(day)), "yield-pairs")),
            "fertility": _fit_or_none(MD.fit_fertility_model, materialize(labelled.where(when < F.lit(day)), "labelled-hours")),
        }
        _publish(spark, models, f"{root}/models")
    models, today = _published(spark, f"{root}/models"), features.where(when == F.lit(day))
    next_day = F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)).alias("feature_hour")
    none = {"predicted_label": F.lit(None).cast("string"), "predicted_value": F.lit(None).cast("double")}
    scored = []
    if "cow_health" in models:
        scored.append(MD.predict_health(models["cow_health"], today).withColumn("model", F.lit("cow_health")))
    if "fertility" in models:
        scored.append(MD.predict_fertility(models["fertility"], today).withColumn("model", F.lit("fertility")))
    if "milk_yield" in models:
        forecast = models["milk_yield"].transform(daily.where(F.col("day") == F.lit(day)))
        scored.append(forecast.select("cow_id", next_day, F.col("predicted_yield").alias("predicted_value"), F.lit("milk_yield").alias("model")))
    cow, run = F.concat(F.lit("cow_"), F.col("cow_id").cast("string")).alias("cow_id"), F.lit(prediction_time).alias("prediction_time")
    predictions = spark.createDataFrame([], PREDICTIONS)
    for rows in scored:
        columns = [name if name in rows.columns else column.alias(name) for name, column in none.items()]
        predictions = predictions.union(rows.select("model", cow, "feature_hour", *columns, run))
    predictions = materialize(predictions, "predictions")
    for name in models:
        own = predictions.where(F.col("model") == name)
        write_predictions(own, f"{root}/predictions/{name}")
        export_predictions(own, f"{root}/exports/{name}")
    return predictions


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Append to the prediction table, replacing any earlier rows of the same prediction time."""
    run = utc_text("prediction_time", "yyyyMMdd'T'HHmmss")
    predictions.withColumn("run", run).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(path)


def export_predictions(predictions: DataFrame, path: str) -> None:
    """NDJSON records with ISO-8601 UTC times, one folder per prediction day, replaced on rerun."""
    out = predictions.select(
        "cow_id",
        iso_utc("feature_hour").alias("feature_hour"),
        "predicted_label",
        *([F.col("predicted_value")] if "predicted_value" in predictions.columns else []),
        iso_utc("prediction_time").alias("prediction_time"),
        utc_date("prediction_time").cast("string").alias("prediction_day"),
    )
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("prediction_day").option("ignoreNullFields", "false").json(path)
