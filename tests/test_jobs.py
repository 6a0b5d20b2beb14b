"""Jobs that persist their results: written tables, saved models, exports."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from herdlake.operators import health as H
from herdlake.operators import rollups as R
from herdlake.plans import features, models, reports
from herdlake.sources.tables import read_table


def _fresh():
    return tempfile.mkdtemp(prefix="herdlake-test-")


def test_feature_and_hourly_tables_are_partitioned_by_day(spark, data_root):
    folder = f"{data_root}/odd"
    root = _fresh()
    feats = features.health_features(spark, folder)
    features.write_feature_table(feats, f"{root}/features")
    back = spark.read.parquet(f"{root}/features")
    assert "day" in back.columns
    assert sorted(d for d in os.listdir(f"{root}/features") if d.startswith("day="))
    assert back.drop("day").exceptAll(feats).count() == 0 and back.count() == feats.count()
    hourly = features.hourly_rollup(spark, folder)
    features.write_hourly_table(hourly, f"{root}/hourly")
    again = spark.read.parquet(f"{root}/hourly")
    assert again.drop("day").exceptAll(hourly).count() == 0 and again.count() == hourly.count()


def test_daily_scoring_reload_and_rerun(spark, data_root):
    folder = f"{data_root}/sf0.001"
    root = _fresh()
    when = dt.datetime(2026, 11, 9, 0, 0)
    kwargs = dict(prediction_time=when, model_path=f"{root}/model", predictions_path=f"{root}/pred", export_path=f"{root}/export")
    first = models.daily_scoring(spark, folder, retrain=True, **kwargs)
    second = models.daily_scoring(spark, folder, retrain=False, **kwargs)
    assert first.count() > 0
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    stored = spark.read.parquet(f"{root}/pred")
    assert stored.count() == first.count()
    exported = spark.read.json(f"{root}/export")
    assert exported.count() == first.count()
    assert exported.where(~F.col("prediction_time").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$")).count() == 0
    with pytest.raises(ValueError):
        models.daily_scoring(spark, folder, retrain=False, prediction_time=when)


def test_prediction_export_folders_per_day(spark, data_root):
    folder = f"{data_root}/odd"
    root = _fresh()
    out = reports.run_prediction_export(spark, folder, f"{root}/export")
    days = [d for d in os.listdir(f"{root}/export") if d.startswith("prediction_day=")]
    assert days
    written = out.count()
    assert written == reports.prediction_export(spark, folder).count()
    reports.run_prediction_export(spark, folder, f"{root}/export")
    assert spark.read.json(f"{root}/export").count() == written
    line = spark.read.text(f"{root}/export").first().value
    assert "predicted_value" in json.loads(line)


def test_models_save_and_reload(spark, data_root):
    folder = f"{data_root}/odd"
    root = _fresh()
    out = models.health_classifier(spark, folder, model_path=f"{root}/health")
    held = H.health_features(read_table(spark, folder, "readings"))
    last = held.agg(F.max(F.to_date("feature_hour"))).first()[0]
    again = PipelineModel.load(f"{root}/health").transform(held.where(F.to_date("feature_hour") == F.lit(last)))
    assert again.select("cow_id", "feature_hour", "health_status", "predicted_label").exceptAll(out).count() == 0
    yields = models.milk_yield_forecast(spark, folder, model_path=f"{root}/yield")
    assert yields.count() > 0
    assert PipelineModel.load(f"{root}/yield") is not None
    daily = R.daily_rollup(R.hourly_rollup(read_table(spark, folder, "readings")))
    assert daily.count() > 0
