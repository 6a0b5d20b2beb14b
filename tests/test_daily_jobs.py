"""The daily model run and the clustering jobs over small tables."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from herdlake.plans import models
from herdlake.plans.features import health_features


def test_daily_model_run(spark, sf_mid, tmp_path, monkeypatch):
    root = str(tmp_path)
    first = models.daily_model_run(spark, sf_mid, root=root)
    day = first.where("model = 'cow_health'").agg(F.max(F.to_date("feature_hour"))).first()[0]
    hours = health_features(spark, sf_mid).withColumn("day", F.to_date("feature_hour")).cache()
    today = {(f"cow_{r.cow_id}", r.feature_hour): r.health_status for r in hours.where(F.col("day") == F.lit(day)).collect()}
    rows = defaultdict(dict)
    for r in first.collect():
        assert r.prediction_time == dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        assert (r.predicted_label is None) == (r.model == "milk_yield") == (r.predicted_value is not None)
        assert rows[r.model].setdefault((r.cow_id, r.feature_hour), r.predicted_label or r.predicted_value) is not None
    assert rows["cow_health"].keys() == rows["fertility"].keys() == today.keys()
    tomorrow = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
    assert rows["milk_yield"].keys() == {(cow, tomorrow) for cow, _ in today}
    earlier = Counter(r.health_status for r in hours.where(F.col("day") < F.lit(day)).collect()).most_common(1)[0][0]
    right = sum(rows["cow_health"][key] == status for key, status in today.items())
    assert right > sum(status == earlier for status in today.values())

    def same(retrain, **arguments):
        again = models.daily_model_run(spark, sf_mid, retrain=retrain, root=root, **arguments)
        return again.exceptAll(first).count() == 0 and again.count() == first.count()

    assert same(retrain=False)
    stored = spark.read.parquet(f"{root}/predictions/milk_yield")
    assert stored.count() == len(rows["milk_yield"])  # the second run replaced the first
    assert spark.read.json(f"{root}/exports/fertility").count() == len(today)

    # A run that fails after its first model leaves the stored set in use.
    whole, saved = models._save, []

    def save(model, path, replace=False):
        if saved:
            raise OSError("made up for this test")
        saved.append(path)
        whole(model, path, replace)

    with monkeypatch.context() as broken:
        broken.setattr(models, "_save", save)
        with pytest.raises(OSError):
            models.daily_model_run(spark, sf_mid, day=day - dt.timedelta(days=2), root=root)
    assert same(retrain=False)

    # On the first day there is nothing to learn from.
    start = hours.agg(F.min("day")).first()[0]
    assert models.daily_model_run(spark, sf_mid, day=start, root=root).count() == 0


def test_daily_model_run_needs_stored_models(spark, sf_small, tmp_path):
    with pytest.raises(ValueError, match="retrain"):
        models.daily_model_run(spark, sf_small, retrain=False, root=str(tmp_path))
