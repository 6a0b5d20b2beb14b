"""Jobs that hand data on to each other, with messages and lines made up for these tests."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F
from herdlake.operators import health as H
from herdlake.operators import summaries as S
from herdlake.plans import streams
from herdlake.schema import MESSAGE_SCHEMA
from herdlake.sources.tables import read_table, stream_table
from herdlake.streaming import readings as SR
from tests.helpers import assert_frames_match

UTC = dt.timezone.utc


def _fresh():
    return tempfile.mkdtemp(prefix="herdlake-test-")


def _messages(spark, texts, at=dt.datetime(2026, 11, 2, 10, 30, tzinfo=UTC)):
    rows = [("sensor-data", 0, n, at, 0, None, None if t is None else bytearray(t.encode())) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


ACCEPTED = [
    '{"cow_id": 1, "sensor_id_transformed": 1,\n "temperature": 38.5}\n',
    '{"cow_id": 2, "sensor_id_transformed": 2, "temperature": 212, "temperature_unit": "F", "extra": {"a": 1, "a": 2}}',
    '{"cow_id": 3, "sensor_id_transformed": 3, "temperature": NaN, "temperature_unit": "F", "humidity": NaN}',
    '{"cow_id": 4, "sensor_id_transformed": 4, "temperature": "NaN", "temperature_unit": 5, "hour_ts": 7}',
    '{"cow_id": 5, "sensor_id_transformed": 5, "temperature": 5, "temperature": "x", "note": "Infinity"}',
    '{"cow_id": "6", "sensor_id_transformed": null, "is_ruminating": 1, "humidity": 60}',
]
REJECTED = [
    '{"cow_id": 7, "sensor_id_transformed": 7, "temperature": "NaN", "temperature_unit": "F"}',
    '{"cow_id": 8, "sensor_id_transformed": 8, "humidity": Infinity}',
    '{"cow_id": 9, "sensor_id_transformed": 9} trailing',
    None,
]


@pytest.mark.parametrize("job", ["stream_ingest", "stream_readings_load", "streaming_hourly_rollup", "incremental_features"])
def test_streams_read_tables_of_several_files(spark, sf_small, job):
    root = _fresh()
    for name in ("readings", "sensor_messages", "landed_lines"):
        read_table(spark, sf_small, name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    one, several = getattr(streams, job)(spark, sf_small), getattr(streams, job)(spark, root)
    keys = {"stream_ingest": ["partition", "offset"], "stream_readings_load": ["path", "line_number"]}
    assert_frames_match(several, one.toPandas(), keys.get(job, one.columns[:2]))


def test_a_reading_many_days_late_rewrites_only_its_hours(spark):
    def reading(cow, day, hour, rate):
        at = dt.datetime(2026, 11, day, hour, 5, tzinfo=UTC)
        return (cow, 38.5, 60.0, at.timestamp(), at.replace(minute=0), 5.0, rate, 60.0, 0.0, 0.0, 20.0, True, cow, None)

    root = _fresh()
    schema = ("cow_id long, temperature double, humidity double, timestamp double, hour_ts timestamp, activity_level double, "
              "heart_rate double, rumination_minutes double, location_x double, location_y double, milk_yield double, "
              "is_ruminating boolean, sensor_id_transformed long, temperature_unit string")
    now = [reading(c, d, h, 80.0 - 3 * c) for c in (1, 2, 3) for d, h in ((1, 4), (2, 5), (12, 6), (20, 7), (20, 9)) if (c, d) != (2, 12)]
    late = [reading(2, 3, 1, 99.0), reading(1, 12, 8, 50.0)]
    paths = [f"{root}/partials", f"{root}/hourly", f"{root}/features"]
    SR.refresh_features(spark.createDataFrame(now, schema), 0, *paths)
    SR.refresh_features(spark.createDataFrame(late, schema), 1, *paths)
    expected = H.health_features(spark.createDataFrame(now + late, schema))
    got = spark.read.parquet(paths[2]).select(*H.FEATURE_COLUMNS)
    assert_frames_match(got, expected.toPandas(), ["cow_id", "feature_hour"])
    dropped = {(r.cow_id, r.feature_hour.day) for r in got.where("sudden_drop_flag").collect()}
    assert dropped == {(1, 12), (2, 20)}


def test_heat_stress_by_hand(spark):
    rows = [(1, 10, 40.0, 70.0, True), (2, 10, float("nan"), 60.0, False), (1, 11, 20.0, 50.0, False), (1, 12, None, 50.0, False)]
    frame = spark.createDataFrame(rows, "cow_id long, h int, avg_temperature double, avg_humidity double, temp_flag boolean")
    got = S.heat_stress_hours(frame.withColumn("feature_hour", F.timestamp_seconds(F.col("h") * 3600))).collect()
    assert len(got) == 1
    assert got[0][1:3] == (40.0, 65.0) and got[0].stress_index == pytest.approx(104 - (0.55 - 0.3575) * 46)
    assert got[0][4:] == (2, 1, 0.5)


def test_stream_of_one_file_has_its_columns(spark, sf_small):
    assert stream_table(spark, sf_small, "readings").columns == read_table(spark, sf_small, "readings").columns
