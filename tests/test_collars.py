"""Silent collars and deduplicated readings, from streams cut into batches and restarted."""

import datetime as dt
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from herdlake.operators.change_points import cow_change_points, divisions, divisions_of
from herdlake.operators.rollups import HERD_NAMES, HOURLY_MEANS
from herdlake.operators.sql import query_sql
from herdlake.plans import reports, streams
from herdlake.sources.tables import read_table
from herdlake.streaming import collars as SC
from tests.helpers import assert_frames_match, duck


@pytest.fixture(scope="module")
def batches(spark, data_root):
    """The odd readings in three parts, of which the last arrives late; and everything once more."""
    readings = read_table(spark, f"{data_root}/odd", "readings")
    root, part = tempfile.mkdtemp(prefix="herdlake-test-"), F.pmod(F.xxhash64("sensor_id_transformed", "timestamp"), F.lit(3))
    for n in range(3):
        readings.where(part == n).coalesce(1).write.parquet(f"{root}/{n}")
    return readings, [spark.read.parquet(f"{root}/{n}") for n in (1, 0, 2)] + [readings]


def test_silences_after_late_and_repeated_batches(spark, data_root, batches):
    root = tempfile.mkdtemp(prefix="herdlake-test-")
    for number, batch in enumerate(batches[1]):
        for _ in range(2):  # each batch is done again, as after a failure
            SC.watch_collars(batch, number, f"{root}/spans", f"{root}/alerts")
    expected = duck(query_sql("silent_collars"), f"{data_root}/odd")
    keys = [SC.COLLAR, "silent_from"]
    assert len(expected) and assert_frames_match(SC.current_silences(spark, f"{root}/spans"), expected, keys) is None
    alerts = spark.read.parquet(f"{root}/alerts")
    assert alerts.count() == alerts.select(keys).distinct().count()
    assert SC.current_silences(spark, f"{root}/spans").join(alerts, keys, "left_anti").count() == 0


def test_each_reading_is_stored_once(spark, batches):
    readings, parts = batches
    root = tempfile.mkdtemp(prefix="herdlake-test-")
    for number, batch in enumerate(parts):
        for _ in range(2):
            SC.store_once(batch, number, root)
    stored, distinct = spark.read.parquet(root).select(readings.columns), readings.distinct()
    assert stored.count() == distinct.count() < readings.count()
    assert stored.exceptAll(distinct).count() == 0


@pytest.mark.parametrize("name,keys", [("silent_collars", [SC.COLLAR, "silent_from"]), ("deduplicated_readings", None)])
def test_stream_jobs(spark, sf_small, name, keys):
    assert_frames_match(getattr(streams, name)(spark, sf_small), duck(query_sql(name), sf_small), keys)


def test_divisions_are_the_cheapest():
    random_numbers, choose = np.random.default_rng(1), random.Random(1)

    def cheapest(values):
        n, options = len(values), []
        penalty = 3 * np.log(n) * np.mean(np.diff(values) ** 2) / 2

        def go_on(begin, cuts, cost):
            rest = values[begin:]
            options.append((round(cost + ((rest - rest.mean()) ** 2).sum(), 9), len(cuts), cuts))
            for end in range(begin + 6, n - 5):
                part = values[begin:end]
                go_on(end, [*cuts, end], cost + penalty + ((part - part.mean()) ** 2).sum())

        go_on(0, [], 0.0)
        return min(options)[2]

    for n in range(200):
        values = random_numbers.normal(size=choose.randint(12, 32)) * choose.choice([0, 0.1, 1])
        values += np.repeat(random_numbers.normal(size=6) * choose.choice([0, 1, 3]), 6)[: len(values)]
        assert divisions(values) == cheapest(values)
    assert divisions(np.arange(11.0)) == []


def test_planted_shift_is_found(spark):
    """Made-up hours of a cow whose temperature rises for good, of a steady one, and of one that stays a degree above the herd."""
    noise = np.random.default_rng(2).normal(scale=0.1, size=(2, 60)).tolist()
    start, rows = dt.datetime(2026, 11, 2), []
    for hour in range(60):
        for cow, apart in ((1, noise[0][hour] + (hour >= 30)), (2, noise[1][hour]), (3, 1.0)):
            herd = 38.0 + hour % 7
            means = [herd + apart if m == "temperature" else float("nan") if m == "humidity" else 5.0 for m in HOURLY_MEANS]
            rows.append((cow, start + dt.timedelta(hours=2 * hour), *means, *(herd if m == "temperature" else 5.0 for m in HOURLY_MEANS)))
    columns = [*HOURLY_MEANS.values(), *(HERD_NAMES[m] for m in HOURLY_MEANS)]
    frame = spark.createDataFrame(rows, "cow_id long, hour_ts timestamp, " + ", ".join(f"{c} double" for c in columns))
    (found,) = cow_change_points(frame.repartition(3)).collect()
    assert (found.cow_id, found.metric, found.change_hour) == (1, "temperature", start + dt.timedelta(hours=60))
    assert found.mean_before == pytest.approx(0, abs=0.1) and found.mean_after == pytest.approx(1, abs=0.1)


def test_change_point_job(spark, sf_small):
    found = reports.cow_change_points(spark, sf_small)
    assert found.columns == ["cow_id", "metric", "change_hour", "mean_before", "mean_after"]
    assert 0 < found.count() == found.select("cow_id", "metric", "change_hour").distinct().count()


def test_series_divided_together_are_divided_as_alone():
    rng = np.random.default_rng(8)
    series = [np.round(rng.normal(size=n) + 3 * (np.arange(n) > n // 2), 9) for n in (60, 5, 31, 0, 12, 47)]
    found = divisions_of(series)
    assert found == [divisions(values) for values in series]
    assert found[0] and found[1] == found[3] == []
