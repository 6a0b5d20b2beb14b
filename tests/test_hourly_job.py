"""The hourly job over messages that arrive in parts, interrupted between and within its stages."""

import tempfile

import pytest
from pyspark.sql import functions as F
from herdlake.operators.health import FEATURE_COLUMNS, health_features
from herdlake.plans.streams import topic_to_features
from herdlake.sources.tables import read_table


@pytest.fixture(scope="module")
def messages(spark, data_root):
    # Made up: a record with an escaped line break, tabs between fields and a bare NaN.
    odd = '{"cow_id": 7,\t"sensor_id_transformed": 7,\n"note": "a\\nb", "humidity": NaN, "temperature": 98.6, "temperature_unit": "F"}'
    stored = read_table(spark, f"{data_root}/odd", "sensor_messages").dropDuplicates(["partition", "offset"])
    return stored.union(stored.limit(1).withColumn("value", F.lit(odd).cast("binary")).withColumn("offset", F.lit(10**9).cast("long"))).cache()


def parts(messages, count):
    return [messages.where(F.pmod(F.hash("offset"), F.lit(count)) == n) for n in range(count)]


def test_no_accepted_message(spark, messages, data_root):
    root = tempfile.mkdtemp(prefix="herdlake-test-")
    messages.where("value is null").write.parquet(f"{root}/sensor_messages.parquet")
    found = topic_to_features(spark, root)
    assert found.columns == FEATURE_COLUMNS and found.count() == 0
