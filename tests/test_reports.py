import pytest

from herdlake.operators.sql import query_sql
from herdlake.plans import reports as P
from tests.helpers import assert_frames_match, duck

CASES = [
    ("readings_completeness", ["day"]),
    ("collar_mismatch_report", ["cow_id", "day"]),
    ("duplicate_readings", None),
    ("hour_stamp_mismatches", None),
    ("hourly_herd_coverage", ["hour_ts"]),
    ("health_status_hourly_counts", ["feature_hour", "health_status"]),
    ("daily_flag_counts", ["day"]),
    ("status_transitions", ["cow_id", "feature_hour"]),
    ("heat_stress_hours", ["feature_hour"]),
    ("cow_health_summary", ["cow_id"]),
    ("at_risk_streaks", ["cow_id", "start_hour"]),
    ("next_day_yield_pairs", ["cow_id", "day"]),
    ("fertility_training_rows", ["cow_id", "feature_hour"]),
    ("last_reading_before_label", None),
    ("prediction_drift", ["model", "current_time"]),
    ("yield_forecast_error", ["prediction_time"]),
    ("prediction_export", None),
]


@pytest.mark.parametrize("name,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, name, keys, scale):
    folder = f"{data_root}/{scale}"
    job = getattr(P, name)
    assert_frames_match(job(spark, folder), duck(query_sql(name), folder), keys)
