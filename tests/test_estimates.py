import numpy as np
import pytest

from herdlake.operators import quality as Q
from herdlake.schema import METRICS
from herdlake.sources.tables import read_table
from tests.helpers import duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_active_cows_estimate_within_bounds(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = Q.approx_active_cows_per_hour(read_table(spark, folder, "readings")).toPandas()
    exact = duck(
        "SELECT to_timestamp(floor(epoch(hour_ts) / 3600) * 3600) AS hour_ts, count(*) AS readings, "
        "count(DISTINCT cow_id) AS cows FROM readings WHERE cow_id IS NOT NULL AND hour_ts IS NOT NULL GROUP BY 1",
        folder,
    )
    exact["hour_ts"] = exact["hour_ts"].dt.tz_convert("UTC").dt.tz_localize(None)
    merged = got.merge(exact, on="hour_ts")
    assert len(merged) == len(got) == len(exact)
    assert (merged.readings_x == merged.readings_y).all()
    rel = (merged.cows_estimate - merged.cows).abs() / merged.cows
    assert (rel <= 0.10).all() and rel.mean() <= 0.03 and (merged.cows_estimate >= 1).all()


def _rank_ok(values: np.ndarray, picked: float, q: float, budget: float) -> bool:
    values = np.sort(values)
    lo = np.searchsorted(values, picked, side="left")
    hi = np.searchsorted(values, picked, side="right")
    target = q * len(values)
    return picked in values and (lo - budget * len(values) <= target <= hi + budget * len(values))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_quantiles_within_rank_error(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    readings = read_table(spark, folder, "readings")
    got = Q.herd_metric_quantiles(readings).toPandas()
    from herdlake.operators.rollups import complete_readings
    from herdlake.functions.time import utc_date

    base = complete_readings(readings).withColumn("day", utc_date("hour_ts")).toPandas()
    for r in got.itertuples():
        vals = base.loc[base.day == r.day, r.metric].to_numpy(dtype=float)
        vals = vals[~np.isnan(vals)]
        assert r.n_values == len(vals)
        assert r.p05 <= r.p50 <= r.p95
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert _rank_ok(vals, v, q, 0.01), (r.day, r.metric, q)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_median_fill_values_within_rank_error(spark, data_root, scale):
    readings = read_table(spark, f"{data_root}/{scale}", "readings")
    got = {r.metric: r for r in Q.approx_median_impute(readings).collect()}
    pdf = readings.select(*METRICS).toPandas()
    for m in METRICS:
        vals = pdf[m].to_numpy(dtype=float)
        present = vals[~np.isnan(vals)]
        assert got[m].present == len(present) and got[m].missing == len(vals) - len(present)
        assert _rank_ok(present, got[m].fill_value, 0.5, 0.005)
