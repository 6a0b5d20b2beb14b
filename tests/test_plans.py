"""Physical-plan properties the jobs rely on at scale."""

import os
import re
import subprocess
import sys

from herdlake.plans import features


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_rollup_prunes_columns_and_pushes_filters(spark, data_root, capsys):
    plan = _plan(features.hourly_rollup(spark, f"{data_root}/sf0.001"), capsys)
    scan = plan[plan.index("Scan parquet") :]
    assert "PushedFilters: [IsNotNull(cow_id)" in scan
    read_schema = scan[scan.index("ReadSchema") :].splitlines()[0]
    assert "location_x" not in read_schema and "temperature_unit" not in read_schema
    assert "partial_avg" in plan


def test_feature_plan_reads_the_rollup_and_broadcasts_the_herd(spark, data_root, capsys):
    plan = _plan(features.health_features(spark, f"{data_root}/sf0.001"), capsys)
    assert "readings.parquet" not in plan
    scans = [ln for ln in plan.splitlines() if re.match(r"^\(\d+\) Scan parquet", ln)]
    assert len(scans) == 2
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "partial_avg" in plan


def test_runs_without_a_checkpoint_folder(data_root, tmp_path):
    """A new local session with no settings of its own stores its intermediate tables in a folder it makes."""
    code = (
        "from herdlake.session import local_session; from herdlake.plans.features import health_features;"
        f"print('rows', health_features(local_session(2), {data_root + '/sf0.001'!r}).count())"
    )
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.getcwd()}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=300)
    assert "rows 1609" in done.stdout, done.stderr[-2000:]
