import json

import pytest
from pyspark.sql import functions as F
from herdlake.operators import landing as L
from herdlake.schema import REQUIRED_LINE_KEYS
from herdlake.sources.tables import read_table


def _number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def python_verdict(value):
    """Accept or reject one message with Python's own JSON parser."""
    if value is None or len(value) == 0:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict) or "cow_id" not in obj or "sensor_id_transformed" not in obj:
        return None
    if obj.get("temperature_unit") == "F":
        if not _number(obj.get("temperature")):
            return None
        obj["temperature"] = (obj["temperature"] - 32) * 5.0 / 9.0
        obj["temperature_unit"] = "C"
    return obj


def _as_double(v):
    return float(v) if _number(v) else None


def _as_long(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def messages(request, spark, data_root):
    return read_table(spark, f"{data_root}/{request.param}", "sensor_messages")


def python_line_reason(line):
    try:
        obj = json.loads(line)
    except ValueError:
        return "invalid_json"
    if not isinstance(obj, dict):
        return "invalid_json"
    for k in REQUIRED_LINE_KEYS:
        if k not in obj:
            return "missing:" + k
    return None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_line_validation_matches_python(spark, data_root, scale):
    lines = read_table(spark, f"{data_root}/{scale}", "landed_lines")
    got = {(r.path, r.line_number): r for r in L.line_validation(lines).collect()}
    rows = lines.where(F.col("path").endswith(".ndjson")).collect()
    assert len(got) == len(rows)
    for r in rows:
        v = got[(r.path, r.line_number)]
        expected = python_line_reason(r.line)
        assert v.reason == expected, (r.path, r.line_number, r.line[:120])
        assert v.valid == (expected is None)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_landing_validation(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    files = read_table(spark, folder, "landed_files")
    lines = read_table(spark, folder, "landed_lines")
    verdicts = {r.path: r for r in L.landing_validation(files, lines).collect()}
    listing = files.collect()
    assert set(verdicts) == {f.path for f in listing if f.path.endswith(".ndjson")}
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r.path, []).append((r.line_number, python_line_reason(r.line)))
    for f in listing:
        if not f.path.endswith(".ndjson"):
            continue
        v = verdicts[f.path]
        found = sorted(by_file.get(f.path, []))
        bad = [x for x in found if x[1] is not None]
        assert v.lines == len(found) and v.bad_lines == len(bad) and v.valid == (not bad)
        if f.size_bytes == 0:
            assert v.valid and v.lines == 0
        if bad:
            assert (v.first_bad_line, v.first_reason) == bad[0]
        else:
            assert v.first_bad_line is None and v.first_reason is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_readings_load_matches_python(spark, data_root, scale):
    lines = read_table(spark, f"{data_root}/{scale}", "landed_lines")
    got = {(r.path, r.line_number): r for r in L.readings_load(lines).collect()}
    expected = {}
    for r in lines.where(F.col("path").endswith(".ndjson")).collect():
        try:
            obj = json.loads(r.line)
        except ValueError:
            continue
        if isinstance(obj, dict):
            expected[(r.path, r.line_number)] = obj
    assert set(got) == set(expected)
    for key, obj in expected.items():
        row = got[key]
        assert row.cow_id == _as_long(obj.get("cow_id"))
        m = _as_double(obj.get("milk_yield"))
        assert (row.milk_yield is None and m is None) or row.milk_yield == pytest.approx(m, nan_ok=True)
        hour = obj.get("hour_ts")
        if isinstance(hour, str) and len(hour) == 19:
            assert row.hour_ts.strftime("%Y-%m-%d %H:%M:%S") == hour
            assert row.day == row.hour_ts.date()
        else:
            assert row.hour_ts is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_published_messages_round_trip(spark, data_root, scale):
    from herdlake.sources.topic import reading_messages

    readings = read_table(spark, f"{data_root}/{scale}", "readings")
    msgs = reading_messages(readings).collect()
    assert len(msgs) == readings.count() and all(m.key is None for m in msgs)
    parsed = sorted(
        (json.dumps(json.loads(bytes(m.value).decode("utf-8")), sort_keys=True) for m in msgs)
    )
    expected = []
    for r in readings.collect():
        d = r.asDict()
        d = {k: (None if isinstance(v, float) and v != v else v) for k, v in d.items()}
        d["hour_ts"] = d["hour_ts"].strftime("%Y-%m-%d %H:%M:%S") if d["hour_ts"] is not None else None
        expected.append(json.dumps(d, sort_keys=True))
    assert parsed == sorted(expected)
