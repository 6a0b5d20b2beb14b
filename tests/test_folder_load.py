"""Loading a real landing folder. All files are made up for these tests."""

import json

import pytest

from herdlake.plans import folder_load
from herdlake.plans.folder_load import load_landing_folder
from herdlake.schema import REQUIRED_LINE_KEYS

GOOD = json.dumps(dict.fromkeys(REQUIRED_LINE_KEYS, 1) | {"cow_id": 5, "hour_ts": "2026-11-02 03:00:00"})
SHORT = '{"cow_id": 5}'
FILES = {
    "2026/a b+c%41[1].ndjson": f"{GOOD}\r\n\r{SHORT}\n{GOOD}",  # mixed line ends, none at the end
    "empty.ndjson": "",
    "blank.ndjson": "\n",
    "deep/er/{x}.ndjson": f"{GOOD}\n",
    "other.json": f"{GOOD}\n",
    "UPPER.NDJSON": f"{GOOD}\n",
}
REPORT = {
    "2026/a b+c%41[1].ndjson": (False, 4, 2, 2, "invalid_json", 3, 1),
    "empty.ndjson": (True, 0, 0, None, None, 0, 0),
    "blank.ndjson": (False, 1, 1, 1, "invalid_json", 0, 1),
    "deep/er/{x}.ndjson": (True, 1, 0, None, None, 1, 0),
}


def write(folder, files):
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())


def load(spark, tmp_path):
    return {row.path: tuple(row)[1:] for row in load_landing_folder(spark, f"{tmp_path}/landing", f"{tmp_path}/tables").collect()}


def test_report_and_second_run(spark, tmp_path):
    write(tmp_path / "landing", FILES)
    assert load(spark, tmp_path) == REPORT
    assert load(spark, tmp_path) == REPORT
    write(tmp_path / "landing", {"later.ndjson": SHORT})
    later = REPORT | {"later.ndjson": (False, 1, 1, 1, "missing:temperature", 1, 0)}
    assert load(spark, tmp_path) == later
    readings = spark.read.parquet(f"{tmp_path}/tables/readings")
    assert readings.count() == 5 and {str(row.day) for row in readings.select("day").collect()} == {"2026-11-02", "None"}
    rejected = spark.read.parquet(f"{tmp_path}/tables/rejected_lines")
    assert sorted((row.path.split("/")[-1], row.line_number) for row in rejected.collect()) == [("a b+c%41[1].ndjson", 2), ("blank.ndjson", 1)]


def test_interrupted_load_is_done_again(spark, tmp_path, monkeypatch):
    write(tmp_path / "landing", FILES)
    with monkeypatch.context() as broken:
        broken.setattr(folder_load, "finish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load(spark, tmp_path)
    write(tmp_path / "landing", {"later.ndjson": GOOD})
    assert load(spark, tmp_path) == REPORT | {"later.ndjson": (True, 1, 0, None, None, 1, 0)}
    assert spark.read.parquet(f"{tmp_path}/tables/readings").count() == 5


def test_empty_folder(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    assert load(spark, tmp_path) == {}
