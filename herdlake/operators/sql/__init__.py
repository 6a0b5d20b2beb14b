"""DuckDB SQL stating what some queries return, used to test the Spark jobs.

Each ``<name>.sql`` file computes the result of the query of that name over
tables registered as views under their own names. ``__HOURLY__`` and
``__HERD__``, ``__DAILY__`` and ``__FEATURES__`` stand for the shared hourly
rollup, herd benchmark, daily rollup and health feature queries.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _body(name: str) -> str:
    lines = [ln for ln in _read(name).splitlines() if not ln.startswith("--") and not ln.startswith("WITH hourly AS (__HOURLY__)")]
    return "\n".join(lines)


def query_sql(name: str) -> str:
    """The SQL of one query with its shared parts expanded."""
    text = _read(name)
    if "__FEATURES__" in text:
        text = text.replace("__FEATURES__", query_sql("health_features"))
    if "__DAILY__" in text:
        text = text.replace("__DAILY__", query_sql("daily_rollup"))
    text = text.replace("__HERD__", _body("herd_benchmarks"))
    text = text.replace("__HOURLY__", _body("complete_hourly"))
    return text


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
