"""Landed NDJSON batches: per-line checks, per-file verdicts, typed load.

A landed line is good when it is one strict JSON object holding the eleven
keys the downstream jobs read (``cow_id`` and ``hour_ts`` may be absent).
Files are judged from their lines; a zero-byte file has no lines and is
valid, so verdicts come from the folder listing joined to line results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlake.functions import json_gate as J
from herdlake.functions.time import parse_utc, utc_date
from herdlake.operators.partitioning import spread
from herdlake.schema import LANDED_SUFFIX, REQUIRED_LINE_KEYS

LOADED_COLUMNS = [
    "path",
    "line_number",
    "cow_id",
    "temperature",
    "humidity",
    "timestamp",
    "hour_ts",
    "activity_level",
    "heart_rate",
    "rumination_minutes",
    "location_x",
    "location_y",
    "milk_yield",
    "is_ruminating",
    "sensor_id_transformed",
    "temperature_unit",
    "day",
]


def with_suffix(df: DataFrame, suffix: str = LANDED_SUFFIX) -> DataFrame:
    """Rows whose ``path`` ends with the batch-file suffix (case matters), at any depth."""
    return df.where(F.col("path").endswith(suffix))


def line_validation(lines: DataFrame, suffix: str = LANDED_SUFFIX) -> DataFrame:
    """One verdict per landed line: valid, reason (``invalid_json`` or ``missing:<key>``), missing key count."""
    v = J.line_verdict("line")
    return spread(with_suffix(lines, suffix)).select(
        "path", "line_number", v["valid"].alias("valid"), v["reason"].alias("reason"), v["missing_keys"].alias("missing_keys")
    )


# Reasons a line can fail, coded so that (line_number, reason) packs into one long.
LINE_REASONS = [J.LINE_INVALID_JSON] + [f"missing:{k}" for k in REQUIRED_LINE_KEYS]
_REASON_SLOTS = 16


def landing_validation(files: DataFrame, lines: DataFrame, suffix: str = LANDED_SUFFIX) -> DataFrame:
    """One verdict per batch file: line count, bad-line count, validity, first bad line and its reason.

    Lines are reduced to one row per file before the join (files hold at most
    a few thousand lines). The first bad line and its reason are packed into
    one long (``line_number * 16 + reason code``) whose minimum is taken, so
    the reduction is a plain hash aggregate with no per-file sort or collect.
    """
    checked = line_validation(lines, suffix)
    code = F.array_position(F.array(*[F.lit(r) for r in LINE_REASONS]), F.col("reason")) - 1
    packed = F.when(~F.col("valid"), F.col("line_number") * F.lit(_REASON_SLOTS) + code)
    per_file = checked.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("valid")).alias("bad_lines"),
        F.min(packed).alias("_first"),
    )
    listed = with_suffix(files, suffix).select("path")
    joined = listed.join(per_file, "path", "left")
    lines_col = F.coalesce(F.col("lines"), F.lit(0)).cast("long")
    bad_col = F.coalesce(F.col("bad_lines"), F.lit(0)).cast("long")
    reasons = F.array(*[F.lit(r) for r in LINE_REASONS])
    return joined.select(
        "path",
        (bad_col == 0).alias("valid"),
        lines_col.alias("lines"),
        bad_col.alias("bad_lines"),
        F.floor(F.col("_first") / F.lit(_REASON_SLOTS)).cast("long").alias("first_bad_line"),
        F.when(
            F.col("_first").isNotNull(),
            F.element_at(reasons, (F.col("_first") % F.lit(_REASON_SLOTS) + 1).cast("int")),
        ).alias("first_reason"),
    )


def parse_landed_lines(lines: DataFrame) -> DataFrame:
    """Lines that are one strict JSON object, typed by key; adds ``_is_object``.

    Values are loaded unchanged (no unit conversion, no range check); a
    missing key or a value of another JSON type gives null. ``hour_ts`` is
    read as ``YYYY-MM-DD HH:MM:SS`` in UTC, else null; ``day`` is its UTC date.
    """
    r = J.typed_reading(F.col("line"))
    parsed = spread(lines).select("path", "line_number", "line", J.is_json_object(F.col("line")).alias("_is_object"), r.alias("r"))
    typed = {c: F.col(f"r.{c}") for c in LOADED_COLUMNS if c not in ("path", "line_number", "hour_ts", "day")}
    hour = parse_utc(F.col("r.hour_ts"))
    return parsed.select(
        "path",
        "line_number",
        "line",
        "_is_object",
        *[typed[c].alias(c) if c in typed else (hour.alias("hour_ts") if c == "hour_ts" else F.col(c)) for c in LOADED_COLUMNS if c not in ("path", "line_number", "day")],
        utc_date(hour).alias("day"),
    )


def readings_load(lines: DataFrame, suffix: str = LANDED_SUFFIX) -> DataFrame:
    """Typed readings rows from landed lines; lines that are not JSON objects give no row."""
    parsed = parse_landed_lines(with_suffix(lines, suffix))
    return parsed.where("_is_object").select(*LOADED_COLUMNS)


def unparseable_lines(lines: DataFrame, suffix: str = LANDED_SUFFIX) -> DataFrame:
    """Lines that are not one JSON object, with path and line number, for quarantine."""
    parsed = parse_landed_lines(with_suffix(lines, suffix))
    return parsed.where(~F.col("_is_object")).select("path", "line_number", "line")
