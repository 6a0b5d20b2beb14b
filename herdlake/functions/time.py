"""UTC time bucketing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
SIX_HOURS_SECONDS = 21600
DAY_SECONDS = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_floor(ts, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch (UTC)."""
    micros = F.unix_micros(_col(ts))
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(F.floor(micros / step).cast("long") * step)


def utc_hour(ts) -> Column:
    """Truncate a timestamp to its UTC hour."""
    return utc_floor(ts, HOUR_SECONDS)


def utc_six_hour(ts) -> Column:
    """The epoch-aligned six-hour bucket (00, 06, 12, 18 UTC) holding a timestamp."""
    return utc_floor(ts, SIX_HOURS_SECONDS)


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(DAY_SECONDS * 1_000_000)).cast("int"))


def epoch_seconds_to_ts(seconds) -> Column:
    """Fractional epoch seconds (double) to a timestamp, keeping microseconds."""
    return F.timestamp_micros(F.floor(_col(seconds) * F.lit(1_000_000)).cast("long"))


LAST_SECOND = 9.2e12  # about the last one that a timestamp can hold


def epoch_seconds_hour(seconds) -> Column:
    """Fractional epoch seconds floored to the UTC hour, as a timestamp; null where no timestamp can hold it."""
    s = _col(seconds)
    hour = F.floor(s / F.lit(HOUR_SECONDS)) * F.lit(HOUR_SECONDS)
    return F.when(F.abs(s) < F.lit(LAST_SECOND), F.timestamp_seconds(hour.cast("long")))


# Text is read and written as UTC wall-clock time whatever the session's zone: a
# timestamp without a zone has the same text everywhere.


def wall_clock(ts) -> Column:
    """A timestamp's UTC wall-clock time, as a timestamp without a zone."""
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return start + F.make_dt_interval(secs=(F.unix_micros(_col(ts)) / F.lit(1_000_000)).cast("decimal(18,6)"))


def iso_utc(ts) -> Column:
    """A timestamp as ``YYYY-MM-DDTHH:MM:SSZ``, fractions of a second dropped."""
    return F.date_format(wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def utc_text(ts, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format a timestamp as UTC wall-clock text."""
    return F.date_format(wall_clock(ts), pattern)


def parse_utc(text, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse UTC wall-clock text to a timestamp, null when it does not match the pattern."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit(" +0000")), F.lit(pattern + " Z"))
