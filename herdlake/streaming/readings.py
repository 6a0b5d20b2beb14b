"""Landed files -> readings table, and readings -> hourly rollup and health features.

Late readings are never dropped. Instead of keeping an ever-growing state
store, each micro-batch contributes *partial sums* per cow-hour under its own
``load_batch`` partition; a replayed batch overwrites its own partials, so
nothing is counted twice. The hourly table is then rebuilt only for the UTC
days the batch touched, and the health feature table only for the hours whose
rows can change: every row of a touched hour (its herd means moved) and each
touched cow's next observed hour (its sudden-drop baseline moved).
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from herdlake.functions.time import utc_date, utc_text
from herdlake.operators import health as H
from herdlake.operators import landing as L
from herdlake.operators.partitioning import materialize
from herdlake.operators.rollups import HOURLY_MEANS, complete_readings, with_herd_means
from herdlake.schema import LANDED_SUFFIX, METRICS
from herdlake.streaming.common import read_or_none, replace_partitions, start


def landed_files_stream(spark: SparkSession, landing_root: str, suffix: str = LANDED_SUFFIX, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of batch files as they appear under ``landing_root`` (any depth): path, line_number, line.

    Each file is read whole (landed files hold at most a few thousand lines)
    and split at line ends, which keeps exact 1-based line numbers and blank
    lines; the final line end closes the last line rather than adding one. The
    file source records every file it has read in the checkpoint, so no file
    is loaded twice across restarts.
    """
    reader = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", f"*{suffix}")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return files_to_lines(reader.load(landing_root).select(file_path().alias("path"), "value"))


def file_path() -> Column:
    """The file that a row was read from, as its storage lists it: Spark's metadata column escapes special characters."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def files_to_lines(files: DataFrame) -> DataFrame:
    """(path, whole text) rows to (path, line_number, line) rows. Lines end with a newline, a carriage return or both."""
    parts = F.split("value", "\r\n|\r|\n", -1)
    parts = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return files.select("path", F.posexplode(parts).alias("pos", "line")).select(
        "path", (F.col("pos") + 1).cast("long").alias("line_number"), "line"
    )


def load_lines(lines: DataFrame, load_batch: int, table: str, quarantine: str, suffix: str = LANDED_SUFFIX) -> None:
    """Write typed readings (partitioned by day and load batch) and quarantine non-object lines."""
    rows = L.readings_load(lines, suffix).withColumn("load_batch", F.lit(load_batch).cast("long"))
    replace_partitions(rows, table, ["day", "load_batch"])
    bad = L.unparseable_lines(lines, suffix).withColumn("load_batch", F.lit(load_batch).cast("long"))
    replace_partitions(bad, quarantine, ["load_batch"])


def load_landed_lines(spark: SparkSession, lines: DataFrame, table: str, quarantine: str, suffix: str = LANDED_SUFFIX) -> None:
    """Batch load: files already in the table or quarantine are skipped, so reloading adds no rows."""
    done = [d for d in (read_or_none(spark, table), read_or_none(spark, quarantine)) if d is not None]
    fresh = lines
    for d in done:
        fresh = fresh.join(d.select("path").distinct(), "path", "left_anti")
    load_lines(fresh, int(time.time() * 1000), table, quarantine, suffix)


def start_readings_load(lines_stream: DataFrame, table: str, quarantine: str, checkpoint: str, suffix: str = LANDED_SUFFIX, available_now: bool = True) -> StreamingQuery:
    """Append each new file's lines to the readings table as they arrive."""
    return start(lines_stream, lambda df, bid: load_lines(df, bid, table, quarantine, suffix), checkpoint, available_now)


PARTIAL_SUMS = {m: f"sum_{m}" for m in METRICS}


def hourly_partials(readings: DataFrame) -> DataFrame:
    """Per cow-hour sums and counts of complete readings, mergeable across micro-batches."""
    base = complete_readings(readings)
    return base.groupBy("cow_id", "hour_ts").agg(
        *[F.sum(m).alias(PARTIAL_SUMS[m]) for m in METRICS],
        F.count_if("is_ruminating").alias("ruminating_count"),
        F.count(F.lit(1)).alias("records_count"),
    ).withColumn("day", utc_date("hour_ts"))


def hourly_from_partials(partials: DataFrame) -> DataFrame:
    """Merge partial sums into the hourly rollup (means = summed values / summed counts)."""
    merged = partials.groupBy("cow_id", "hour_ts").agg(
        *[F.sum(PARTIAL_SUMS[m]).alias(PARTIAL_SUMS[m]) for m in METRICS],
        F.sum("ruminating_count").alias("ruminating_count"),
        F.sum("records_count").alias("records_count"),
    )
    return merged.select(
        "cow_id",
        "hour_ts",
        *[(F.col(PARTIAL_SUMS[m]) / F.col("records_count")).alias(HOURLY_MEANS[m]) for m in METRICS],
        F.col("ruminating_count").cast("long").alias("ruminating_count"),
        F.col("records_count").cast("long").alias("records_count"),
    )


def refresh_hourly(batch: DataFrame, batch_id: int, partials_path: str, hourly_path: str) -> list:
    """Record the batch's partials, rebuild the hourly table for the days it touched; return those days."""
    spark = batch.sparkSession
    part = hourly_partials(batch).withColumn("load_batch", F.lit(batch_id).cast("long")).persist()
    try:
        days = [r[0] for r in part.select("day").distinct().collect()]
        if not days:
            return []
        replace_partitions(part, partials_path, ["day", "load_batch"])
        touched = spark.read.parquet(partials_path).where(F.col("day").isin(days))
        replace_partitions(hourly_from_partials(touched).withColumn("day", utc_date("hour_ts")), hourly_path, ["day"])
        return days
    finally:
        part.unpersist()


def start_hourly_rollup(readings_stream: DataFrame, partials_path: str, hourly_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the hourly rollup current from a stream of readings, late ones included."""
    return start(readings_stream, lambda df, bid: refresh_hourly(df, bid, partials_path, hourly_path), checkpoint, available_now)


def hours_to_rewrite(hourly: DataFrame, touched: DataFrame, first_day: dt.date) -> DataFrame:
    """Hours whose feature rows change when cow-hours ``touched`` do: those, and each cow's next observed hour.

    Only the key columns of the touched cows' hours from ``first_day`` on are sorted.
    """
    hours = hourly.where(F.col("day") >= F.lit(first_day)).select("cow_id", "hour_ts")
    hours = hours.join(touched.select("cow_id").distinct(), "cow_id", "left_semi")
    before = hours.select("cow_id", "hour_ts", F.lag("hour_ts").over(H.previous_hour_window()).alias("_before"))
    after = before.join(touched.select("cow_id", F.col("hour_ts").alias("_before")), ["cow_id", "_before"], "left_semi")
    return touched.select("hour_ts").union(after.select("hour_ts")).distinct()


def first_hours(touched: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Each cow's first observed hour. The table grows by a row when a cow is new or an hour before its first arrives."""
    spark = touched.sparkSession
    own, known = touched.groupBy("cow_id").agg(F.min("hour_ts").alias("first_hour")), read_or_none(spark, path)
    if known is not None:
        earlier = known.where(F.col("load_batch") != batch_id).groupBy("cow_id").agg(F.min("first_hour").alias("_known"))
        own = own.join(earlier, "cow_id", "left").where("_known is null or first_hour < _known").drop("_known")
    replace_partitions(own.withColumn("load_batch", F.lit(batch_id).cast("long")), path, ["load_batch"])
    return spark.read.parquet(path).groupBy("cow_id").agg(F.min("first_hour").alias("first_hour"))


def older_hours(hourly: DataFrame, missing: DataFrame, lookback_days: int) -> DataFrame | None:
    """Values of the last hour that each ``missing`` (cow_id, _day) was seen before the lookback; all were seen earlier.

    The search reaches back twice as far each time and reads only those days, so a cow away for a week costs a week's partitions.
    """
    near, found = lookback_days, None
    missing = materialize(missing, "cows-seen-earlier")
    while asked := missing.agg(F.min("_day").alias("first"), F.max("_day").alias("last")).where("first is not null").first():
        far = 2 * near + 1
        back = [asked.first - dt.timedelta(days=far), asked.last - dt.timedelta(days=near + 1)]
        hours = hourly.where(F.col("day").between(*back)).select("cow_id", F.col("day").alias("_old"), "hour_ts", H.heart_rate_and_rumination().alias("_values"))
        hours = hours.join(missing, "cow_id").where(F.col("_old").between(F.date_sub("_day", far), F.date_sub("_day", near + 1)))
        hits = materialize(hours.groupBy("cow_id", "_day").agg(F.max_by("_values", "hour_ts").alias("_older")), "older-hours")
        found = hits if found is None else found.union(hits)
        missing, near = materialize(missing.join(hits, ["cow_id", "_day"], "left_anti"), "cows-seen-earlier"), far
    return found


def with_previous(hourly: DataFrame, dirty: DataFrame, days: list[dt.date], lookback_days: int, firsts: DataFrame) -> DataFrame:
    """All cow-hours of the ``dirty`` hours, which lie on ``days``, with the cow's previous observed hour.

    That hour is looked for on the same day and ``lookback_days`` before. Further back it is looked for only for cows
    whose first hour, in ``firsts``, is older than that.
    """
    near = {d - dt.timedelta(days=n) for d in days for n in range(lookback_days + 1)}
    own_day = F.explode(F.transform(F.sequence(F.lit(0), F.lit(lookback_days)), lambda n: F.date_add("day", n))).alias("_day")
    rows = hourly.where(F.col("day").isin(list(near))).select("*", own_day).where(F.col("_day").isin(days))
    before = F.lag(H.heart_rate_and_rumination()).over(Window.partitionBy("cow_id", "_day").orderBy("hour_ts"))
    rows = rows.withColumn("previous", before).where("day = _day").join(dirty, "hour_ts", "left_semi")
    rows = materialize(rows, "changed-hours")

    missing = rows.where("previous is null").select("cow_id", "_day").distinct().join(firsts, "cow_id")
    missing = missing.where(utc_date("first_hour") < F.date_sub("_day", lookback_days)).drop("first_hour")
    older = older_hours(hourly, missing, lookback_days)
    if older is not None:
        rows = rows.join(older, ["cow_id", "_day"], "left").withColumn("previous", F.coalesce("previous", "_older")).drop("_older")
    return rows.drop("_day", "day")


def refresh_features(
    batch: DataFrame, batch_id: int, partials_path: str, hourly_path: str, features_path: str, lookback_days: int = 1
) -> None:
    """Refresh hourly rows, then rewrite the feature hours a batch can change.

    A reading for (cow, hour) moves that hour's herd means (every cow's row in
    that hour) and the cow's sudden-drop baseline for its next observed hour.
    Herd means are computed for those hours alone, however late the reading;
    all other hours keep their rows.
    """
    spark = batch.sparkSession
    touched = complete_readings(batch).select("cow_id", "hour_ts").distinct().persist()
    try:
        days = refresh_hourly(batch, batch_id, partials_path, hourly_path)
        if not days:
            return
        hourly = spark.read.parquet(hourly_path)
        dirty = hours_to_rewrite(hourly, touched, min(days)).persist()
        try:
            on = [r[0] for r in dirty.select(utc_date("hour_ts")).distinct().collect()]
            firsts = first_hours(touched, batch_id, f"{hourly_path.rstrip('/')}-first-hours")
            rows = with_previous(hourly, dirty, on, lookback_days, firsts)
            out = H.flag_hours(with_herd_means(rows))
            out = out.withColumns({"day": utc_date("feature_hour"), "hour": utc_text("feature_hour", "HH")})
            replace_partitions(out.select(*H.FEATURE_COLUMNS, "day", "hour"), features_path, ["day", "hour"])
        finally:
            dirty.unpersist()
    finally:
        touched.unpersist()


def start_incremental_features(
    readings_stream: DataFrame,
    partials_path: str,
    hourly_path: str,
    features_path: str,
    checkpoint: str,
    available_now: bool = True,
    every: str = "1 hour",
    lookback_days: int = 1,
) -> StreamingQuery:
    """Keep the health feature table current; late readings rewrite the hours they affect."""
    return start(
        readings_stream,
        lambda df, bid: refresh_features(df, bid, partials_path, hourly_path, features_path, lookback_days),
        checkpoint,
        available_now,
        every,
    )
