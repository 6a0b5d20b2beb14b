"""Take in a real landing folder: judge each batch file, load its records, and report on both.

Every file belongs to one load, which is planned before anything is read. A load
that was interrupted is done again over the same files and replaces what it had
written, so each record gets one row however often the job runs.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdlake.operators.landing import landing_validation
from herdlake.sources.landing import list_landed_folder, read_landed_folder
from herdlake.streaming.common import finish, is_finished, read_or_none, replace_partitions
from herdlake.streaming.readings import load_lines

REPORT = ["path", "valid", "lines", "bad_lines", "first_bad_line", "first_reason", "loaded_rows", "quarantined_lines"]


def _load(spark: SparkSession, files: DataFrame, number: int, root: str) -> None:
    """Load the planned ``files`` under one number and report on them."""
    paths = [re.sub(r"([\\{}\[\]*?^])", r"\\\1", row.path) for row in files.collect()]  # as many as the file index holds
    lines = read_landed_folder(spark, paths).persist()
    load_lines(lines, number, f"{root}/readings", f"{root}/rejected_lines")
    report, readings = landing_validation(files, lines), read_or_none(spark, f"{root}/readings")
    if readings is None:  # no record in any file yet
        report = report.withColumn("loaded_rows", F.lit(0).cast("long"))
    else:
        rows = readings.where(F.col("load_batch") == number).groupBy("path").agg(F.count("*").alias("loaded_rows"))
        report = report.join(rows, "path", "left").fillna(0, ["loaded_rows"])
    report = report.withColumns({"quarantined_lines": F.col("lines") - F.col("loaded_rows"), "load_batch": F.lit(number).cast("long")})
    replace_partitions(report, f"{root}/report", ["load_batch"])
    lines.unpersist()
    finish(spark, f"{root}/finished", number, f"{root}/report")


def load_landing_folder(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Load the batch files of a folder, at any depth, that aren't loaded yet; the report on all of them.

    Below ``root`` lie the tables: ``readings`` by day, ``rejected_lines`` (path, line number, text) and ``report``. Invalid
    files are loaded too, and zero-byte files are valid. Report rows: the file's ``path`` within the folder, its verdict as
    in :func:`landing_validation`, and how many lines were loaded and how many rejected.
    """
    root = root.rstrip("/")
    files = list_landed_folder(spark, landing).select("path").persist()
    planned = read_or_none(spark, f"{root}/planned")
    fresh = files if planned is None else files.join(planned, "path", "left_anti")
    if not fresh.isEmpty():
        fresh.withColumn("load_batch", F.lit(time.time_ns() // 1000)).write.mode("append").parquet(f"{root}/planned")
    planned = read_or_none(spark, f"{root}/planned")
    for number in [row[0] for row in planned.select("load_batch").distinct().sort("load_batch").collect()] if planned else []:
        if not is_finished(spark, f"{root}/finished", number):
            _load(spark, planned.where(F.col("load_batch") == number).select("path"), number, root)

    report = read_or_none(spark, f"{root}/report")
    if report is None:  # an empty folder
        report = landing_validation(files, read_landed_folder(spark, landing)).selectExpr("*", "0L loaded_rows", "0L quarantined_lines")
    inside = spark._jvm.org.apache.hadoop.fs.Path(landing).toUri().getPath().rstrip("/") + "/"
    below = F.substring("path", F.locate(inside, "path") + len(inside), F.length("path"))
    return report.join(files, "path", "left_semi").withColumn("path", below).select(REPORT)
