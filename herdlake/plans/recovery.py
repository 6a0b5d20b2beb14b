"""Find accepted messages whose records never reached the landing folder, and land them."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import time

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from herdlake.operators import ingest as I
from herdlake.operators.partitioning import materialize
from herdlake.schema import RECORDS_PER_FILE
from herdlake.sources.landing import read_landed_folder
from herdlake.streaming.ingest import name_files


def _number(text: str) -> int | float:
    value = float(text)
    return int(value) if value.is_integer() else value


@F.pandas_udf(StringType())
def object_digest(texts: pd.Series) -> pd.Series:
    """The same for JSON objects with equal keys and values, whatever their order, spacing and spelling of numbers; else null."""

    def digest(text: str | None) -> str | None:
        try:
            value = json.loads(text, parse_float=_number)
            return hashlib.sha256(json.dumps(value, sort_keys=True).encode()).hexdigest() if isinstance(value, dict) else None
        except (TypeError, ValueError, RecursionError):
            return None

    return texts.map(digest)


def without_record(messages: DataFrame, records: DataFrame) -> DataFrame:
    """The ``messages`` left over when each of the ``records`` stands for one of equal ``digest``, the earliest first.

    Messages are first counted by minute, so only those of the minute in which the records run out are put in order, and
    many equal messages are spread over tasks.
    """
    minute = F.coalesce(F.floor(F.unix_micros("timestamp") / 60_000_000), F.lit(0))
    messages = messages.withColumn("minute", minute)
    earlier = Window.partitionBy("digest").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = messages.groupBy("digest", "minute").agg(F.count("*").alias("n"))
    minutes = minutes.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    landed = records.groupBy("digest").agg(F.count("*").alias("landed"))
    minutes = minutes.join(landed, "digest", "left").fillna(0, ["landed"]).where("before + n > landed")
    rank = F.row_number().over(Window.partitionBy("digest", "minute").orderBy("timestamp", "partition", "offset"))
    ranked = messages.join(minutes, ["digest", "minute"]).withColumn("rank", rank)
    return ranked.where("before + rank > landed").select("partition", "offset", "timestamp")


def recover_lost_records(messages: DataFrame, landing: str, records_per_file: int = RECORDS_PER_FILE) -> DataFrame:
    """Land the records of accepted ``messages`` that ``landing`` lacks; partition, offset and timestamp of those messages.

    They go to new batch files in a folder of their own; files already landed stay as they are. A run that
    was interrupted can be repeated: what it had landed counts as landed.
    """
    spark = messages.sparkSession
    decoded = I.decode_messages(messages).where(F.col("status") == I.ACCEPTED)
    accepted = decoded.select("partition", "offset", "timestamp", I.landed_text(decoded).alias("value"))
    accepted = materialize(accepted.withColumn("digest", object_digest("value")), "accepted-messages")
    records = read_landed_folder(spark, landing).select(object_digest("line").alias("digest")).where("digest is not null")
    missing = materialize(without_record(accepted.drop("value"), records), "lost-messages")
    if not missing.isEmpty():
        minute = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d_%H-%M")
        target = f"{landing.rstrip('/')}/{minute}/recovered-{time.time_ns() // 1000}"
        lines = accepted.join(missing, ["partition", "offset"], "left_semi").select("value")
        lines.write.option("maxRecordsPerFile", records_per_file).text(target)
        name_files(spark, target)
    return missing
