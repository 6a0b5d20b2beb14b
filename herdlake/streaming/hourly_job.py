"""The farm's hourly job: topic -> landed batch files -> readings table -> health features.

Three streams run in a chain, and each can be stopped at any point and started
again. A stage writes its output under its batch's number, then enters
the batch in its ledger, which is what the next stage reads. A batch that was
interrupted before its entry is done again and replaces its own output; afterwards nobody touches it.
So every message counts once, whichever stage is restarted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from herdlake.operators.health import FEATURE_COLUMNS, health_features
from herdlake.operators.landing import landing_validation
from herdlake.schema import READINGS_SCHEMA
from herdlake.sources.landing import list_landed_folder, read_landed_folder
from herdlake.streaming.common import finish, is_finished, open_ledger, read_or_none, replace_partitions, start
from herdlake.streaming.ingest import land_batch
from herdlake.streaming.readings import load_lines, refresh_features


@dataclass(frozen=True)
class HourlyJob:
    """Tables, files and checkpoints of one farm, all below ``root``."""

    spark: SparkSession
    root: str

    def at(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def land(self, messages: DataFrame, **trigger) -> StreamingQuery:
        """Land accepted messages in batch files and quarantine the others."""

        def handle(batch: DataFrame, number: int) -> None:
            if not is_finished(self.spark, self.at("landed"), number):
                finish(self.spark, self.at("landed"), number, land_batch(batch, number, self.at("landing"), self.at("rejected_messages")))

        return start(messages, handle, self.at("checkpoints/land"), **trigger)

    def load(self, **trigger) -> StreamingQuery:
        """Check the files of landed batches, write a verdict on each, and load them into the readings table, valid or not."""

        def handle(landed: DataFrame, number: int) -> None:
            if is_finished(self.spark, self.at("loaded"), number):
                return
            folders = [row.location for row in landed.select("location").collect()]  # one per landed batch
            lines = read_landed_folder(self.spark, folders).persist()
            verdicts = landing_validation(list_landed_folder(self.spark, folders), lines)
            replace_partitions(verdicts.withColumn("load_batch", F.lit(number).cast("long")), self.at("file_verdicts"), ["load_batch"])
            load_lines(lines, number, self.at("readings"), self.at("rejected_lines"))
            lines.unpersist()
            finish(self.spark, self.at("loaded"), number, self.at("readings"))

        return start(open_ledger(self.spark, self.at("landed")), handle, self.at("checkpoints/load"), **trigger)

    def refresh(self, **trigger) -> StreamingQuery:
        """Refresh the health features that newly loaded readings change."""

        def handle(loaded: DataFrame, number: int) -> None:
            batches = [row.batch for row in loaded.select("batch").collect()]
            readings = read_or_none(self.spark, self.at("readings"))
            if readings is not None:
                fresh = readings.where(F.col("load_batch").isin(batches))
                refresh_features(fresh, number, self.at("partials"), self.at("hourly"), self.at("features"))

        return start(open_ledger(self.spark, self.at("loaded")), handle, self.at("checkpoints/refresh"), **trigger)

    def run(self, messages: DataFrame) -> None:
        """Take in all messages that have arrived and bring every table up to date."""
        self.land(messages).awaitTermination()
        self.load().awaitTermination()
        self.refresh().awaitTermination()

    def features(self) -> DataFrame:
        """The health feature table; without rows while no complete reading has arrived."""
        features = read_or_none(self.spark, self.at("features"))
        if features is None:
            features = health_features(self.spark.createDataFrame([], READINGS_SCHEMA))
        return features.select(*FEATURE_COLUMNS)
