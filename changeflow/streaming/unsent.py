"""Watch the key log and the topic side by side, and report changes that were not sent in time.

Both are read as streams and joined on the change's event id.  A logged change is
due ``wait_seconds`` after its commit.  It is reported once the clock has passed that
time and no message with its event id was published by then.  The clock is the latest
commit or publish time seen in either stream, whatever the topic.

The join drops a change from its state when it was sent or reported, and a message
``CLOCK_SKEW`` after its publish time.  Rows that arrive after the clock has passed
their own time are late and not looked at, unless ``lateness`` holds the clock back.
Each micro-batch writes its reports to ``<root>/reports/batch_id=N``; a repeated batch
replaces its folder, so a restart reports nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions import messages as msg
from changeflow.model import COMMIT_TIMESTAMP, COMMIT_VERSION, EVENT_ID, schema_of
from changeflow.operators.corrections import of_keys
from changeflow.operators.enrich import CHANGE_EVENT_ID
from changeflow.operators.sizing import PLANNER
from changeflow.sources import files
from changeflow.sources.changelog import KeyLog, log_schema
from changeflow.streaming.consumer import MESSAGE_SCHEMA

WAIT_SECONDS = 60
# A message may carry a publish time this long before its change's commit time.
CLOCK_SKEW = "1 day"
REPORT_SCHEMA = schema_of("change_event_id string, id string, _commit_version bigint, due_at timestamp")
CLOCK_POLICY = "spark.sql.streaming.multipleWatermarkPolicy"


class UnsentWatch:
    """Reports the logged changes that have a master row but no message within the set time."""

    def __init__(self, spark: SparkSession, key_log: KeyLog, messages: str, read_master: Callable[[], DataFrame], root: str,
                 wait_seconds: int = WAIT_SECONDS, from_version: int | None = None, topic: str = msg.DEFAULT_TOPIC,
                 lateness: str = "0 seconds"):
        self.spark = spark
        self.key_log = key_log
        self.messages = messages
        self.read_master = read_master
        self.root = root.rstrip("/")
        self.wait_seconds = wait_seconds
        self.from_version = from_version
        self.topic = topic
        self.lateness = lateness

    def _logged(self) -> DataFrame:
        changes = self.spark.readStream.schema(log_schema(self.key_log.key)).parquet(self.key_log.path)
        if self.from_version is not None:
            changes = changes.where(F.col(COMMIT_VERSION) >= self.from_version)
        rows = changes.select(EVENT_ID, F.col(self.key_log.key).alias("id"), COMMIT_VERSION, COMMIT_TIMESTAMP)
        return rows.withWatermark(COMMIT_TIMESTAMP, self.lateness)

    def _sent(self) -> DataFrame:
        fields = msg.message_schema(schema_of(f"{CHANGE_EVENT_ID} string"))
        parsed = self.spark.readStream.schema(MESSAGE_SCHEMA).parquet(self.messages).select(
            "topic", F.from_json("value", fields, msg.JSON_OPTIONS).alias("m"))
        timed = parsed.select("topic", F.col("m")[CHANGE_EVENT_ID].alias("event"), F.col("m")[msg.TIME_FIELD].alias("sent_at"))
        timed = timed.where(F.col("sent_at").isNotNull()).withWatermark("sent_at", self.lateness)
        # Messages of other topics move the clock too, so they are not filtered out before it is read.
        counted = (F.col("topic") == self.topic) & F.col("sent_at").isNotNull()
        return timed.select(F.when(counted, F.col("event")).alias(CHANGE_EVENT_ID), "sent_at")

    def _report(self, batch: DataFrame, batch_id: int) -> None:
        unsent = batch.where(F.col("sent_at").isNull()).select(
            F.col(EVENT_ID).alias(CHANGE_EVENT_ID), "id", COMMIT_VERSION, "due_at")
        known = of_keys(unsent, self.read_master().select(self.key_log.key), "id", PLANNER)
        known.write.mode("overwrite").parquet(f"{self.root}/reports/batch_id={batch_id}")

    def start_query(self, available_now: bool = False, processing_time: str = "15 seconds"):
        """Start the watch; it goes on from its checkpoint under ``root``."""
        self.key_log.create()
        due_at = F.col(COMMIT_TIMESTAMP) + F.expr(f"INTERVAL {self.wait_seconds} SECONDS")
        in_time = (
            (F.col(EVENT_ID) == F.col(CHANGE_EVENT_ID)) & (F.col("sent_at") <= due_at)
            & (F.col("sent_at") >= F.col(COMMIT_TIMESTAMP) - F.expr(f"INTERVAL {CLOCK_SKEW}"))
        )
        joined = self._logged().join(self._sent(), in_time, "left_outer").withColumn("due_at", due_at)
        writer = joined.writeStream.outputMode("append").option("checkpointLocation", f"{self.root}/checkpoint").foreachBatch(self._report)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
        before = self.spark.conf.get(CLOCK_POLICY)
        self.spark.conf.set(CLOCK_POLICY, "max")  # the query keeps the setting that it was started with
        try:
            return writer.start()
        finally:
            self.spark.conf.set(CLOCK_POLICY, before)

    def run_available(self) -> None:
        """Take in what has arrived, then stop."""
        query = self.start_query(available_now=True)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def reports(self) -> DataFrame:
        """Every report so far: change_event_id, id, _commit_version and due_at."""
        if not files.exists(self.spark, f"{self.root}/reports"):
            return self.spark.createDataFrame([], REPORT_SCHEMA)
        return self.spark.read.schema(REPORT_SCHEMA).parquet(f"{self.root}/reports").select(*REPORT_SCHEMA.fieldNames())
