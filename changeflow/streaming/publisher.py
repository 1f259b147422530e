"""Publish logged changes as they arrive.

The key log is tailed with the file stream source.  Each micro-batch re-reads
the master, joins the logged keys to it (keys missing from the master drop
out), wraps every row as a JSON message and writes the batch to the topic.
A failed write either raises (stopping the query; the batch is replayed from
the checkpoint on restart, so delivery is at least once) or, with an error
sink, sends the batch's enriched rows with the failure to
``<topic>_batch_errors``; if that write fails too, the query fails.

The starting position (``earliest``, ``latest`` or a version number) is
resolved once, on the first start, and stored beside the checkpoint, so a
restart neither skips nor repeats versions.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions import messages as msg
from changeflow.model import CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION
from changeflow.operators.batches import batch_counts, error_envelope
from changeflow.operators.enrich import CHANGE_EVENT_ID, enrich
from changeflow.operators.skew import DEFAULT_HOT_KEY_ROWS
from changeflow.sources import files
from changeflow.sources.changelog import KeyLog, log_schema
from changeflow.sources.topics import TopicSink

log = logging.getLogger(__name__)

START_FILE = "_start_version"
KEEP = [CHANGE_EVENT_ID, "id", COMMIT_VERSION]
ERROR_COLUMNS = ["error_batch_id", "error_message", "error_timestamp"]


def resolve_start(spark: SparkSession, key_log: KeyLog, checkpoint: str, start) -> int | None:
    """The first version to publish, resolved once and kept with the checkpoint.

    ``earliest`` publishes everything, ``latest`` only versions after the newest
    stored one at first start, a number publishes from that version on.
    Returns None for "from the beginning".
    """
    stored = files.read_text(spark, f"{checkpoint}/{START_FILE}")
    if stored is not None:
        return None if stored == "earliest" else int(stored)
    if start in (None, "earliest"):
        value = None
    elif start == "latest":
        newest = key_log.latest_version()
        value = None if newest is None else newest + 1
    else:
        value = int(start)
    files.write_text(spark, f"{checkpoint}/{START_FILE}", "earliest" if value is None else str(value))
    return value


class ChangePublisher:
    """Stream a key log, enrich each micro-batch with the master, publish JSON."""

    def __init__(
        self,
        spark: SparkSession,
        key_log: KeyLog,
        read_master: Callable[[], DataFrame],
        sink: TopicSink,
        checkpoint: str,
        topic: str = msg.DEFAULT_TOPIC,
        error_sink: TopicSink | None = None,
        start="earliest",
        max_files_per_trigger: int | None = None,
        hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
    ):
        self.spark = spark
        self.key_log = key_log
        self.read_master = read_master
        self.sink = sink
        self.checkpoint = checkpoint.rstrip("/")
        self.topic = topic
        self.error_sink = error_sink
        self.start = start
        self.max_files = max_files_per_trigger
        self.hot_key_rows = hot_key_rows  # split keys logged this often per batch off the join
        self.batch_counts: dict[int, int] = {}

    @property
    def error_topic(self) -> str:
        return f"{self.topic}_batch_errors"

    def stream(self) -> DataFrame:
        """The key log as a stream, from the resolved start version."""
        self.key_log.create()
        begin = resolve_start(self.spark, self.key_log, self.checkpoint, self.start)
        reader = self.spark.readStream.schema(log_schema(self.key_log.key))
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        changes = reader.parquet(self.key_log.path)
        if begin is not None:
            changes = changes.where(F.col(COMMIT_VERSION) >= F.lit(begin))
        return changes

    def enrich_batch(self, batch: DataFrame) -> DataFrame:
        """Join one micro-batch of logged keys to the master as it stands now."""
        return enrich(batch, self.read_master(), self.key_log.key,
                      log_columns=(CHANGE_TYPE, COMMIT_VERSION, COMMIT_TIMESTAMP), hot_key_rows=self.hot_key_rows)

    def publish_batch(self, batch: DataFrame, batch_id: int) -> None:
        """The foreachBatch body: skip empty batches, enrich, publish, route failures."""
        n, n_null = batch_counts(batch, self.key_log.key)
        if n == 0:
            return  # an empty micro-batch is skipped, never published
        if n_null:
            log.warning("batch %d has %d logged rows with a NULL key; they cannot be published", batch_id, n_null)
        enriched = self.enrich_batch(batch)
        messages = msg.to_message(enriched, self.topic, keep=KEEP)
        try:
            sent = self.sink.publish(messages, self.topic, batch_id)
            self.batch_counts[batch_id] = sent
            log.info("published %d messages for %d logged rows of batch %d to %s", sent, n, batch_id, self.topic)
        except Exception as exc:
            if self.error_sink is None:
                raise
            failed = error_envelope(enriched, batch_id, str(exc))
            errors = msg.to_message(failed, self.error_topic, keep=KEEP + ERROR_COLUMNS)
            # Raises when the error topic cannot be written either.
            self.error_sink.publish(errors, self.error_topic, batch_id)
            log.warning("batch %d sent to %s: %s", batch_id, self.error_topic, exc)

    def start_query(self, available_now: bool = False, processing_time: str = "15 seconds"):
        """Start the publishing stream (processing-time trigger, or available-now for a bounded run)."""
        writer = (
            self.stream().writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.checkpoint}/offsets")
            .foreachBatch(self.publish_batch)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
        return writer.start()

    def run_available(self) -> None:
        """Publish everything logged so far, then stop (a bounded run)."""
        query = self.start_query(available_now=True)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def main(argv: list[str] | None = None) -> int:
    """Run the publisher until stopped: ``python -m changeflow.streaming.publisher``."""
    import argparse

    parser = argparse.ArgumentParser(prog="changeflow.streaming.publisher",
                                     description="Publish logged changes enriched with the master as JSON messages.")
    parser.add_argument("--key-log", required=True, help="folder of the key log")
    parser.add_argument("--master", required=True, help="Parquet folder of the current master, re-read per batch")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
    parser.add_argument("--topic", default=msg.DEFAULT_TOPIC)
    parser.add_argument("--topics-root", help="folder for file topics (when not writing to Kafka)")
    parser.add_argument("--kafka-bootstrap", help="bootstrap servers: write with the Kafka connector instead")
    parser.add_argument("--start", default="earliest", help="earliest, latest or a version number")
    parser.add_argument("--trigger", default="15 seconds", help="processing-time trigger interval")
    parser.add_argument("--max-files", type=int, help="most key-log files in one batch, to limit the first batch of a long log")
    parser.add_argument("--dead-letter", action="store_true", help="route failed batches to <topic>_batch_errors")
    parser.add_argument("--available-now", action="store_true", help="publish what is logged so far, then stop")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("changeflow-publisher").getOrCreate()
    if args.kafka_bootstrap:
        sink = TopicSink(spark, fmt="kafka", options={"kafka.bootstrap.servers": args.kafka_bootstrap})
    else:
        sink = TopicSink(spark, args.topics_root)
    start = args.start if args.start in ("earliest", "latest") else int(args.start)
    publisher = ChangePublisher(
        spark, KeyLog(spark, args.key_log), lambda: spark.read.parquet(args.master), sink, args.checkpoint,
        topic=args.topic, error_sink=sink if args.dead_letter else None, start=start,
        max_files_per_trigger=args.max_files,
    )
    if args.available_now:
        publisher.run_available()
    else:
        publisher.start_query(processing_time=args.trigger).awaitTermination()
    return 0


if __name__ == "__main__":
    import sys

    sys.exit(main())
