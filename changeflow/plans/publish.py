"""Batch side of publishing: enrich logged keys, wrap them as JSON, write topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from changeflow.functions import messages as msg
from changeflow.model import CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION, master_schema
from changeflow.operators.batches import validate_batch
from changeflow.operators.enrich import CHANGE_EVENT_ID, CHANGE_GROUP_ID, enrich
from changeflow.operators.skew import DEFAULT_HOT_KEY_ROWS
from changeflow.operators.transforms import collect_json_by_key, equality_flag
from changeflow.session import new_run_dir, read_table
from changeflow.sources.topics import TopicSink


def master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "emp_master").select(*master_schema().fieldNames())


def change_enrich_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key-log row joined to the current master row with the same key."""
    log = read_table(spark, data_dir, "key_log")
    return enrich(log, master(spark, data_dir), "id", log_columns=(COMMIT_VERSION,), hot_key_rows=DEFAULT_HOT_KEY_ROWS)


def message_envelope(spark: SparkSession, data_dir: str, topic: str = msg.DEFAULT_TOPIC) -> DataFrame:
    """The enriched rows as JSON messages with publish time and topic."""
    return msg.to_message(change_enrich_join(spark, data_dir), topic)


def published_rows(log: DataFrame, master_rows: DataFrame) -> DataFrame:
    """What the publisher sends for log rows: the enriched row in message layout."""
    return enrich(log, master_rows, "id", log_columns=(CHANGE_TYPE, COMMIT_VERSION, COMMIT_TIMESTAMP),
                  hot_key_rows=DEFAULT_HOT_KEY_ROWS)


def enriched_schema() -> T.StructType:
    """Typed layout of a decoded change message (without the envelope fields)."""
    ms = master_schema()
    fields = [ms["id"], T.StructField(CHANGE_GROUP_ID, T.StringType()), T.StructField(CHANGE_EVENT_ID, T.StringType()),
              T.StructField(COMMIT_VERSION, T.LongType())]
    return T.StructType(fields + [f for f in ms.fields if f.name != "id"])


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse change messages back into typed columns (plus kafka_topic)."""
    log = read_table(spark, data_dir, "key_log")
    messages = msg.to_message(published_rows(log, master(spark, data_dir)), msg.DEFAULT_TOPIC)
    decoded = msg.decode(messages, enriched_schema())
    return decoded.select(*enriched_schema().fieldNames(), msg.TOPIC_FIELD)


def publish_batch(spark: SparkSession, data_dir: str, topic: str = msg.DEFAULT_TOPIC,
                  sink: TopicSink | None = None) -> DataFrame:
    """Publish every master row as a JSON message to ``topic``; returns what was written.  An empty master is refused."""
    sink = sink or TopicSink(spark, new_run_dir(spark, "topics"))
    rows = master(spark, data_dir)
    validate_batch(rows, name=f"batch for {topic}")
    messages = msg.to_message(rows, topic, keep=["id"])
    sink.publish(messages, topic, batch_id=0)
    return sink.read(topic, T.StructType([T.StructField("id", T.StringType()), T.StructField("value", T.StringType())])).select("id", "value")


def job_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flag input with ``base_flag``: base equals one exactly."""
    return equality_flag(read_table(spark, data_dir, "base_input").select("id", "base"))


def job_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id, the sorted JSON strings of each row's sub_id and value."""
    return collect_json_by_key(read_table(spark, data_dir, "collect_input"), "id", ["sub_id", "value"])


# Check SQL (DuckDB dialect) stating the expected result for the deterministic jobs above.
CHANGE_ENRICH_JOIN_SQL = """
SELECT k.id, k.group_id AS change_group_id, k.event_id AS change_event_id, k._commit_version,
       m.name, m.email, m.age, m.salary, m.created_at, m.is_active, m.location, m.address1, m.address2,
       m.city, m.state, m.zip, m.group_id, m.event_id
FROM key_log k JOIN emp_master m ON k.id = m.id
"""

MESSAGE_DECODE_SQL = """
SELECT k.id, k.group_id AS change_group_id, k.event_id AS change_event_id, k._commit_version,
       m.name, m.email, m.age, m.salary, m.created_at, m.is_active, m.location, m.address1, m.address2,
       m.city, m.state, m.zip, m.group_id, m.event_id, 'input-topic' AS kafka_topic
FROM key_log k JOIN emp_master m ON k.id = m.id
"""

JOB_FLAG_SQL = """
SELECT id, base,
       coalesce(regexp_matches(base, '^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$')
                AND TRY_CAST(regexp_replace(base, '^\\s+|\\s+$', '', 'g') AS DOUBLE) = 1, false) AS base_flag
FROM base_input
"""

JOB_COLLECT_SQL = """
SELECT id, list_sort(list(CASE
    WHEN sub_id IS NULL AND value IS NULL THEN '{}'
    WHEN value IS NULL THEN json_object('sub_id', sub_id)::VARCHAR
    WHEN sub_id IS NULL THEN json_object('value', value)::VARCHAR
    ELSE json_object('sub_id', sub_id, 'value', value)::VARCHAR END)) AS to_json
FROM collect_input GROUP BY id
"""
