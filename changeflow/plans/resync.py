"""Bring a consumer's copy of the master back in line with it, through its topic.

A copy that is built from messages drifts when messages were lost or rows left the
master.  The copy's present state is read from the topic, compared with the master,
and one message is sent for each key that the copy lacks, has outdated or should no
longer hold.  Once these are the topic's newest messages, nothing is left to send.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions import messages as msg
from changeflow.functions.compare import changed
from changeflow.functions.lineage import new_id
from changeflow.model import CHANGE_TYPE, DELETE, INSERT, LINEAGE_COLUMNS, UPDATE_POSTIMAGE
from changeflow.operators.enrich import CHANGE_EVENT_ID, CHANGE_GROUP_ID
from changeflow.plans.publish import master
from changeflow.session import new_run_dir, read_table
from changeflow.sources.topics import TopicSink
from changeflow.streaming.consumer import newest_rows


def held_copy(messages: DataFrame, row_schema: T.StructType, key: str = "id", topic: str = msg.DEFAULT_TOPIC) -> DataFrame:
    """What a consumer of ``topic`` holds: the newest row of each key, unless its newest message deletes it."""
    with_type = T.StructType([*row_schema.fields, T.StructField(CHANGE_TYPE, T.StringType())])
    newest = newest_rows(messages, with_type, key, topic).where(~F.col("_row")[CHANGE_TYPE].eqNullSafe(DELETE))
    return newest.select(*[F.col(c) if c == key else F.col("_row")[c].alias(c) for c in row_schema.fieldNames()])


def copy_differences(copy: DataFrame, master_rows: DataFrame, key: str = "id") -> DataFrame:
    """Changes that turn ``copy`` into the master: the master's columns and ``_change_type``.

    Rows with a NULL key are left out.  Times are compared to the millisecond, as
    messages hold no more.  Lineage is not compared.  A delete has only its key.
    """
    columns = [c for c in master_rows.columns if c != key]
    values = [f for f in master_rows.schema.fields if f.name in columns and f.name not in LINEAGE_COLUMNS]
    wanted = master_rows.where(F.col(key).isNotNull()).select(F.col(key).alias("_wanted"), F.struct(*columns).alias("_b"))
    both = copy.select(F.col(key).alias("_held"), F.struct(*columns).alias("_a")).join(wanted, F.col("_held") == F.col("_wanted"), "full")

    def sent(row: str) -> list[Column]:
        return [F.date_trunc("millisecond", F.col(row)[f.name]) if isinstance(f.dataType, T.TimestampType) else F.col(row)[f.name] for f in values]

    differs = changed(sent("_a"), sent("_b"), [f.dataType for f in values])
    kind = F.when(F.col("_held").isNull(), INSERT).when(F.col("_wanted").isNull(), DELETE).when(differs, UPDATE_POSTIMAGE)
    rows = both.withColumn(CHANGE_TYPE, kind).where(F.col(CHANGE_TYPE).isNotNull())
    return rows.select(F.coalesce("_wanted", "_held").alias(key), CHANGE_TYPE, *[F.col("_b")[c].alias(c) for c in columns])


def publish_changes(changes: DataFrame, sink: TopicSink, topic: str = msg.DEFAULT_TOPIC, key: str = "id", batch_id: int = 0) -> int:
    """Publish one message for each row, under one new change_group_id; returns how many were sent."""
    rest = [c for c in changes.columns if c != key]
    rows = changes.select(key, F.lit(str(uuid.uuid4())).alias(CHANGE_GROUP_ID), new_id().alias(CHANGE_EVENT_ID), *rest)
    keep = [key, *[c for c in rest if c not in LINEAGE_COLUMNS]]
    return sink.publish(msg.to_message(rows, topic, keep=keep), topic, batch_id)


def resync(messages: DataFrame, master_rows: DataFrame, sink: TopicSink, topic: str = msg.DEFAULT_TOPIC, batch_id: int = 0) -> int:
    """Publish whatever the copy built from ``messages`` lacks, has outdated or should no longer hold."""
    differences = copy_differences(held_copy(messages, master_rows.schema, topic=topic), master_rows)
    return publish_changes(differences, sink, topic, batch_id=batch_id)


def job_resync_consumer(spark: SparkSession, data_dir: str, sink: TopicSink | None = None) -> DataFrame:
    """Compare the copy that the topic's messages give with the master and publish the differences; returns these."""
    sink, rows = sink or TopicSink(spark, new_run_dir(spark, "topics")), master(spark, data_dir)
    resync(read_table(spark, data_dir, "topic_messages"), rows, sink)
    business = [f for f in rows.schema.fields if f.name not in ("id", *LINEAGE_COLUMNS)]
    sent = T.StructType([rows.schema["id"], T.StructField(CHANGE_TYPE, T.StringType()), *business])
    return sink.read(msg.DEFAULT_TOPIC, sent).select(*sent.fieldNames())
