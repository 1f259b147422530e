"""The watch for unsent changes and the resync of a consumer's copy equal plain Python models."""

from __future__ import annotations

import datetime
import json
import math

import pytest
from pyspark.sql import functions as F

from changeflow.model import master_schema
from changeflow.plans import resync
from changeflow.plans.publish import master
from changeflow.session import new_run_dir, read_table
from changeflow.sources.changelog import KeyLog
from changeflow.sources.topics import FailingSink, PublishError, TopicSink
from changeflow.streaming.unsent import UnsentWatch

START = datetime.datetime(2026, 1, 1)
BUSINESS = master_schema().fieldNames()[1:-2]


def at(seconds: float) -> datetime.datetime:
    return START + datetime.timedelta(seconds=seconds)


def message(event: str, seconds: float, topic: str = "input-topic") -> tuple:
    return topic, json.dumps({"change_event_id": event, "kafka_timestamp": at(seconds).isoformat(timespec="milliseconds") + "Z"})


def test_unsent_changes_are_reported_once(spark):
    """Made-up log and messages: changes sent in time, late, twice, never, in another topic, and without a master row."""
    root = new_run_dir(spark, "unsent")
    log = KeyLog(spark, f"{root}/key_log")
    watch = UnsentWatch(spark, log, f"{root}/messages/*", lambda: spark.createDataFrame([("a",), ("b",), (None,)], "id string"), f"{root}/watch")

    def land(version, changes, messages):
        rows = spark.createDataFrame([(k, "g", e, at(s)) for k, e, s in changes], "id string, group_id string, event_id string, at timestamp")
        log.append(rows.select("id", "group_id", "event_id", "at"), version=version, timestamp=F.col("at"))
        sent = spark.createDataFrame(messages, "topic string, value string")
        sent.select("topic", F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), "value").write.parquet(f"{root}/messages/v={version}")
        watch.run_available()
        return sorted((r["change_event_id"], r["_commit_version"], r["due_at"]) for r in watch.reports().collect())

    first = land(1, [("a", "in time", 0), ("b", "late", 0), ("a", "never", 1), ("zz", "no master row", 1), (None, "no key", 1), ("b", "other topic", 2), ("a", "open", 50)],
                 [message("in time", 60), message("in time", 61), message("late", 60.001), message("other topic", 3, "errors"), ("input-topic", "no json"), message("x", 100, "errors")])
    expected = [("late", 1, at(60)), ("never", 1, at(61)), ("other topic", 1, at(62))]
    assert first == expected
    second = land(2, [("b", "new", 101)], [message("never", 102), message("open", 105), message("x", 162)])
    assert second == sorted([*expected, ("new", 2, at(161))])


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def _to_millis(v):
    return v.replace(microsecond=v.microsecond // 1000 * 1000) if isinstance(v, datetime.datetime) else v


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_resync_sends_each_difference_once(spark, request, which):
    data_dir = request.getfixturevalue(which)
    messages, rows = read_table(spark, data_dir, "topic_messages"), master(spark, data_dir)
    copy = {r["id"]: r for r in resync.held_copy(messages, rows.schema).collect()}
    wanted = {r["id"]: r for r in rows.collect() if r["id"] is not None}
    expected = {k: "delete" for k in copy.keys() - wanted.keys()} | {k: "insert" for k in wanted.keys() - copy.keys()}
    expected |= {k: "update_postimage" for k in wanted.keys() & copy.keys()
                 if not all(_same(_to_millis(copy[k][c]), _to_millis(wanted[k][c])) for c in BUSINESS)}
    sent = resync.job_resync_consumer(spark, data_dir)
    found = sent.collect()
    assert len(found) == len(expected) and {r["id"]: r["_change_type"] for r in found} == expected
    assert all(_same(r[c], wanted[r["id"]][c] if r["id"] in wanted else None) for r in found for c in BUSINESS)


def test_a_second_resync_sends_nothing(spark):
    columns = "id string, age int, salary double, created_at timestamp, group_id string, event_id string"
    rows = spark.createDataFrame([("new", 1, 1.0, at(0.1234567), "g", "e1"), ("old", 2, float("nan"), None, "g", "e2"), ("same", 3, -0.0, at(1), "g", "e3"), (None, 4, 0.0, None, "g", "e4")], columns)
    times = {"kafka_timestamp": "2026-01-01T00:00:00.000Z"}
    held = [{"id": "old", "age": 9, "change_event_id": "1"}, {"id": "same", "age": 3, "salary": 0.0, "created_at": "2026-01-01T00:00:01.000Z", "change_event_id": "2"},
            {"id": "gone", "change_event_id": "3"}, {"id": "deleted", "_change_type": "delete", "change_event_id": "4"}]
    before = spark.createDataFrame([("input-topic", 0, i, json.dumps(m | times)) for i, m in enumerate(held)], "topic string, partition int, offset long, value string")
    sink = TopicSink(spark, new_run_dir(spark, "topics"))
    assert resync.resync(before, rows, sink) == 3
    sent = sink.read("input-topic")
    assert {r["id"]: r["_change_type"] for r in sent.collect()} == {"new": "insert", "old": "update_postimage", "gone": "delete"}
    after = before.unionByName(sent.select(F.lit("input-topic").alias("topic"), F.lit(0).alias("partition"), F.lit(9).cast("long").alias("offset"), "value"))
    assert resync.resync(after, rows, TopicSink(spark, new_run_dir(spark, "topics"))) == 0


def test_failed_resync_raises(spark, odd):
    with pytest.raises(PublishError):
        resync.job_resync_consumer(spark, odd, sink=FailingSink(spark))
