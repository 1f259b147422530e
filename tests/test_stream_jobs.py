"""Streams that land loads late, publish in limited batches, or build a copy from messages."""

from __future__ import annotations

import datetime
import json

import pytest

from changeflow.model import master_schema, schema_of
from changeflow.session import new_run_dir
from changeflow.sources.changelog import KeyLog
from changeflow.sources.topics import TopicSink
from changeflow.streaming.backlog import BacklogPublisher
from changeflow.streaming.publisher import ChangePublisher

MANIFEST = schema_of("load_no bigint, feed string, group_id string")
LOG = "id string, group_id string, event_id string, _commit_version long"


@pytest.mark.parametrize("limit", [1, 2, 5])
def test_limited_batches_take_whole_versions(spark, limit):
    root = new_run_dir(spark, "test_backlog")
    log, sink = KeyLog(spark, f"{root}/log"), TopicSink(spark, f"{root}/topics")
    rows = [(key, "g", f"e{v}{i}", v) for v in (3, 4, 7, 9, 12) for i, key in enumerate(("a", "x" if v == 4 else "b", None))]
    log.append(spark.createDataFrame([r if r[3] != 4 else ("x", *r[1:]) for r in rows], LOG))
    master = spark.createDataFrame([("a", "n1"), ("b", "n2")], "id string, name string")

    def publisher():
        return BacklogPublisher(ChangePublisher(spark, log, lambda: master, sink, f"{root}/checkpoint"), limit)

    first = publisher()
    first._plan(0)  # stopped after planning its first batch
    log.append(spark.createDataFrame([("a", "g", "e15", 15)], LOG))
    batches = publisher().run_available(max_batches=1) + publisher().run_available()
    versions = [3, 4, 7, 9, 12, 15]
    assert batches == -(-len(versions) // limit) if limit != 5 else batches == 2
    got = {(r.change_event_id, r.batch_id) for r in sink.read("input-topic").select("change_event_id", "batch_id").collect()}
    want = {(f"e{v}{i}", n // limit) for n, v in enumerate(versions[:-1]) if v != 4 for i in (0, 1)}
    assert got == want | {("e15", 5 // limit)}
    assert publisher().run_available() == 0


def message(offset, key, event, second, topic="input-topic", **fields):
    at = f"2026-01-01T00:00:{second:02d}.000Z"
    body = {"id": key, "change_event_id": event, "kafka_timestamp": at, **fields}
    return topic, 0, offset, json.dumps({k: v for k, v in body.items() if v is not None})
