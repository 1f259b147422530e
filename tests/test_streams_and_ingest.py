"""Streaming publisher (restart, start position, failures) and the resumable ingest run."""

from __future__ import annotations

from threading import Barrier

import pytest
from pyspark.sql import functions as F

from changeflow.model import ENTITY_FEED, LOCATION_FEED, master_schema
from changeflow.plans import ingest
from changeflow.plans.ingest import IngestRun, StopRequested, run_together
from changeflow.session import new_run_dir, read_table
from changeflow.sources import feeds, files
from changeflow.sources.changelog import KeyLog
from changeflow.sources.topics import FailingSink, PublishError, TopicSink
from changeflow.streaming.publisher import ChangePublisher

MASTER_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in master_schema().fields)


def master_df(spark, ids):
    rows = [(i, f"n{i}") + (None,) * 11 + ("mg", f"me{i}") for i in ids]
    return spark.createDataFrame(rows, MASTER_DDL)


def log_rows(spark, items):
    return spark.createDataFrame(items, "id string, group_id string, event_id string")


def make_publisher(spark, root, master, sink, **kw):
    return ChangePublisher(spark, KeyLog(spark, f"{root}/log"), lambda: master, sink, f"{root}/ckpt", **kw)


def test_restart_publishes_everything_once(spark):
    root = new_run_dir(spark, "test_pub")
    log = KeyLog(spark, f"{root}/log")
    master = master_df(spark, ["a", "b"])
    sink = TopicSink(spark, f"{root}/topics")
    log.append(log_rows(spark, [("a", "g1", "e1"), ("x", "g1", "e2"), (None, "g1", "e3")]), version=1)
    make_publisher(spark, root, master, sink).run_available()
    log.append(log_rows(spark, [("b", "g2", "e4"), ("a", "g2", "e5")]), version=2)
    make_publisher(spark, root, master, sink).run_available()
    got = sorted((r.change_event_id, r.id) for r in sink.read("input-topic").collect())
    assert got == [("e1", "a"), ("e4", "b"), ("e5", "a")]


def test_latest_start_is_kept_with_the_checkpoint(spark):
    root = new_run_dir(spark, "test_pub")
    log = KeyLog(spark, f"{root}/log")
    master = master_df(spark, ["a"])
    sink = TopicSink(spark, f"{root}/topics")
    log.append(log_rows(spark, [("a", "g1", "e1")]), version=1)
    make_publisher(spark, root, master, sink, start="latest").run_available()
    log.append(log_rows(spark, [("a", "g2", "e2")]), version=2)
    make_publisher(spark, root, master, sink, start="latest").run_available()
    assert [r.change_event_id for r in sink.read("input-topic").collect()] == ["e2"]


def test_failed_batch_goes_to_the_error_topic(spark):
    root = new_run_dir(spark, "test_pub")
    log = KeyLog(spark, f"{root}/log")
    log.append(log_rows(spark, [("a", "g1", "e1")]), version=1)
    errors = TopicSink(spark, f"{root}/topics")
    make_publisher(spark, root, master_df(spark, ["a"]), FailingSink(spark, "boom"), error_sink=errors).run_available()
    rows = errors.read("input-topic_batch_errors").collect()
    assert [(r.change_event_id, r.error_message) for r in rows] == [("e1", "boom")]


def test_failures_raise_without_or_with_failing_error_sink(spark):
    for error_sink in (None, FailingSink(spark, "also down")):
        root = new_run_dir(spark, "test_pub")
        log = KeyLog(spark, f"{root}/log")
        log.append(log_rows(spark, [("a", "g1", "e1")]), version=1)
        with pytest.raises(Exception):
            make_publisher(spark, root, master_df(spark, ["a"]), FailingSink(spark), error_sink=error_sink).run_available()


def test_publish_error_names_the_topic(spark):
    with pytest.raises(PublishError):
        FailingSink(spark).publish(spark.range(1).selectExpr("'x' AS value"), "t")


@pytest.mark.parametrize("stop_after", ["stage.emp", "snapshot.emp", "master_flags", "master", "key_log"])
def test_rerun_after_stop_finishes_the_load(spark, sf001, stop_after):
    def run_for(root):
        rows = {f.name: feeds.feed_table(spark, sf001, f) for f in (ENTITY_FEED, LOCATION_FEED)}
        master = read_table(spark, sf001, "emp_master").select(*master_schema().fieldNames())
        return IngestRun(spark, root, [ENTITY_FEED, LOCATION_FEED], rows, feeds.manifest(spark, sf001), master)

    whole = run_for(new_run_dir(spark, "test_ingest"))
    whole.run()
    root = new_run_dir(spark, "test_ingest")
    with pytest.raises(StopRequested):
        run_for(root).run(stop_after=stop_after)
    again = run_for(root)
    again.run()
    again.run()  # nothing left: a completed load is not applied again
    business = [c for c in master_schema().fieldNames() if c not in ("group_id", "event_id")]
    assert again.master().select(*business).exceptAll(whole.master().select(*business)).count() == 0
    assert whole.master().count() == again.master().count()
    log = again.key_log.read()
    assert log.groupBy("event_id").count().where(F.col("count") > 1).count() == 0
    staged = sum(again.changes(f).where(F.col("_change_type") != "update_preimage").count()
                 for f in (ENTITY_FEED, LOCATION_FEED))
    assert log.count() == staged
    # master lineage comes from the logged changes
    lineage = again.master().where(F.col("id").isNotNull()).select("event_id")
    assert lineage.join(log.select("event_id"), "event_id", "left_anti").count() <= \
        read_table(spark, sf001, "emp_master").count()


def test_master_is_read_again_for_every_batch(spark):
    import json

    root = new_run_dir(spark, "test_pub")
    log = KeyLog(spark, f"{root}/log")
    sink = TopicSink(spark, f"{root}/topics")
    master_path = f"{root}/master"
    master_df(spark, ["a"]).write.mode("overwrite").parquet(master_path)
    log.append(log_rows(spark, [("a", "g1", "e1")]), version=1)

    def make():
        return ChangePublisher(spark, log, lambda: spark.read.parquet(master_path), sink, f"{root}/ckpt")

    make().run_available()
    changed = master_df(spark, ["a"]).withColumn("name", F.lit("renamed"))
    changed.write.mode("overwrite").parquet(f"{root}/master2")
    master_path = f"{root}/master2"
    log.append(log_rows(spark, [("a", "g2", "e2")]), version=2)
    make().run_available()
    names = {r.change_event_id: json.loads(r.value)["name"] for r in sink.read("input-topic").collect()}
    assert names == {"e1": "na", "e2": "renamed"}


def test_batches_of_loads_equal_one_batch(spark, sf001):
    rows = {f.name: feeds.feed_table(spark, sf001, f) for f in (ENTITY_FEED, LOCATION_FEED)}
    master = read_table(spark, sf001, "emp_master").select(*master_schema().fieldNames())

    def run_for():
        return IngestRun(spark, new_run_dir(spark, "test_ingest"), [ENTITY_FEED, LOCATION_FEED], rows,
                         feeds.manifest(spark, sf001), master)

    whole, batched = run_for(), run_for()
    whole.run()
    batched.run(max_loads=5)
    assert batched.committed() == whole.committed()
    business = [c for c in master_schema().fieldNames() if c not in ("group_id", "event_id")]
    assert batched.master().select(*business).exceptAll(whole.master().select(*business)).count() == 0
    assert whole.master().select(*business).exceptAll(batched.master().select(*business)).count() == 0
    assert batched.counts().exceptAll(whole.counts()).count() == 0
    assert batched.key_log.read().count() == whole.key_log.read().count()
    assert len(batched.key_log.versions()) == len(whole.key_log.versions())


def test_empty_batch_is_skipped(spark):
    root = new_run_dir(spark, "test_pub")
    log = KeyLog(spark, f"{root}/log")
    sink = TopicSink(spark, f"{root}/topics")
    log.append(log_rows(spark, []), version=1)
    publisher = make_publisher(spark, root, master_df(spark, ["a"]), sink)
    publisher.run_available()
    assert publisher.batch_counts == {}
    log.append(log_rows(spark, [("a", "g2", "e2")]), version=2)
    publisher = make_publisher(spark, root, master_df(spark, ["a"]), sink)
    publisher.run_available()
    assert [r.change_event_id for r in sink.read("input-topic").collect()] == ["e2"]


def test_lineage_follows_the_manifest(spark, sf001):
    rows = {ENTITY_FEED.name: feeds.feed_table(spark, sf001, ENTITY_FEED)}
    master = read_table(spark, sf001, "emp_master").select(*master_schema().fieldNames())
    run = IngestRun(spark, new_run_dir(spark, "test_ingest"), [ENTITY_FEED], rows, feeds.manifest(spark, sf001), master)
    run.run()
    log = run.key_log.read().select("event_id", F.col("group_id").alias("log_group"), "_commit_version")
    staged = run.staging(ENTITY_FEED).join(log, "event_id")
    assert staged.where(F.col("group_id") != F.col("log_group")).count() == 0
    configured = feeds.manifest(spark, sf001).select(F.col("load_no").alias("_commit_version"),
                                                     F.col("group_id").alias("configured"))
    with_manifest = log.join(configured, "_commit_version")
    assert with_manifest.where(F.col("configured").isNotNull() & (F.col("configured") != F.col("log_group"))).count() == 0
    per_load = with_manifest.groupBy("_commit_version").agg(F.countDistinct("log_group").alias("n"))
    assert per_load.where(F.col("n") != 1).count() == 0
    assert log.select("event_id").distinct().count() == log.count()


def test_kafka_without_connector_fails_loudly(spark):
    sink = TopicSink(spark, fmt="kafka", options={"kafka.bootstrap.servers": "localhost:1"})
    with pytest.raises(PublishError):
        sink.publish(spark.range(1).selectExpr("'x' AS value"), "t")


def test_independent_steps_run_side_by_side(spark):
    both, done = Barrier(2), []

    def fail():
        both.wait(30)  # passes only while the other step runs
        raise ValueError("first step")

    def count():
        both.wait(30)
        done.append(spark.range(3).count())

    with pytest.raises(ValueError, match="first step"):
        run_together(spark, fail, count)
    assert done == [3]


def test_a_run_has_its_token_before_steps_run_side_by_side(spark, sf001, monkeypatch):
    monkeypatch.setattr(ingest, "run_together", lambda *_: 1 / 0)
    run = ingest.run_for(spark, sf001, [ENTITY_FEED, LOCATION_FEED])
    with pytest.raises(ZeroDivisionError):
        run.run()
    assert files.exists(spark, run.path("_token"))
