"""The set-based replay equals applying the loads one by one (sequential model)."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import pytest
from pyspark.sql import types as T

from changeflow.model import FeedSpec
from changeflow.operators import replay
from changeflow.plans import replay_reports as RR
from tests import bruteforce as B


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    data_dir = request.getfixturevalue(request.param)
    loads, rows_by_load, master_rows = B.load_tables(data_dir)
    return data_dir, B.replay(loads, rows_by_load, master_rows)


def test_action_counts(spark, case):
    data_dir, ref = case
    got = Counter({(r.load_no, r.feed, r.action): r.n for r in RR.load_action_counts(spark, data_dir).collect()})
    assert got == +ref["counts"]


def test_master_changes_and_audit(spark, case):
    data_dir, ref = case
    got = Counter((r.load_no, r.id, r._change_type) for r in RR.master_change_capture(spark, data_dir).collect())
    assert got == Counter(ref["master_changes"])
    audit = {r.id: (r.load_no, r.feed) for r in RR.master_lineage_audit(spark, data_dir).collect()}
    assert audit == {k: (v["_last"] or (None, None)) for k, v in ref["master"].items()}


def test_final_master_and_staging(spark, case):
    data_dir, ref = case
    cols = ["id"] + B.MASTER_VALUES
    fold = RR._fold_all(spark, data_dir)
    got = Counter(tuple(norm(getattr(r, c)) for c in cols) for r in fold.master.collect())
    exp = Counter(tuple(norm(k if c == "id" else v.get(c)) for c in cols) for k, v in ref["master"].items())
    exp.update(tuple(norm(v.get(c)) for c in cols) for v in ref["master_null"])
    assert got == exp
    staging = RR.staging_state_as_of_load(spark, data_dir, 10**12).collect()
    got = Counter(tuple(norm(getattr(r, c)) for c in B.ENTITY) for r in staging)
    exp = Counter(tuple(norm(v[c]) for c in B.ENTITY) for v in ref["staging"]["emp"].values())
    exp.update(tuple(norm(v[c]) for c in B.ENTITY) for v in ref["staging_null"]["emp"])
    assert got == exp


def test_master_history_and_silent_changes(spark, case):
    data_dir, ref = case
    per_key: dict = {}
    for load_no, key, _ in ref["master_changes"]:
        if key is not None:
            per_key.setdefault(key, []).append(load_no)
    got = {r.id: list(r.loads) for r in RR.master_row_history(spark, data_dir).collect()}
    assert got == {k: sorted(v) for k, v in per_key.items()}
    silent = {(r.load_no, r.feed): (r.n_staged, r.n_master_changed) for r in
              RR.silent_changes_per_load(spark, data_dir).collect()}
    staged = Counter((n, f) for n, f, _, _ in ref["staged"])
    changed = Counter(n for n, _, _ in ref["master_changes"])
    assert {k: v[0] for k, v in silent.items()} == dict(staged)
    assert {k[0]: v[1] for k, v in silent.items() if v[1]} == dict(changed)


def test_changes_rebuild_staging(spark, sf001):
    """Applying the change feed in version order to an empty table gives the staging table."""
    changes = RR.changes_per_load(spark, sf001)
    rows = sorted(changes.collect(), key=lambda r: r._commit_version)
    state, nulls = {}, 0
    for r in rows:
        if r.id is None:
            nulls += 1
        else:
            state[r.id] = r.event_id
    assert len(state) + nulls == RR.staging_state_as_of_load(spark, sf001, 10**12).count()


def test_top_churn_is_ranked(spark, sf001):
    rows = RR.top_churn_keys(spark, sf001).collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r.n_updates, r.id) for r in rows]
    assert keys == sorted(keys)


def test_replay_of_a_map_column(spark):
    tags = T.MapType(T.StringType(), T.IntegerType())
    feed = FeedSpec("tagged", T.StructType().add("id", "string").add("tags", tags))
    columns = "load_no long, id string, tags map<string,int>, group_id string, event_id string"
    rows = spark.createDataFrame(
        [
            (1, "a", {"x": 1, "y": 2}, "g1", "e1"),
            (1, "b", {"x": 1}, "g1", "e2"),
            (2, "a", {"y": 2, "x": 1}, "g2", "e3"),
            (2, "b", {"x": 2}, "g2", "e4"),
        ],
        columns,
    )
    classified = replay.classify_loads(rows, None, feed)
    changes = replay.change_feed(classified.accepted, feed, with_preimages=False)
    expected = {"a": ({"x": 1, "y": 2}, "e1"), "b": ({"x": 2}, "e4")}
    assert {r.id: (r.tags, r.event_id) for r in replay.next_snapshot(None, changes, feed).collect()} == expected
    master = spark.createDataFrame([], columns.partition(", ")[2])
    folded = replay.fold_into_master(master, {feed: changes}).master
    assert {r.id: (r.tags, r.event_id) for r in folded.collect()} == expected


def test_next_tables_are_read_from_the_stored_changes_without_a_shuffle(spark, tmp_path):
    """The stored changes mark each key's newest row, so neither table is aggregated again."""
    feed = FeedSpec("named", T.StructType().add("id", "string").add("name", "string"))
    stored = "id string, name string, group_id string, event_id string"
    rows = spark.createDataFrame(
        [(1, "a", "old", "g1", "e1"), (2, "a", "new", "g2", "e2"), (3, "a", "new", "g3", "e3"),
         (1, "b", "kept", "g1", "e4"), (1, None, "unkeyed", "g1", "e5"), (2, None, "unkeyed", "g2", "e6")],
        f"load_no long, {stored}",
    )
    master = spark.createDataFrame([("a", "before", "g0", "e7"), ("c", "untouched", "g0", "e8")], stored)
    changes = replay.change_feed(replay.classify_loads(rows, None, feed).accepted, feed, mark_newest=True)
    changes.write.parquet(f"{tmp_path}/changes")
    changes = spark.read.parquet(f"{tmp_path}/changes")
    posted = changes.where("_change_type != 'update_preimage'")
    replay.flag_master_changes(master, {feed: posted}).write.parquet(f"{tmp_path}/flags")
    staging = replay.next_snapshot(None, changes, feed)
    folded = replay.apply_master_flags(master, spark.read.parquet(f"{tmp_path}/flags"), broadcast_changed=True).master
    newest = [("a", "new", "e2"), ("b", "kept", "e4"), (None, "unkeyed", "e5"), (None, "unkeyed", "e6")]
    assert Counter((r.id, r.name, r.event_id) for r in staging.collect()) == Counter(newest)
    assert Counter((r.id, r.name, r.event_id) for r in folded.collect()) == Counter([*newest, ("c", "untouched", "e8")])
    for table in (staging, folded):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "Exchange hashpartitioning" not in plan and "Aggregate" not in plan


def test_rows_without_event_ids_get_new_ones_after_the_shuffle(spark):
    feed = FeedSpec("named", T.StructType().add("id", "string").add("name", "string"))
    rows = spark.createDataFrame(
        [(1, "a", "old", "g1"), (2, "a", "new", "g2"), (1, None, "same", "g1"), (2, None, "same", "g2"), (1, "r", "x", "g1"), (1, "r", "y", "g1")],
        "load_no long, id string, name string, group_id string",
    )
    classified = replay.classify_loads(rows, None, feed)
    newest = replay.next_snapshot(None, replay.change_feed(classified.accepted, feed, mark_newest=True), feed).collect()
    assert Counter((r.id, r.name, r.group_id) for r in newest) == Counter([("a", "new", "g2"), (None, "same", "g1"), (None, "same", "g2")])
    ids = [r.event_id for r in [*newest, *classified.rejected.collect()]]
    assert None not in ids and len(set(ids)) == 5
