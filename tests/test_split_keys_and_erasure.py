"""Joining split keys equals a plain Python model; erased keys are in no stored file."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import duckdb
import pytest

from changeflow.model import ENTITY_FEED, LOCATION_FEED, master_schema
from changeflow.plans import erasure, split_keys
from changeflow.plans.corrections import all_feeds, withdraw_load
from changeflow.plans.ingest import IngestRun
from changeflow.session import new_run_dir
from changeflow.sources import files
from changeflow.sources.topics import TopicSink
from tests import bruteforce as B
from tests.test_corrections import master_of, values


def clean(key: str) -> str:
    return key.strip(" \t\n\x0b\f\r").upper()


def joined_by_hand(loads, rows_by_load, master: dict) -> dict:
    groups = defaultdict(list)
    for key in master:
        groups[clean(key)].append(key)
    out = {}
    for name, keys in groups.items():
        if len(keys) < 2:
            continue
        row = {}
        for feed, columns in B.FEED_COLUMNS.items():
            source = next((master[k] for k in sorted(keys) if any(master[k][c] is not None for c in columns[1:])), dict.fromkeys(columns))
            for load_no, _ in sorted(x for x in loads if x[1] == feed):
                listed = rows_by_load.get(load_no, [])
                n = Counter(r["id"] for r in listed)
                source = next((r for r in reversed(listed) if r["id"] in keys and n[r["id"]] == 1), source)
            row |= {c: source[c] for c in columns[1:]}
        out[name] = (len(keys), values(row), keys)
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_split_keys_are_joined(spark, request, which):
    data_dir = request.getfixturevalue(which)
    loads, rows_by_load, master_rows = B.load_tables(data_dir)
    expected = joined_by_hand(loads, rows_by_load, B.replay(loads, rows_by_load, master_rows)["master"])
    run = all_feeds(spark, data_dir)
    before, unkeyed = master_of(run)
    found = split_keys.join_split_keys(run)
    assert {r["id"]: (r["n_joined"], values(r)) for r in found.collect()} == {k: v[:2] for k, v in expected.items()}
    replaced = {k for _, _, keys in expected.values() for k in keys}
    assert master_of(run) == ({k: v for k, v in before.items() if k not in replaced} | {k: v[1] for k, v in expected.items()}, unkeyed)
    assert split_keys.split_rows(run.master()).count() == 0
    version = run.committed()
    assert {r["id"] for r in run.key_log.read_from(version).collect()} == set(expected)
    split_keys.join_split_keys(run)
    assert run.committed() == version
    with pytest.raises(RuntimeError, match="joined-keys"):
        withdraw_load(run, loads[0][0])


def test_a_feed_without_rows_keeps_the_masters_values(spark):
    """Made-up employees: one id written in three ways, of which a load lists one."""
    master = [(" a1", "old", None), ("A1", None, "Plant 1"), ("a1 ", None, "Plant 2"), ("b", "other", None), (None, "none", None)]
    columns = [f.name for f in ENTITY_FEED.schema.fields] + LOCATION_FEED.columns[1:] + ["group_id", "event_id"]
    rows = [{"id": i, "name": n, "location": p} for i, n, p in master]
    initial = spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], master_schema())
    feed_rows = {
        f.name: spark.createDataFrame([], f"load_no long, line_no long, {', '.join(x.name + ' ' + x.dataType.simpleString() for x in f.schema.fields)}")
        for f in (ENTITY_FEED, LOCATION_FEED)
    }
    listed = spark.createDataFrame([(1, 1, "a1 ", "new", None, None, None, None, None)], feed_rows["emp"].schema)
    manifest = spark.createDataFrame([(1, "emp", None)], "load_no long, feed string, group_id string")
    run = IngestRun(spark, new_run_dir(spark, "ingest"), [ENTITY_FEED, LOCATION_FEED], feed_rows | {"emp": listed}, manifest, initial)
    run.run()
    found = split_keys.join_split_keys(run).collect()
    assert [(r["id"], r["n_joined"], r["name"], r["location"]) for r in found] == [("A1", 3, "new", "Plant 1")]
    assert {r["id"] for r in run.master().collect()} == {"A1", "b", None}


def stored_ids(run) -> set:
    """Every id in any Parquet file under the run's folder."""
    found = set()
    root = run.root.removeprefix("file:")
    con = duckdb.connect()
    for (file,) in con.execute(f"SELECT file FROM glob('{root}/**/*.parquet')").fetchall():
        names = [r[0] for r in con.execute(f"DESCRIBE SELECT * FROM read_parquet('{file}', hive_partitioning = false)").fetchall()]
        for name in {"id", "_k"} & set(names):
            found |= {r[0] for r in con.execute(f"SELECT DISTINCT {name} FROM read_parquet('{file}', hive_partitioning = false)").fetchall()}
    return found


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_erased_keys_are_in_no_stored_file(spark, request, which):
    data_dir = request.getfixturevalue(which)
    run = all_feeds(spark, data_dir)
    tables = {"emp": lambda: run.staging(ENTITY_FEED), "emp_location": lambda: run.staging(LOCATION_FEED), "emp_global": run.master, "emp_cdc": run.key_log.read}
    held = {name: read().collect() for name, read in tables.items()}
    former = {r["id"] for r in held["emp_global"] if r["is_active"] is False} - {None}
    assert former and former <= stored_ids(run)
    properties = run.key_log.properties()

    sink = TopicSink(spark, new_run_dir(spark, "topics"))
    keys = run.master().where("NOT is_active").select("id")
    report = {(r["table_name"], r["id"]): r["n_rows"] for r in erasure.erase_keys(run, keys, sink).collect()}
    assert report == Counter((name, r["id"]) for name, rows in held.items() for r in rows if r["id"] in former)
    assert not former & stored_ids(run)
    for name, read in tables.items():
        assert Counter(r["event_id"] for r in read().collect()) == Counter(r["event_id"] for r in held[name] if r["id"] not in former)
    sent = [json.loads(r["value"]) for r in sink.read("input-topic").collect()]
    assert len(sent) == len(former) and {m["id"] for m in sent} == former
    assert {m["_change_type"] for m in sent} == {"delete"} and len({m["change_event_id"] for m in sent}) == len(sent)
    assert run.key_log.properties() == properties

    listed = spark.createDataFrame([(k,) for k in former], "id string")
    assert erasure.erase_keys(run, listed, sink, batch_id=1).count() == 0


def test_an_interrupted_erasure_is_finished(spark, odd, monkeypatch):
    run = all_feeds(spark, odd)
    gone = run.master().where("id IS NOT NULL").agg({"id": "min"}).first()[0]
    rows = run.master().count()
    keys, sink = spark.createDataFrame([(gone,)], "id string"), TopicSink(spark, new_run_dir(spark, "topics"))
    with monkeypatch.context() as patched:
        patched.setattr(erasure, "_replace", lambda run: None)
        erasure.erase_keys(run, keys, sink)
    assert gone in stored_ids(run)
    erasure.erase_keys(run, keys, sink, batch_id=1)
    assert gone not in stored_ids(run) and run.master().count() == rows - 1


def test_an_erasure_writes_each_row_once_and_can_stop_between_files(spark, odd, monkeypatch):
    run = all_feeds(spark, odd)
    gone, rows = run.master().where("id IS NOT NULL").agg({"id": "min"}).first()[0], run.master().count()
    keys, sink = spark.createDataFrame([(gone,)], "id string"), TopicSink(spark, new_run_dir(spark, "topics"))
    move, moved = files.move_file, []

    def move_some(session, source, target):
        if len(moved) == 3:
            raise OSError("stopped")
        moved.append(target)
        move(session, source, target)

    with monkeypatch.context() as patched:
        patched.setattr(files, "move_file", move_some)
        with pytest.raises(OSError, match="stopped"):
            erasure.erase_keys(run, keys, sink)
    assert len(moved) == 3
    erasure.erase_keys(run, keys, sink, batch_id=1)
    assert gone not in stored_ids(run) and run.master().count() == rows - 1
    assert all(files.exists(spark, path) for path in moved)


def test_tables_are_counted_once_for_an_erasure(spark, monkeypatch, tmp_path):
    """Made-up employees: a load that only lists an erased one leaves an empty version of the key log."""
    master = spark.createDataFrame([], master_schema())
    columns = ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in ENTITY_FEED.schema.fields)
    listed = [(1, 1, "a"), (2, 1, "b"), (2, 2, None), (3, 1, "a"), (3, 2, "b"), (4, 1, "c"), (4, 2, "c")]
    rows = spark.createDataFrame([(n, line, key, f"name {n}", None, None, None, None, None) for n, line, key in listed], f"load_no long, line_no long, {columns}")
    manifest = spark.createDataFrame([(n, "emp", None) for n in range(1, 6)], "load_no long, feed string, group_id string")
    rows.write.parquet(f"{tmp_path}/emp_feed")
    run = IngestRun(spark, new_run_dir(spark, "ingest"), [ENTITY_FEED], {"emp": spark.read.parquet(f"{tmp_path}/emp_feed")}, manifest, master)
    counting, plans = run._load_counts, []

    def noted(*args):
        plans.append(counting(*args))
        return plans[-1]

    monkeypatch.setattr(run, "_load_counts", noted)
    run.run()
    assert not [path for path in plans[0].inputFiles() if "emp_feed" in path]
    assert {tuple(r) for r in run.counts().collect()} == {(1, "emp", "insert", 1), (2, "emp", "insert", 2), (3, "emp", "update", 2), (4, "emp", "rejected", 2)}

    sides, checked = [], erasure.broadcast_side
    monkeypatch.setattr(erasure, "broadcast_side", lambda *a: sides.append(a) or checked(*a))
    keys = spark.createDataFrame([("a",), ("a",), (None,)], "id string")
    report = erasure.erase_keys(run, keys, TopicSink(spark, new_run_dir(spark, "topics"))).collect()
    assert len(sides) == 1
    assert {tuple(r) for r in report} == {("emp", "a", 1), ("emp_global", "a", 1), ("emp_cdc", "a", 2)}
    assert Counter((r["_commit_version"], r["id"]) for r in run.key_log.read().collect()) == Counter([(2, "b"), (2, None), (3, "b")])
