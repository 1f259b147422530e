"""Corrections of an ingest run equal full replays of the loads with a sequential model."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from changeflow.model import ENTITY_FEED, LOCATION_FEED
from changeflow.operators import replay as R
from changeflow.plans import corrections as C
from changeflow.plans.ingest import run_for
from tests import bruteforce as B


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v.replace(tzinfo=None) if isinstance(v, datetime.datetime) else v


def values(row) -> tuple:
    return tuple(norm(row[c]) for c in B.MASTER_VALUES)


def master_of(run) -> tuple[dict, Counter]:
    rows = run.master().collect()
    return {r["id"]: values(r) for r in rows if r["id"] is not None}, Counter(values(r) for r in rows if r["id"] is None)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, *B.load_tables(data_dir)


def expected(loads, rows_by_load, master_rows) -> tuple[dict, Counter]:
    ref = B.replay(loads, rows_by_load, master_rows)
    return {k: values(v) for k, v in ref["master"].items()}, Counter(values(v) for v in ref["master_null"])


def applied(spark, data_dir):
    run = run_for(spark, data_dir, [ENTITY_FEED, LOCATION_FEED])
    run.run()
    return run


def test_withdrawn_loads_leave_no_trace(spark, case):
    data_dir, loads, rows_by_load, master_rows = case
    run = applied(spark, data_dir)
    by_size = sorted((n for n, f in loads if f == "emp"), key=lambda n: (-len(rows_by_load.get(n, [])), n))
    before = master_of(run)[0]
    for gone in (by_size[:1], by_size[:2]):
        found = {r["id"]: r for r in C.withdraw_load(run, gone[-1]).collect()}
        after, unkeyed = expected([x for x in loads if x[0] not in gone], rows_by_load, master_rows)
        assert master_of(run) == (after, unkeyed)
        changed = {k for k in before if before[k] != after.get(k)}
        assert set(found) == changed
        assert {k for k, r in found.items() if r["_change_type"] == "delete"} == before.keys() - after.keys()
        assert all(values(r) == (after.get(k) or before[k]) for k, r in found.items())
        logged = run.key_log.read().where(F.col("_commit_version") == run.committed()).select("id").collect()
        assert {r["id"] for r in logged} == changed
        before = after
    version = run.committed()
    C.withdraw_load(run, by_size[0])
    assert run.committed() == version


def test_newest_extract_wins_after_a_repair(spark, case):
    data_dir, loads, rows_by_load, master_rows = case
    extracts = {r["load_no"]: r["extract_ts"] for r in pq.read_table(f"{data_dir}/feed_loads.parquet").to_pylist()}
    order = {n: place for place, n in enumerate(sorted(extracts, key=lambda n: (extracts[n], n)))}
    run = applied(spark, data_dir)
    before, unkeyed = master_of(run)
    manifest = spark.read.parquet(f"{data_dir}/feed_loads.parquet")
    found = {r["id"]: values(r) for r in C.repair_late_loads(run, manifest.select("load_no", "feed", "extract_ts")).collect()}
    after = expected([(order[n], f) for n, f in loads], {order[n]: r for n, r in rows_by_load.items() if n in order}, master_rows)[0]
    assert found == {k: v for k, v in after.items() if before[k] != v}
    assert master_of(run) == (after, unkeyed)


def test_released_rows_hold_each_keys_newest_data(spark, case):
    data_dir, loads, rows_by_load, master_rows = case
    run = applied(spark, data_dir)
    before, unkeyed = master_of(run)
    C.release_quarantine(run)
    want = {r["id"]: {c: r[c] for c in B.MASTER_VALUES} for r in master_rows if r["id"] is not None}
    for load_no, feed in sorted(loads):
        columns = B.FEED_COLUMNS[feed][1:]
        for r in rows_by_load.get(load_no, []):
            if r["id"] is not None:
                want.setdefault(r["id"], dict.fromkeys(B.MASTER_VALUES)).update({c: r[c] for c in columns})
    assert master_of(run) == ({k: values(v) for k, v in want.items()}, unkeyed)
    lineage = {r["event_id"] for f in run.feeds for r in run.quarantine(f).select("event_id").collect()}
    changed = {k for k, v in want.items() if before.get(k) != values(v)}
    assert {r["id"] for r in run.master().collect() if r["event_id"] in lineage} == changed
    version = run.committed()
    C.release_quarantine(run)
    assert run.committed() == version


def test_an_interrupted_correction_comes_first(spark, odd, monkeypatch):
    run = applied(spark, odd)
    load = int(run.changes(ENTITY_FEED).agg(F.min("_commit_version")).first()[0])
    append = run.key_log.append
    monkeypatch.setattr(run.key_log, "append", lambda *a, **k: 1 / 0)
    before = master_of(run)
    with pytest.raises(ZeroDivisionError):
        C.withdraw_load(run, load)
    assert master_of(run) == before
    with pytest.raises(RuntimeError, match="interrupted"):
        run.run()
    monkeypatch.setattr(run.key_log, "append", append)
    C.withdraw_load(run, load)
    run.run()
    assert master_of(run) != before


def test_a_replay_reads_the_feeds_once_for_all_tables(spark, odd):
    run = applied(spark, odd)
    run.rows["emp"].where(F.col("id").isNotNull()).select("id").distinct().write.parquet(run.path("keys"))
    keys = spark.read.parquet(run.path("keys"))
    loads = run.manifest.select("load_no", F.col("load_no").alias(C.PLACE))
    staging, master = C.replay_keys(run, keys, loads, run.path("replay"))
    for table in (*staging.values(), master):
        assert not [path for path in table.inputFiles() if "_feed.parquet" in path]


def test_loads_are_searched_for_repeated_keys_once(spark, odd, monkeypatch):
    classify, plans = R.classify_loads, []

    def noted(*args, **options):
        found = classify(*args, **options)
        plans.extend(rows._jdf.queryExecution().executedPlan().toString() for rows in (found.accepted, found.rejected))
        return found

    monkeypatch.setattr(R, "classify_loads", noted)
    run = applied(spark, odd)
    C.repair_late_loads(run, spark.read.parquet(f"{odd}/feed_loads.parquet").select("load_no", "feed", "extract_ts"))
    assert len(plans) == 8
    assert not [plan for plan in plans if "Aggregate" in plan]
