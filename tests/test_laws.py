"""Jobs without check SQL: checked by the sequential model, round trips and laws."""

from __future__ import annotations

import datetime
import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from changeflow.functions import messages as msg
from changeflow.model import ENTITY_FEED, master_schema
from changeflow.plans import ingest, publish, replay_reports, reports, single_load, tables
from changeflow.sources import feeds
from tests import bruteforce as B


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df, cols):
    return Counter(tuple(norm(getattr(r, c)) for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def model(sf001):
    loads, rows_by_load, master_rows = B.load_tables(sf001)
    first = min(n for n, f in loads if f == "emp" and rows_by_load.get(n))
    return loads, rows_by_load, master_rows, first


def test_merge_upsert_equals_one_sequential_load(spark, sf001, model):
    loads, rows_by_load, master_rows, first = model
    entity_master = [{c: r[c] for c in B.ENTITY} for r in master_rows]
    ref = B.replay([(first, "emp")], rows_by_load, [dict(r, **{c: None for c in B.LOCATION[1:]}) for r in entity_master],
                   feeds=("emp",))
    expected = Counter(tuple(norm(k if c == "id" else v.get(c)) for c in B.ENTITY) for k, v in ref["master"].items())
    expected.update(tuple(norm(v.get(c)) for c in B.ENTITY) for v in ref["master_null"])
    got = rows_of(single_load.merge_upsert(spark, sf001), B.ENTITY)
    assert got == expected


def test_change_capture_pairs_and_filter(spark, sf001):
    changes = single_load.merge_change_capture(spark, sf001)
    kinds = Counter(r._change_type for r in changes.collect())
    counts = {r.action: r.n for r in single_load.entry_change_summary(spark, sf001).collect()}
    assert kinds["insert"] == counts.get("insert", 0)
    assert kinds["update_preimage"] == kinds["update_postimage"] == counts.get("update", 0)
    kept = Counter(r._change_type for r in single_load.change_type_filter(spark, sf001).collect())
    assert kept == Counter({"insert": kinds["insert"], "update_postimage": kinds["update_postimage"]})


def test_apply_changes_equals_upsert_on_data(spark, sf001):
    cols = B.ENTITY
    assert rows_of(single_load.apply_changes_to_snapshot(spark, sf001), cols) == \
        rows_of(single_load.merge_upsert(spark, sf001), cols)


def test_partial_master_keeps_the_other_feed(spark, sf001):
    out = single_load.merge_partial_master(spark, sf001)
    before = {r.id: r for r in single_load.master(spark, sf001).where(F.col("id").isNotNull()).collect()}
    for r in out.where(F.col("id").isNotNull()).collect():
        if r.id in before:
            assert all(norm(getattr(r, c)) == norm(getattr(before[r.id], c)) for c in B.ENTITY)
        else:
            assert all(getattr(r, c) is None for c in B.ENTITY[1:])


def test_lineage_stamp_laws(spark, sf001):
    rows = single_load.lineage_stamp(spark, sf001).collect()
    assert len({r.group_id for r in rows}) == 1
    assert len({r.event_id for r in rows}) == len(rows) and all(r.event_id for r in rows)


def test_batch_metadata_and_error_envelope(spark, sf001):
    log = reports.key_log(spark, sf001)
    per_version = {r[0]: r[1] for r in log.groupBy("_commit_version").count().collect()}
    order = {v: i for i, v in enumerate(sorted(per_version))}
    meta = reports.batch_metadata(spark, sf001).collect()
    assert len(meta) == sum(per_version.values())
    assert all(r.batch_id == order[r._commit_version] and r.record_count == per_version[r._commit_version] for r in meta)
    errors = reports.error_envelope(spark, sf001).collect()
    assert all(r.error_batch_id == order[r._commit_version] and r.error_message == "sink unavailable" for r in errors)


def test_staging_state_equals_sequential_model(spark, sf001, model):
    loads, rows_by_load, master_rows, _ = model
    median = feeds.median_load(spark, sf001, ENTITY_FEED)
    ref = B.replay([(n, f) for n, f in loads if n <= median], rows_by_load, master_rows, feeds=("emp",))
    exp = Counter(tuple(norm(v[c]) for c in B.ENTITY) for v in ref["staging"]["emp"].values())
    exp.update(tuple(norm(v[c]) for c in B.ENTITY) for v in ref["staging_null"]["emp"])
    assert rows_of(replay_reports.staging_state_as_of_load(spark, sf001), B.ENTITY) == exp


def test_ingest_jobs_equal_sequential_model(spark, sf001, model):
    loads, rows_by_load, master_rows, _ = model
    ref = B.replay(loads, rows_by_load, master_rows)
    for job, name, cols in ((ingest.job_ingest_entity, "emp", B.ENTITY),
                            (ingest.job_ingest_location, "emp_location", B.LOCATION)):
        exp = Counter(tuple(norm(v[c]) for c in cols) for v in ref["staging"][name].values())
        exp.update(tuple(norm(v[c]) for c in cols) for v in ref["staging_null"][name])
        assert rows_of(job(spark, sf001), cols) == exp
    cols = ["id"] + B.MASTER_VALUES
    exp = Counter(tuple(norm(k if c == "id" else v.get(c)) for c in cols) for k, v in ref["master"].items())
    exp.update(tuple(norm(v.get(c)) for c in cols) for v in ref["master_null"])
    assert rows_of(ingest.job_ingest_all_feeds(spark, sf001), cols) == exp


def test_message_round_trip(spark, sf001):
    enriched = publish.change_enrich_join(spark, sf001)
    decoded = msg.decode(publish.message_envelope(spark, sf001), enriched.schema).drop(msg.TIME_FIELD, msg.TOPIC_FIELD)
    assert rows_of(decoded, enriched.columns) == rows_of(enriched, enriched.columns)
    first = json.loads(publish.message_envelope(spark, sf001).first().value)
    assert list(first)[:3] == ["id", "change_group_id", "change_event_id"]
    assert list(first)[-2:] == [msg.TIME_FIELD, msg.TOPIC_FIELD]


def test_publish_batch_round_trip(spark, sf001):
    out = publish.publish_batch(spark, sf001)
    schema = master_schema()
    decoded = msg.decode(out, schema).drop(msg.TIME_FIELD, msg.TOPIC_FIELD)
    cols = schema.fieldNames()
    assert rows_of(decoded, cols) == rows_of(single_load.master(spark, sf001), cols)


def test_change_log_append_adds_the_load_changes(spark, sf001):
    out = tables.change_log_append(spark, sf001)
    existing = reports.key_log(spark, sf001).count()
    newest = out.agg(F.max("_commit_version")).first()[0]
    appended = out.where(F.col("_commit_version") == newest).count()
    changes = single_load.change_type_filter(spark, sf001).count()
    assert out.count() == existing + changes and appended == changes


def test_manual_files_equal_sequential_model(spark, tmp_path, sf001):
    from changeflow.plans.feed_files import feed_lines, ingest_files
    from changeflow.sources import csv

    lines = feed_lines(spark, sf001)
    entity = [r for r in lines.orderBy("file_name", "line_no").collect()
              if r.file_name.startswith("emp_") and not r.file_name.startswith("emp_location_")]
    by_file: dict = {}
    for r in entity:
        by_file.setdefault(r.file_name, []).append(r.line)
    for name, text in by_file.items():
        (tmp_path / name).write_text("".join(line + "\n" for line in text), encoding="utf-8")
    typed = csv.read_typed(spark, str(tmp_path), ENTITY_FEED)
    parsed = csv.parse_lines(lines, ENTITY_FEED)
    rows_by_load = {}
    for i, name in enumerate(sorted(by_file), start=1):
        part = parsed.where(F.col("file_name") == name).orderBy("line_no").collect()
        rows_by_load[i] = [{c: getattr(r, c) for c in B.ENTITY} for r in part]
    ref = B.replay([(i, "emp") for i in rows_by_load], rows_by_load, [], feeds=("emp",))
    exp = Counter(tuple(norm(v[c]) for c in B.ENTITY) for v in ref["staging"]["emp"].values())
    exp.update(tuple(norm(v[c]) for c in B.ENTITY) for v in ref["staging_null"]["emp"])
    assert rows_of(ingest_files(spark, typed), B.ENTITY) == exp


def test_partial_master_equals_sequential_model(spark, sf001, model):
    loads, rows_by_load, master_rows, _ = model
    first = min(n for n, f in loads if f == "emp_location" and rows_by_load.get(n))
    ref = B.replay([(first, "emp_location")], rows_by_load, master_rows, feeds=("emp_location",))
    cols = ["id"] + B.MASTER_VALUES
    expected = Counter(tuple(norm(k if c == "id" else v.get(c)) for c in cols) for k, v in ref["master"].items())
    expected.update(tuple(norm(v.get(c)) for c in cols) for v in ref["master_null"])
    assert rows_of(single_load.merge_partial_master(spark, sf001), cols) == expected
