"""Micro-batch bookkeeping: validation, batch ids and envelopes."""

from __future__ import annotations

import pytest

from changeflow.operators import batches


def test_empty_batch_is_refused_and_null_keys_only_warn(spark):
    empty = spark.createDataFrame([], "id string")
    with pytest.raises(batches.EmptyBatchError):
        batches.validate_batch(empty)
    assert batches.validate_batch(spark.createDataFrame([("a",), (None,)], "id string")) == (2, 1)


def test_load_report_raises_on_empty_load_when_strict(spark):
    report = spark.createDataFrame(
        [(1, "emp", 0, 0, True), (2, "emp", 3, 1, False)], "load_no long, feed string, n_rows long, n_null_keys long, is_empty boolean"
    )
    assert len(batches.check_load_report(report)) == 2
    with pytest.raises(batches.EmptyBatchError):
        batches.check_load_report(report, strict=True)


def test_batch_ids_follow_version_order(spark):
    log = spark.createDataFrame([("a", 30), ("b", 10), ("c", 10), ("d", 20)], "id string, _commit_version long")
    got = {r.id: (r.batch_id, r.record_count) for r in batches.tag_batches(log).collect()}
    assert got == {"b": (0, 2), "c": (0, 2), "d": (1, 1), "a": (2, 1)}
    env = batches.error_envelope(log, 7, "down").collect()
    assert {(r.error_batch_id, r.error_message) for r in env} == {(7, "down")}
