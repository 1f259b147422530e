"""Physical plans stay JVM-side: no Python UDFs, no nested-loop or cartesian joins."""

from __future__ import annotations

import pytest

from changeflow.plans import feed_files, publish, replay_reports, reports, single_load

JOBS = [
    single_load.entry_change_summary, single_load.merge_upsert, single_load.merge_change_capture,
    single_load.merge_partial_master, single_load.apply_changes_to_snapshot,
    reports.key_log_latest_per_key, reports.orphan_log_keys, reports.messages_per_version,
    reports.duplicate_source_keys, reports.feed_quarantine, reports.change_feed_latest, reports.batch_metadata,
    replay_reports.load_action_counts, replay_reports.master_change_capture, replay_reports.master_rebuild_from_staging,
    publish.change_enrich_join, publish.message_envelope, publish.job_collect, publish.job_flag,
    feed_files.csv_parse_rejects, feed_files.csv_header_check,
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_is_jvm_only(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_single_load_scan_is_pruned_and_filtered(spark, sf001):
    plan = single_load.entry_change_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(load_no), EqualTo(load_no," in plan
    master_scans = [line for line in plan.splitlines() if "emp_master.parquet" in line]
    assert master_scans and all("location" not in line for line in master_scans)
