"""Each deterministic job equals its check SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from changeflow.plans import feed_files, publish, replay_reports, reports, single_load, tables
from tests.compare import assert_same

CASES = [
    (single_load.entry_change_summary, single_load.ENTRY_CHANGE_SUMMARY_SQL),
    (single_load.row_changed, single_load.ROW_CHANGED_SQL),
    (reports.batch_row_count, reports.BATCH_ROW_COUNT_SQL),
    (reports.change_feed_read, reports.CHANGE_FEED_READ_SQL),
    (reports.change_feed_latest, reports.CHANGE_FEED_LATEST_SQL),
    (reports.key_log_latest_per_key, reports.KEY_LOG_LATEST_PER_KEY_SQL),
    (reports.orphan_log_keys, reports.ORPHAN_LOG_KEYS_SQL),
    (reports.messages_per_version, reports.MESSAGES_PER_VERSION_SQL),
    (reports.validate_publish_batches, reports.VALIDATE_PUBLISH_BATCHES_SQL),
    (reports.validate_batch, reports.VALIDATE_BATCH_SQL),
    (reports.duplicate_source_keys, reports.DUPLICATE_SOURCE_KEYS_SQL),
    (reports.feed_quarantine, reports.FEED_QUARANTINE_SQL),
    (reports.late_load_report, reports.LATE_LOAD_REPORT_SQL),
    (reports.quarantine_per_load, reports.QUARANTINE_PER_LOAD_SQL),
    (reports.load_manifest_check, reports.LOAD_MANIFEST_CHECK_SQL),
    (reports.feed_coverage, reports.FEED_COVERAGE_SQL),
    (reports.near_duplicate_keys, reports.NEAR_DUPLICATE_KEYS_SQL),
    (reports.schema_union, reports.SCHEMA_UNION_SQL),
    (publish.change_enrich_join, publish.CHANGE_ENRICH_JOIN_SQL),
    (publish.message_decode, publish.MESSAGE_DECODE_SQL),
    (publish.job_flag, publish.JOB_FLAG_SQL),
    (publish.job_collect, publish.JOB_COLLECT_SQL),
    (replay_reports.load_action_counts, replay_reports.LOAD_ACTION_COUNTS_SQL),
    (replay_reports.change_frequency_per_key, replay_reports.CHANGE_FREQUENCY_PER_KEY_SQL),
    (replay_reports.top_churn_keys, replay_reports.TOP_CHURN_KEYS_SQL),
    (replay_reports.master_rebuild_from_staging, replay_reports.MASTER_REBUILD_FROM_STAGING_SQL),
    (replay_reports.master_change_capture, replay_reports.MASTER_CHANGE_CAPTURE_SQL),
    (replay_reports.master_lineage_audit, replay_reports.MASTER_LINEAGE_AUDIT_SQL),
    (replay_reports.master_row_history, replay_reports.MASTER_ROW_HISTORY_SQL),
    (replay_reports.silent_changes_per_load, replay_reports.SILENT_CHANGES_PER_LOAD_SQL),
    (single_load.merge_rerun_no_change, single_load.MERGE_RERUN_NO_CHANGE_SQL),
    (feed_files.csv_header_check, feed_files.CSV_HEADER_CHECK_SQL),
    (tables.table_snapshot_scan, tables.TABLE_SNAPSHOT_SCAN_SQL),
    (tables.table_register, tables.TABLE_REGISTER_SQL),
    (tables.schema_evolve, tables.SCHEMA_EVOLVE_SQL),
    (tables.append_merge_schema, tables.APPEND_MERGE_SCHEMA_SQL),
    (tables.table_properties, tables.TABLE_PROPERTIES_SQL),
    (tables.job_schema_sync, tables.JOB_SCHEMA_SYNC_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_check_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)
