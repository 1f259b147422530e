"""Run a job by name: ``python -m changeflow JOB DATA_DIR [--out PATH] [--show N]``.

Works the same under ``spark-submit``.  The session comes from the
environment (master, ``spark.checkpoint.dir`` and other settings as the
cluster configures them).  The result is written as Parquet to ``--out``, or
its first rows are shown.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from changeflow.plans import corrections, erasure, feed_files, history, ingest, ingest_audit, publish, replay_reports, reports, resync, sent_messages, similar_employees, single_load, split_keys, tables


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the library that reads the landed tables of a data folder."""
    modules = [single_load, reports, replay_reports, ingest, corrections, history, ingest_audit, similar_employees, publish,
               sent_messages, tables, feed_files, split_keys, erasure, resync]
    names = {
        single_load: ["entry_change_summary", "row_changed", "merge_upsert", "merge_change_capture",
                      "change_type_filter", "apply_changes_to_snapshot", "merge_partial_master", "lineage_stamp",
                      "merge_rerun_no_change"],
        reports: ["batch_row_count", "change_feed_read", "change_feed_latest", "key_log_latest_per_key",
                  "orphan_log_keys", "messages_per_version", "validate_publish_batches", "batch_metadata",
                  "error_envelope", "validate_batch", "duplicate_source_keys", "feed_quarantine",
                  "quarantine_per_load", "late_load_report", "load_manifest_check", "feed_coverage",
                  "near_duplicate_keys", "schema_union"],
        replay_reports: ["changes_per_load", "staging_state_as_of_load", "load_action_counts",
                         "change_frequency_per_key", "top_churn_keys", "master_change_capture",
                         "master_lineage_audit", "master_rebuild_from_staging", "master_row_history",
                         "silent_changes_per_load"],
        ingest: ["job_ingest_entity", "job_ingest_location", "job_ingest_all_feeds", "job_ingest_rerun_after_stop"],
        corrections: ["job_withdraw_load", "job_repair_late_loads", "job_release_quarantine"],
        history: ["job_build_master_history", "job_expire_old_versions"],
        ingest_audit: ["job_ingest_publish_audit"],
        similar_employees: ["same_employee_candidates"],
        publish: ["change_enrich_join", "message_envelope", "message_decode", "publish_batch", "job_flag",
                  "job_collect"],
        sent_messages: ["publish_lag", "job_publish_missing_changes"],
        tables: ["table_snapshot_scan", "table_register", "table_properties", "schema_evolve", "job_schema_sync",
                 "change_log_append", "append_merge_schema"],
        split_keys: ["job_merge_split_employees"],
        erasure: ["job_erase_former_employees"],
        resync: ["job_resync_consumer"],
        feed_files: ["csv_header_check", "csv_parse_rejects"],
    }
    return {name: getattr(module, name) for module in modules for name in names[module]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="changeflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("data_dir", help="folder holding the landed tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"changeflow-{args.job}").getOrCreate()
    result = jobs()[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
