"""Micro-batch bookkeeping: batch ids, row counts, validation, error envelopes.

A change feed is consumed one version per micro-batch.  Batch ids are the
0-based rank of the version; the ranking runs over the distinct versions only
(one row per version, a bounded set) and is joined back to the rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.model import COMMIT_VERSION
from changeflow.operators.sizing import broadcast_if_bounded

log = logging.getLogger(__name__)


class EmptyBatchError(ValueError):
    """Raised when a batch that must carry rows has none."""


def version_batch_ids(changes: DataFrame, version_col: str = COMMIT_VERSION) -> DataFrame:
    """(version, batch_id, record_count): one row per distinct version."""
    per_version = changes.groupBy(version_col).agg(F.count(F.lit(1)).alias("record_count"))
    ranked = per_version.withColumn(
        "batch_id", (F.row_number().over(Window.orderBy(version_col)) - 1).cast("bigint")
    )
    return ranked


def tag_batches(changes: DataFrame, version_col: str = COMMIT_VERSION) -> DataFrame:
    """Add batch_id and record_count to every row, from its version."""
    ids = broadcast_if_bounded(version_batch_ids(changes, version_col).withColumnRenamed(version_col, "_v"))
    return changes.join(ids, changes[version_col] == ids["_v"], "inner").drop("_v")


def batch_metadata(batch: DataFrame, batch_id: int | Column, record_count: int | Column,
                   processing_time: Column | None = None) -> DataFrame:
    """Tag one micro-batch's rows with its id, processing time and row count."""
    return batch.withColumns(
        {
            "batch_id": (F.lit(batch_id) if isinstance(batch_id, int) else batch_id).cast("bigint"),
            "processing_time": processing_time if processing_time is not None else F.current_timestamp(),
            "record_count": (F.lit(record_count) if isinstance(record_count, int) else record_count).cast("bigint"),
        }
    )


def error_envelope(batch: DataFrame, batch_id: int | Column, message: str | Column,
                   error_time: Column | None = None) -> DataFrame:
    """Attach batch id, error message and error time to the rows of a failed batch."""
    return batch.withColumns(
        {
            "error_batch_id": (F.lit(batch_id) if isinstance(batch_id, int) else batch_id).cast("bigint"),
            "error_message": F.lit(message) if isinstance(message, str) else message,
            "error_timestamp": error_time if error_time is not None else F.current_timestamp(),
        }
    )


def batch_counts(batch: DataFrame, key: str = "id") -> tuple[int, int]:
    """(rows, rows with a NULL key) of one batch, in one pass."""
    row = batch.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(key).isNull()).alias("n_null")).first()
    return int(row["n"]), int(row["n_null"])


def validate_batch(batch: DataFrame, key: str = "id", name: str = "batch") -> tuple[int, int]:
    """Refuse an empty batch; warn (only) about rows with a NULL key."""
    n, n_null = batch_counts(batch, key)
    if n == 0:
        raise EmptyBatchError(f"{name} is empty")
    if n_null:
        log.warning("%s has %d rows with a NULL %s", name, n_null, key)
    return n, n_null


def per_version_validation(changes: DataFrame, key: str = "id", version_col: str = COMMIT_VERSION) -> DataFrame:
    """(version, n_rows, n_null_keys) for every version present."""
    return changes.groupBy(version_col).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(key).isNull()).alias("n_null_keys")
    )


def check_load_report(report: DataFrame, strict: bool = False) -> list:
    """Act on a per-load validation report (load_no, feed, n_rows, n_null_keys, is_empty).

    Empty loads are errors: logged, or raised with ``strict``.  NULL keys only
    warn.  Only the flagged rows (at most one per load) reach the driver.
    """
    flagged = report.where(F.col("is_empty") | (F.col("n_null_keys") > 0)).collect()
    empty = [r for r in flagged if r["is_empty"]]
    for r in flagged:
        if r["n_null_keys"]:
            log.warning("load %s of %s has %d rows with a NULL key", r["load_no"], r["feed"], r["n_null_keys"])
    for r in empty:
        log.error("load %s of %s is empty", r["load_no"], r["feed"])
    if strict and empty:
        raise EmptyBatchError(f"empty loads: {[r['load_no'] for r in empty]}")
    return flagged
