"""Enrich logged changes with the master as it stands.

The key log holds only key and lineage; messages carry the master's current
row.  Each log row joins the master row with the same key (exact text, NULL
never matches); keys missing from the master drop out, and a key logged twice
gives two rows with the same master values.  The log's lineage is renamed
``change_group_id`` / ``change_event_id`` so the master's own lineage keeps
its names and the output has one key column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.model import CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION, EVENT_ID, GROUP_ID
from changeflow.operators.skew import join_unique_with_hot_keys

CHANGE_GROUP_ID = "change_group_id"
CHANGE_EVENT_ID = "change_event_id"


def enrich(log_rows: DataFrame, master: DataFrame, key: str = "id",
           log_columns: tuple = (CHANGE_TYPE, COMMIT_VERSION, COMMIT_TIMESTAMP),
           hot_key_rows: int | None = None) -> DataFrame:
    """Inner join of log rows with the master on ``key``.

    Output columns: key, change_group_id, change_event_id, the requested log
    columns, then the master's other columns (its lineage included).  With
    ``hot_key_rows``, keys logged at least that often are joined through a
    broadcast of their master rows (see :mod:`changeflow.operators.skew`);
    without it, skewed partitions are left to adaptive execution.
    """
    present = [c for c in log_columns if c in log_rows.columns]
    log_side = log_rows.select(
        F.col(key).alias("_lk"),
        F.col(GROUP_ID).alias(CHANGE_GROUP_ID),
        F.col(EVENT_ID).alias(CHANGE_EVENT_ID),
        *present,
    )
    master_cols = [c for c in master.columns if c != key]
    master_side = master.select(F.col(key).alias("_mk"), *master_cols)
    if hot_key_rows:
        joined = join_unique_with_hot_keys(log_side, master_side, "_lk", "_mk", "inner", hot_key_rows)
    else:
        joined = log_side.join(master_side, F.col("_lk") == F.col("_mk"), "inner")
    return joined.select(
        F.col("_lk").alias(key), CHANGE_GROUP_ID, CHANGE_EVENT_ID, *present, *master_cols
    )
