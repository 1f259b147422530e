"""Lineage: which load (group_id) and which row (event_id) produced a stored row.

Every load gets one group id: the configured one, else a generated id shared
by all of its rows.  Generated group ids are derived from a run token and the
load number, so they stay one id per load however often the plan is
evaluated, and a rerun with the same token reproduces them.  Every row gets
its own new random event id; a stamped batch is therefore written once and
everything else is derived from that copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.model import EVENT_ID, GROUP_ID


def new_id() -> Column:
    """A new random UUID string per evaluated row."""
    return F.expr("uuid()")


def stamp_lineage(rows: DataFrame, group_id: Column | str) -> DataFrame:
    """Add ``group_id`` (one value per load) and a fresh ``event_id`` per row."""
    group = F.lit(group_id) if isinstance(group_id, str) else group_id
    return rows.withColumns({GROUP_ID: group, EVENT_ID: new_id()})


def derived_id(token: str, *cols: Column | str) -> Column:
    """A UUID-formatted id derived from a run token and column values.

    Unlike :func:`new_id`, it gives the same value every time the plan is
    evaluated.
    """
    parts = [F.lit(token)] + [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    h = F.sha2(F.concat_ws("\u001f", *parts), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def resolve_group_ids_derived(loads: DataFrame, token: str, load_col: str = "load_no") -> DataFrame:
    """Configured group id per load, else one derived from ``token`` and the load number."""
    return loads.withColumn(GROUP_ID, F.coalesce(F.col(GROUP_ID), derived_id(token, load_col)))
