"""Repeated keys within one load.

A key that occurs on two or more rows of a load cannot be applied
unambiguously, so every row of that key in that load is set aside
(quarantined); all other rows, NULL keys included, are accepted.

The repeated keys are found with an aggregate that combines map-side, so a hot
key (one placeholder id holding a large share of all rows) collapses to one
partial count per task before the shuffle.  Marking the rows is then a join
against that (small) key list, which adaptive execution broadcasts when its
measured size allows and otherwise splits on skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.operators.sizing import (
    BOUNDED,
    CHECK,
    MAX_REPEATED_KEYS,
    PLANNER,
    broadcast_if_bounded,
    broadcast_side,
    is_bounded,
)
from changeflow.operators.skew import DEFAULT_HOT_KEY_ROWS

ACCEPTED = "accepted"
QUARANTINED = "quarantined"
REPEATED = "_repeated"


def repeated_keys(rows: DataFrame, key: str = "id", load_col: str | None = "load_no") -> DataFrame:
    """(load, key, n_rows) for every non-NULL key occurring twice or more in its load."""
    group = [load_col, key] if load_col else [key]
    return (
        rows.where(F.col(key).isNotNull())
        .groupBy(*group)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def mark_repeated(rows: DataFrame, key: str = "id", load_col: str | None = "load_no", broadcast: str = CHECK,
                  max_rows: int = MAX_REPEATED_KEYS, hot_rows: int = DEFAULT_HOT_KEY_ROWS,
                  repeated: DataFrame | None = None) -> DataFrame:
    """Add boolean ``_repeated``: true for rows whose non-NULL key repeats in its load.

    The list of repeated keys is broadcast under the ``broadcast`` policy (see
    :mod:`changeflow.operators.sizing`), so the (wide) rows need not be shuffled
    for this join.  If the list has more than ``max_rows`` keys, only the keys
    with ``hot_rows`` rows or more in a load are broadcast, and the rows of the
    other keys are shuffled.  NULL keys, which never repeat, stay out of the shuffle.
    The list is needed several times; ``repeated`` may be a stored copy of what
    :func:`repeated_keys` finds in ``rows``, which are then not read for it again.
    """
    group = [load_col, key] if load_col else [key]
    renamed = [f"_rk{i}" for i in range(len(group))]
    cond = [F.col(c) == F.col(r) for c, r in zip(group, renamed)]
    repeated = repeated_keys(rows, key, load_col) if repeated is None else repeated

    def listed(keys: DataFrame) -> DataFrame:
        return keys.select(*[F.col(c).alias(r) for c, r in zip(group, renamed)], F.lit(True).alias(REPEATED))

    def marked(some: DataFrame, flags: DataFrame) -> DataFrame:
        return some.join(flags, cond, "left").select(*rows.columns, F.coalesce(F.col(REPEATED), F.lit(False)).alias(REPEATED))

    if broadcast != CHECK or is_bounded(listed(repeated), CHECK, max_rows):
        return marked(rows, broadcast_side(listed(repeated), PLANNER if broadcast == PLANNER else BOUNDED))
    hot = broadcast_if_bounded(listed(repeated.where(F.col("n_rows") >= hot_rows)))
    settled = marked(rows, hot).where(F.col(key).isNull() | F.col(REPEATED))
    others = rows.where(F.col(key).isNotNull()).join(hot, cond, "left_anti")
    return settled.unionByName(marked(others, listed(repeated)))


def split_repeated(rows: DataFrame, key: str = "id", load_col: str | None = "load_no", broadcast: str = CHECK):
    """Return (accepted, quarantined) rows; each keeps the input's columns."""
    marked = mark_repeated(rows, key, load_col, broadcast)
    accepted = marked.where(~F.col(REPEATED)).drop(REPEATED)
    quarantined = marked.where(F.col(REPEATED)).drop(REPEATED)
    return accepted, quarantined


def with_status(rows: DataFrame, key: str = "id", load_col: str | None = "load_no") -> DataFrame:
    """Add ``status``: ``quarantined`` for rows of repeated keys, else ``accepted``."""
    marked = mark_repeated(rows, key, load_col)
    return marked.withColumn(
        "status", F.when(F.col(REPEATED), F.lit(QUARANTINED)).otherwise(F.lit(ACCEPTED))
    ).drop(REPEATED)
