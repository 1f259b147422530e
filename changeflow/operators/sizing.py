"""Size-checked broadcasts.

A side is broadcast only with a proven bound on its size:

- ``check``: count it first; below the bound it is shipped to every task (no
  shuffle of the large side), above it the plain join is kept and the planner
  picks a shuffled join.  Counting the small side is one cheap, column-pruned
  pass.
- ``bounded``: the caller already proved the bound (the side derives from a
  batch whose row count was checked), so no count is needed.
- ``planner``: no hint; the planner and adaptive execution decide.  Used where
  the side is derived from an expensive plan that a count would evaluate twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound for broadcasting a key list or a change batch.  Each list passes through
# Spark's driver, and a job has many, so together they must fit its result limit.
DEFAULT_MAX_BROADCAST_ROWS = 200_000
# The keys that repeat within a load are few, and without their broadcast whole rows are shuffled.
MAX_REPEATED_KEYS = 2_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


CHECK, BOUNDED, PLANNER = "check", "bounded", "planner"


def broadcast_side(df: DataFrame, policy: str = CHECK, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Apply a broadcast policy (``check``, ``bounded`` or ``planner``) to a join side."""
    if policy == BOUNDED:
        return F.broadcast(df)
    if policy == CHECK:
        return broadcast_if_bounded(df, max_rows)
    if policy == PLANNER:
        return df
    raise ValueError(f"unknown broadcast policy {policy!r}")


def is_bounded(df: DataFrame, policy: str = CHECK, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> bool:
    """Whether ``df`` may be broadcast under ``policy`` (counting it for ``check``)."""
    if policy == BOUNDED:
        return True
    if policy == CHECK:
        return df.limit(max_rows + 1).count() <= max_rows
    return False
