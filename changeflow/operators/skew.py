"""Joins that stay balanced when one key holds a large share of the rows.

For an equi-join of a large side that may carry hot keys with a side whose
keys are unique (the master), rows of hot keys are joined against a broadcast
copy of the other side's rows for those keys only (at most one row per hot
key), and only the remaining rows go through the shuffled join.  No task then
receives a hot key's rows from a shuffle.

Hot keys are those with at least ``min_rows`` rows, found with an aggregate
that combines map-side; there are at most ``total_rows / min_rows`` of them,
so the list has a bound by construction.  A short list is brought back once
and split off with value filters; a long one (only with a very low
``min_rows``) is counted and broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.operators.sizing import broadcast_if_bounded

# A key with this many rows would make one task noticeably longer than the rest.
DEFAULT_HOT_KEY_ROWS = 1_000_000


def hot_keys(df: DataFrame, key: str, min_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Non-NULL keys of ``df`` with at least ``min_rows`` rows, as column ``_hot``."""
    counts = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_hot")).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= min_rows).select("_hot")


# Up to this many hot keys travel as a literal list in the plan; more use a broadcast join.
MAX_LISTED_HOT_KEYS = 10_000


def join_unique_with_hot_keys(
    big: DataFrame,
    unique: DataFrame,
    big_key: str,
    unique_key: str,
    how: str = "inner",
    min_rows: int = DEFAULT_HOT_KEY_ROWS,
) -> DataFrame:
    """``big JOIN unique ON big_key = unique_key`` (inner or left), hot keys split off.

    ``unique`` must have unique non-NULL keys; the column names of the two
    sides must not overlap.  The hot keys are looked up once: with none, the
    plain join runs; with a few, they are split off by value filters; with
    many, by broadcast semi and anti joins.
    """
    if how not in ("inner", "left"):
        raise ValueError("only inner and left joins are split")
    found = [r["_hot"] for r in hot_keys(big, big_key, min_rows).limit(MAX_LISTED_HOT_KEYS + 1).collect()]
    if not found:
        return big.join(unique, big[big_key] == unique[unique_key], how)
    if len(found) <= MAX_LISTED_HOT_KEYS:
        is_hot = F.col(big_key).isin(found)
        big_hot = big.where(is_hot)
        big_cold = big.where(F.col(big_key).isNull() | ~is_hot)
        unique_hot = unique.where(F.col(unique_key).isin(found))
    else:
        hot = broadcast_if_bounded(hot_keys(big, big_key, min_rows))
        big_hot = big.join(hot, big[big_key] == hot["_hot"], "left_semi")
        big_cold = big.join(hot, big[big_key] == hot["_hot"], "left_anti")
        unique_hot = unique.join(hot, unique[unique_key] == hot["_hot"], "left_semi")
    cold = big_cold.join(unique, big_cold[big_key] == unique[unique_key], how)
    warm = big_hot.join(F.broadcast(unique_hot), big_hot[big_key] == unique_hot[unique_key], how)
    return cold.unionByName(warm)
