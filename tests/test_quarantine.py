"""Repeated keys are marked alike, whether their list fits a broadcast or not."""

from __future__ import annotations

from collections import Counter

from changeflow.model import ENTITY_FEED
from changeflow.operators.quarantine import REPEATED, mark_repeated, repeated_keys
from changeflow.operators.sizing import broadcast_side
from changeflow.sources import feeds


def test_long_list_marks_the_same_rows(spark, sf001):
    rows = feeds.feed_table(spark, sf001, ENTITY_FEED).select("load_no", "line_no", "id")
    short = Counter(map(tuple, mark_repeated(rows).collect()))
    assert any(row[-1] for row in short)
    for hot_rows in (1, 10, 1_000_000):
        split = mark_repeated(rows, max_rows=0, hot_rows=hot_rows)
        assert split.columns == [*rows.columns, REPEATED]
        assert Counter(map(tuple, split.collect())) == short


def test_long_key_lists_are_not_broadcast(spark):
    """Every broadcast passes through the driver, so only short lists are marked for it."""
    short, long = (broadcast_side(spark.range(n))._jdf.queryExecution().analyzed().toString() for n in (200_000, 200_001))
    assert "broadcast" in short and "broadcast" not in long


def test_a_stored_list_of_repeated_keys_marks_the_same_rows(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (1, None), (1, None), (None, "b"), (None, "b"), (2, "")], "load_no long, id string")
    repeated_keys(rows).write.parquet(f"{tmp_path}/repeated")
    for some in (rows, rows.limit(0)):
        marked = mark_repeated(some, repeated=spark.read.parquet(f"{tmp_path}/repeated"))
        assert Counter(map(tuple, marked.collect())) == Counter(map(tuple, mark_repeated(some).collect()))
        assert "Aggregate" not in marked._jdf.queryExecution().executedPlan().toString()
