"""Change-aware upsert: truth table, NULL handling, change feed and the worked scenario."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from changeflow.model import FeedSpec, schema_of
from changeflow.operators import merge as M
from changeflow.operators import replay as R
from changeflow.operators.quarantine import split_repeated

FEED = FeedSpec("t", schema_of("id string, v double, s string"))
STORED = "id string, v double, s string, group_id string, event_id string"


def df(spark, rows, schema=STORED):
    return spark.createDataFrame(rows, schema)


def test_truth_table(spark):
    # made-up rows for the test
    target = df(spark, [("1", 1.0, "a", "g0", "e1"), ("2", 2.0, "b", "g0", "e2"), ("3", 3.0, "c", "g0", "e3"),
                        (None, 9.0, "n", "g0", "e4")])
    source = df(spark, [("1", 1.0, "a", "g1", "x1"), ("2", 2.5, "b", "g1", "x2"), ("4", 4.0, "d", "g1", "x4"),
                        (None, 5.0, "m", "g1", "x5")])
    joined = M.match_source(target, source, "id", FEED.value_columns)
    counts = {r.action: r.n for r in M.action_counts(joined, target).collect()}
    assert counts == {"insert": 2, "update": 1, "unchanged": 1, "retained": 2}
    out = {(r.id, r.event_id): r for r in M.apply_classified(target, joined, "id", target.columns).collect()}
    assert out[("1", "e1")].group_id == "g0"          # unchanged keeps old lineage
    assert out[("2", "x2")].v == 2.5                    # update takes source values and lineage
    assert ("3", "e3") in out                           # absence is not a delete
    assert ("4", "x4") in out and (None, "x5") in out and (None, "e4") in out  # NULL keys never match
    assert len(out) == 6


def test_null_nan_and_signed_zero(spark):
    target = df(spark, [("1", None, "a", "g", "e"), ("2", float("nan"), "b", "g", "e"), ("3", -0.0, "c", "g", "e"),
                        ("4", 1.0, None, "g", "e")])
    source = df(spark, [("1", None, "a", "h", "f"), ("2", float("nan"), "b", "h", "f"), ("3", 0.0, "c", "h", "f"),
                        ("4", 1.0, "x", "h", "f")])
    rows = M.match_source(target, source, "id", FEED.value_columns).select(F.col("_s.id").alias("id"), "_action").collect()
    assert {r.id: r._action for r in rows} == {"1": "unchanged", "2": "unchanged", "3": "unchanged", "4": "update"}


def test_value_to_null_is_a_change(spark):
    target = df(spark, [("1", 1.0, "a", "g", "e")])
    source = df(spark, [("1", None, "a", "h", "f")])
    out = M.upsert(target, source, "id", FEED.value_columns).collect()
    assert out[0].v is None and out[0].group_id == "h"


def test_change_feed_has_pre_and_post_images(spark):
    target = df(spark, [("1", 1.0, "a", "g", "e")])
    source = df(spark, [("1", 2.0, "a", "h", "f"), ("2", 3.0, "b", "h", "f2")])
    joined = M.match_source(target, source, "id", FEED.value_columns)
    rows = M.change_rows(joined, target.schema, 7).collect()
    kinds = sorted((r.id, r._change_type, r.event_id) for r in rows)
    assert kinds == [("1", "update_postimage", "f"), ("1", "update_preimage", "e"), ("2", "insert", "f2")]
    assert {r._commit_version for r in rows} == {7}
    assert len({r._commit_timestamp for r in rows}) == 1
    kept = M.keep_change_types(M.change_rows(joined, target.schema, 7)).collect()
    assert sorted(r._change_type for r in kept) == ["insert", "update_postimage"]


def test_apply_changes_equals_upsert(spark):
    target = df(spark, [("1", 1.0, "a", "g", "e"), ("2", 2.0, "b", "g", "e2"), (None, 0.0, "z", "g", "e0")])
    source = df(spark, [("1", 1.5, "a", "h", "f"), ("3", 3.0, "c", "h", "f3"), (None, 1.0, "y", "h", "fn")])
    joined = M.match_source(target, source, "id", FEED.value_columns)
    upserted = M.apply_classified(target, joined, "id", target.columns)
    applied = M.apply_changes(target, M.keep_change_types(M.change_rows(joined, target.schema, 1)), "id")
    assert sorted(map(tuple, upserted.collect()), key=str) == sorted(map(tuple, applied.collect()), key=str)


def test_repeated_keys_are_rejected_per_load(spark):
    rows = spark.createDataFrame(
        [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (1, None), (1, None)], "load_no long, id string"
    )
    accepted, quarantined = split_repeated(rows, "id", "load_no")
    assert sorted(map(tuple, accepted.collect()), key=str) == sorted([(1, "b"), (2, "a"), (1, None), (1, None)], key=str)
    assert quarantined.count() == 2


def test_worked_scenario(spark):
    """Two feeds into one master; each feed owns its columns; lineage follows the last change."""
    ent = FeedSpec("ent", schema_of("id string, salary double"))
    loc = FeedSpec("loc", schema_of("id string, city string"))
    master = spark.createDataFrame([], "id string, salary double, city string, group_id string, event_id string")
    loads = {
        ent: [(1, "1", 100.0, "g1"), (1, "2", None, "g1"), (1, "3", 300.0, "g1"), (1, "5", None, "g1"),
              (3, "1", 100.0, "g3"), (3, "2", 200.0, "g3"), (3, "3", None, "g3"), (3, "5", None, "g3"),
              (4, "2", 200.0, "g4")],
        loc: [(2, "1", "Oslo", "g2"), (2, "4", "Lima", "g2")],
    }
    staged = {}
    for feed, rows in loads.items():
        col = feed.value_columns[0]
        typ = "double" if col == "salary" else "string"
        data = spark.createDataFrame(rows, f"load_no long, id string, {col} {typ}, group_id string")
        data = data.withColumn("event_id", F.concat_ws("-", F.col("group_id"), F.col("id")))
        classified = R.classify_loads(data, None, feed)
        staged[feed] = R.change_feed(classified.accepted, feed, with_preimages=False)
    logged = sum(s.count() for s in staged.values())
    assert logged == 8
    fold = R.fold_into_master(master, staged)
    got = {r.id: (r.salary, r.city, r.group_id) for r in fold.master.collect()}
    assert got == {"1": (100.0, "Oslo", "g2"), "2": (200.0, None, "g3"), "3": (None, None, "g3"),
                   "4": (None, "Lima", "g2"), "5": (None, None, "g1")}
    assert not any(isinstance(v, float) and math.isnan(v) for v in got)


def test_hot_key_split_join_equals_plain_join(spark):
    from changeflow.operators.skew import join_unique_with_hot_keys

    big = spark.createDataFrame([("h", i) for i in range(50)] + [("a", 1), ("b", 2), (None, 3), ("zz", 4)],
                                "k string, n long")
    unique = spark.createDataFrame([("h", "H"), ("a", "A"), ("b", "B"), ("c", "C")], "u string, v string")
    from changeflow.operators import skew

    for how in ("inner", "left"):
        plain = sorted(map(tuple, big.join(unique, big["k"] == unique["u"], how).collect()), key=str)
        for min_rows, listed in ((10, 10_000), (1, 10_000), (1, 2), (1000, 10_000)):
            skew.MAX_LISTED_HOT_KEYS = listed  # exercise listed, broadcast and no-hot-key paths
            try:
                split = join_unique_with_hot_keys(big, unique, "k", "u", how, min_rows=min_rows)
                assert sorted(map(tuple, split.collect()), key=str) == plain
            finally:
                skew.MAX_LISTED_HOT_KEYS = 10_000


def test_key_only_table_never_changes(spark):
    feed = FeedSpec("keys", schema_of("id string"))
    target = spark.createDataFrame([("1", "g", "e")], "id string, group_id string, event_id string")
    source = spark.createDataFrame([("1", "h", "f"), ("2", "h", "f2")], "id string, group_id string, event_id string")
    rows = M.match_source(target, source, "id", feed.value_columns).select(F.col("_s.id").alias("id"), "_action")
    assert {r.id: r._action for r in rows.collect()} == {"1": "unchanged", "2": "insert"}


def test_maps_compare_by_entries(spark):
    schema = "id string, m map<string,int>, s struct<inner: map<string,int>>, group_id string, event_id string"
    target = spark.createDataFrame([("1", {"a": 1, "b": 2}, ({"x": 1},), "g", "e"),
                                    ("2", {"a": 1}, ({"x": 1},), "g", "e")], schema)
    source = spark.createDataFrame([("1", {"b": 2, "a": 1}, ({"x": 1},), "h", "f"),
                                    ("2", {"a": 2}, ({"x": 1},), "h", "f")], schema)
    rows = M.match_source(target, source, "id", ["m", "s"]).select(F.col("_s.id").alias("id"), "_action")
    assert {r.id: r._action for r in rows.collect()} == {"1": "unchanged", "2": "update"}


def test_null_keys_are_inserts_even_without_event_ids(spark):
    rows = spark.createDataFrame(
        [(1, None, 1.0, "a", "g", None), (2, None, 1.0, "a", "g", None), (2, "k", 1.0, "a", "g", None)],
        "load_no long, id string, v double, s string, group_id string, event_id string",
    )
    classified = R.classify_loads(rows, None, FEED)
    got = sorted(((r.load_no, r.id or "", r._action) for r in classified.accepted.collect()))
    assert got == [(1, "", "insert"), (2, "", "insert"), (2, "k", "insert")]
