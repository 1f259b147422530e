"""Past versions of a run's tables, the account of its changes, and pairs of similar employees."""

from __future__ import annotations

import datetime
import json
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from changeflow.model import ENTITY_FEED, LOCATION_FEED, MASTER_TABLE
from changeflow.plans import ingest_audit
from changeflow.plans.ingest import run_for
from changeflow.plans.similar_employees import similar_employees
from changeflow.sources import files
from tests import bruteforce as B
from tests.test_corrections import norm


@pytest.fixture(scope="module")
def applied(spark, odd):
    run = run_for(spark, odd, [ENTITY_FEED, LOCATION_FEED])
    run.run(max_loads=9)  # states span several batches
    return run


def rows(df, columns) -> Counter:
    return Counter(tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def as_of(odd, version) -> dict[str, Counter]:
    """Every table's business values after the loads up to ``version``, by the sequential model."""
    loads, rows_by_load, master_rows = B.load_tables(odd)
    ref = B.replay([x for x in loads if x[0] <= version], rows_by_load, master_rows)
    out = {}
    for name, columns in B.FEED_COLUMNS.items():
        stored = [*ref["staging"][name].values(), *ref["staging_null"][name]]
        out[name] = Counter(tuple(norm(r[c]) for c in columns) for r in stored)
    master = [(k, r) for k, r in ref["master"].items()] + [(None, r) for r in ref["master_null"]]
    out[MASTER_TABLE] = Counter((k, *(norm(r[c]) for c in B.MASTER_VALUES)) for k, r in master)
    return out


def test_a_batch_of_loads_has_one_folder_in_each_table(spark, applied):
    batches = set(files.list_dirs(spark, applied.path("master", "snapshot")))
    assert applied.counts().select("load_no").distinct().count() > len(batches) > 1
    for table in ("emp/changes", "emp/quarantine", "emp/counts", "emp_location/changes", "master/changes"):
        assert set(files.list_dirs(spark, applied.path(table))) == batches


def test_the_account_shows_a_loss(spark, odd):
    run, sink = ingest_audit.ingest_and_publish_all(spark, odd)
    loads, rows_by_load, master_rows = B.load_tables(odd)
    staged = B.replay(loads, rows_by_load, master_rows)["staged"]
    changes, unkeyed = Counter((n, f) for n, f, _, _ in staged), Counter(n for n, _, _, r in staged if r["id"] is None)
    want = {(n, f, c, c, unkeyed[n], c - unkeyed[n]) for (n, f), c in changes.items()}
    assert {tuple(r) for r in ingest_audit.account_for_loads(run, sink).collect()} == want

    messages = sink.read("input-topic", "value string").checkpoint()
    lost = json.loads(messages.first()["value"])
    event = F.get_json_object("value", "$.change_event_id")
    partial = type(sink)(spark, run.path("partial"))
    partial.publish(messages.where(event != lost["change_event_id"]), "input-topic")
    differing = {tuple(r) for r in ingest_audit.account_for_loads(run, partial).collect()} - want
    assert {r[0] for r in differing} == {lost["_commit_version"]}
    assert {r[5] - r[3] + r[4] for r in differing} == {-1}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize(("distance", "crowded"), [(1, 64), (1, 2), (2, 3)])
def test_similar_employees_match_all_pairs(spark, distance, crowded):
    rng = random.Random(distance * crowded)

    def typo(text: str) -> str:
        at = rng.randrange(len(text) + 1)
        return text[:at] + rng.choice(["", "x", "é"]) + text[at + rng.randrange(2):]

    # made-up people: few names, typing errors, one address that many share
    people = [(f"{n} {m}", f"{n}.{m}@a.io") for n in ("ann", "bo", "cy") for m in ("li", "wu", "day", "dax")]
    table = [(f"E{i}", *(typo(t) if rng.random() < 0.5 else t for t in rng.choice(people))) for i in range(80)]
    table += [(f"P{i}", rng.choice(people)[0], "none@a.io") for i in range(30)]
    table += [("S1", " Ann Li\t", "ANN.li@a.io "), ("S2", None, "ann.li@a.io"), ("S3", "ann li", "  "), (None, "ann li", "ann.li@a.io"), ("S4", "a", "b"), ("S5", "c", "d")]
    found = similar_employees(spark.createDataFrame(table, "id string, name string, email string"), distance, crowded).collect()
    plain = [(i, n.strip().lower(), e.strip().lower()) for i, n, e in table if i and n and e and n.strip() and e.strip()]
    pairs = {(a[0], b[0], edits(a[1], b[1]), edits(a[2], b[2])) for a in plain for b in plain if a[0] < b[0]}
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == {p for p in pairs if max(p[2:]) <= distance}


def test_variants_of_texts_are_never_broadcast(spark):
    people = spark.range(50).selectExpr("concat('E', id) AS id", "concat('name ', id) AS name", "concat(id, '@a.io') AS email")
    plan = similar_employees(people)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [variant" in plan
    assert "BroadcastHashJoin [variant" not in plan


def test_variants_are_made_and_shuffled_once(spark):
    people = spark.range(50).selectExpr("concat('E', id) AS id", "concat('name ', id) AS name", "concat(id, '@a.io') AS email")
    side = similar_employees(people)._jdf.queryExecution().executedPlan().toString().split("SortMergeJoin [variant")[1].split("SortMergeJoin [variant")[0]
    shuffled = re.findall(r"hashpartitioning\(variant#\d+L, \d+\)", side)
    assert len(shuffled) == 2, side  # once for each side of the join, which are alike and so read the same shuffle
    assert "keys=[variant" not in side


def test_similar_employees_with_repeated_ids_and_missing_texts(spark):
    # made-up people
    table = [("A", "ann li", "ann@a.io")] * 2 + [("B", "ann lo", "ann@a.io"), (None, "ann li", "ann@a.io"), ("C", None, "ann@a.io"), ("D", "ann li", " ")]
    people = spark.createDataFrame(table, "id string, name string, email string")
    assert [tuple(r) for r in similar_employees(people).collect()] == [("A", "B", 1, 0)] * 2
    assert similar_employees(people.limit(0)).collect() == []
