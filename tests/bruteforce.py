"""Sequential model of the feed replay: apply loads one by one with dicts.

Slow and single-machine on purpose; tests use it on small tables to check the
set-based replay.
"""

from __future__ import annotations

import math
from collections import Counter

ENTITY = ["id", "name", "email", "age", "salary", "created_at", "is_active"]
LOCATION = ["id", "location", "address1", "address2", "city", "state", "zip"]
FEED_COLUMNS = {"emp": ENTITY, "emp_location": LOCATION}
MASTER_VALUES = ENTITY[1:] + LOCATION[1:]


def same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def differs(a: dict, b: dict, cols) -> bool:
    return any(not same(a.get(c), b.get(c)) for c in cols)


def replay(loads, rows_by_load, master_rows, feeds=("emp", "emp_location")):
    """Apply loads in ascending load_no.

    ``loads``: list of (load_no, feed); ``rows_by_load``: load_no -> list of row dicts;
    ``master_rows``: the initial master as row dicts.
    Returns a dict with staging tables, master, per-load action counts, staged
    changes and master changes.
    """
    staging = {f: {} for f in feeds}
    staging_null = {f: [] for f in feeds}
    master = {r["id"]: dict(r, _last=None) for r in master_rows if r["id"] is not None}
    master_null = [dict(r) for r in master_rows if r["id"] is None]
    counts, staged, mchanges = Counter(), [], []
    for load_no, feed in sorted(loads):
        if feed not in feeds:
            continue
        cols = FEED_COLUMNS[feed]
        vals = cols[1:]
        rows = rows_by_load.get(load_no, [])
        n = Counter(r["id"] for r in rows if r["id"] is not None)
        changes = []
        for r in rows:
            if r["id"] is not None and n[r["id"]] > 1:
                counts[(load_no, feed, "rejected")] += 1
                continue
            if r["id"] is None:
                staging_null[feed].append(r)
                changes.append(("insert", r))
                counts[(load_no, feed, "insert")] += 1
            elif r["id"] not in staging[feed]:
                staging[feed][r["id"]] = r
                changes.append(("insert", r))
                counts[(load_no, feed, "insert")] += 1
            elif differs(r, staging[feed][r["id"]], vals):
                staging[feed][r["id"]] = r
                changes.append(("update", r))
                counts[(load_no, feed, "update")] += 1
            else:
                counts[(load_no, feed, "unchanged")] += 1
        for kind, r in changes:
            staged.append((load_no, feed, kind, r))
            if r["id"] is None:
                row = {c: None for c in MASTER_VALUES}
                row.update({c: r[c] for c in cols})
                master_null.append(row)
                mchanges.append((load_no, None, "insert"))
            elif r["id"] not in master:
                row = {c: None for c in MASTER_VALUES}
                row.update({c: r[c] for c in cols})
                row["_last"] = (load_no, feed)
                master[r["id"]] = row
                mchanges.append((load_no, r["id"], "insert"))
            elif differs(r, master[r["id"]], vals):
                master[r["id"]].update({c: r[c] for c in vals})
                master[r["id"]]["_last"] = (load_no, feed)
                mchanges.append((load_no, r["id"], "update"))
    return {
        "staging": staging,
        "staging_null": staging_null,
        "master": master,
        "master_null": master_null,
        "counts": counts,
        "staged": staged,
        "master_changes": mchanges,
    }


def load_tables(data_dir: str):
    """Read the replay inputs with pyarrow into plain Python structures."""
    import pyarrow.parquet as pq

    loads = [(r["load_no"], r["feed"]) for r in pq.read_table(f"{data_dir}/feed_loads.parquet").to_pylist()]
    feed_of = dict(loads)
    rows_by_load: dict = {}
    for feed, table in (("emp", "emp_feed"), ("emp_location", "emp_location_feed")):
        for r in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist():
            if feed_of.get(r["load_no"]) == feed:
                rows_by_load.setdefault(r["load_no"], []).append(r)
    for rows in rows_by_load.values():
        rows.sort(key=lambda r: r["line_no"])
    master_rows = pq.read_table(f"{data_dir}/emp_master.parquet").to_pylist()
    return loads, rows_by_load, master_rows
