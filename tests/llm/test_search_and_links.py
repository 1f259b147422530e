"""Hard negatives against all products, conversation tries, and verdicts on made-up pages."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from changeflow.llm import conversation_trie, hard_negatives, url_verdicts


def all_negatives(rows, is_anchor):
    """Hard negatives of (id, vector, label) rows by comparing everything."""
    rows = [(i, v, label) for i, v, label in rows if None not in (i, v, label) and len(v) and all(x is not None and np.isfinite(x) for x in v)]
    fixed = {i: np.floor(np.array(v, float) * 256).astype(object) for i, v, _ in rows}
    out = set()
    for a, va, la in rows:
        if not is_anchor(a):
            continue
        scored = [(-int(fixed[a] @ fixed[i]), i, label) for i, v, label in rows if i != a and len(v) == len(va)]
        positives = sorted(s[:2] for s in scored if s[2] == la)[:5]
        for p, positive in positives:
            near = sorted((n, i) for n, i, label in scored if label != la and 80 * -p <= 100 * -n <= 100 * -p)[:5]
            out |= {(a, positive, rank + 1, i, -p, -n) for rank, (n, i) in enumerate(near)}
    return out


def test_negatives(spark, monkeypatch):
    for name, value in {"SHARD_ROWS": 64, "ANCHOR_ROWS": 10, "CELL_ROWS": 8, "VISIT_ROWS": 16}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    vectors = (centres[rng.integers(0, 6, 400)] + rng.normal(size=(400, 8)) * 0.4) / 3
    rows = [(i, v.tolist(), int(i % 3)) for i, v in enumerate(vectors)]
    rows += [(400 + i, vectors[7].tolist(), i % 2) for i in range(40)]  # one vector many times
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [1e6] * 8, [1.0, 0.5], [1.5, 0.5], [1.0, 0.25]]
    rows += [(440 + i, v, i % 2) for i, v in enumerate(odd)] + [(500, [0.1] * 8, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = [tuple(r) for r in hard_negatives.mine_negatives(table, F.col("vec_id") % 10 != 1).collect()]
    assert len(found) == len(set(found))
    assert set(found) == all_negatives(rows, lambda i: i % 10 != 1)
    assert hard_negatives.mine_negatives(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("clash", [False, True])
def test_verdicts(spark, clash):
    # made-up pages: good.net is allowed by a rule and links to friend.net, which links on; casino.net links to a blocked host
    link = '<a class="x" href="https://{}/page">more</a>'
    pages = [
        (1, "https://www.Good.net/a/1?x=/b/", link.format("friend.net")),
        (2, "http://friend.net/b", link.format("FURTHER.net") + "<a href=//bad.net>"),
        (3, "http://further.net", None),
        (4, "http://casino.net/x#y://z", link.format("bad.net") * 3),
        (5, "http://bad.net/a/", "<a href='/home'>"),
        (6, "http://bad.net/c", ""),
        (7, None, None),
        (8, "no address", "<a href="),
        (8, "http://sub.bad.net/a/good/", ""),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    if clash:
        table = table.withColumns({"Host": F.lit(1), "open_host": F.lit(2), "rule": F.lit("x")})
    rules = {"good.net/a/": "allow", "bad.net/a/": "block", "sub.bad.net/a/good": "allow"}
    found = {tuple(r) for r in url_verdicts.judge_pages(table, rules).select("page_id", "host", "path", "rule", "verdict").collect()}
    assert found == {
        (1, "www.good.net", "/a/1", "good.net/a/", "allow"),
        (2, "friend.net", "/b", None, "allow"),
        (3, "further.net", "", None, "allow"),
        (4, "casino.net", "/x", None, "block"),
        (5, "bad.net", "/a/", "bad.net/a/", "block"),
        (6, "bad.net", "/c", None, "block"),
        (7, "", "", None, "allow"),
        (8, "", "", None, "allow"),
        (8, "sub.bad.net", "/a/good/", "sub.bad.net/a/good", "allow"),
    }
    assert url_verdicts.judge_pages(table.limit(0), rules).count() == 0


def test_flows_match_power_iteration(spark):
    rng = np.random.default_rng(3)
    weights = rng.integers(0, 4, (6, 6)) * (1 - np.eye(6, dtype=int))
    weights[5] = 0  # a host without links
    links = [(f"h{i}", f"h{j}", int(weights[i, j])) for i in range(6) for j in range(6) if weights[i, j]]
    seeds = [("h0", 3, 0), ("h2", 0, 5)]
    found = url_verdicts.spread(
        spark.createDataFrame(seeds, "host string, trust long, distrust long"), spark.createDataFrame(links, "src string, dst string, links long"), tolerance=1e-6
    )

    def flow(matrix, seed):
        steps = matrix / np.maximum(matrix.sum(1, keepdims=True), 1)
        return np.linalg.solve(np.eye(6) - 0.85 * steps.T, seed)

    trust, distrust = flow(weights, np.array([3, 0, 0, 0, 0, 0])), flow(weights.T, np.array([0, 0, 5, 0, 0, 0]))
    got = {r.host: (r.trust, r.distrust) for r in found.collect()}
    for i in range(6):
        assert got.get(f"h{i}", (0, 0)) == pytest.approx((trust[i], distrust[i]), abs=1e-3)


def test_trie(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "ID_BLOCK_BITS", 1)
    # made-up chat turns
    chats = {1: ["hi", "yes"], 2: ["hi"], 3: ["hi", "yes"], 10: ["hi", "no", "why"], 4: [None], None: ["lost"]}
    rows = [(c, n, "user", text) for c, texts in chats.items() for n, text in enumerate(texts)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("path", F.lit(1))
    found = {(r.conv_id, r.depth): r for r in conversation_trie.prefix_trie(turns, spark.createDataFrame([(7,)], "conv_id long")).collect()}
    columns = ["parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    assert {k: tuple(r[c] for c in columns) for k, r in found.items()} == {
        (1, 0): (None, 6, 2, 3, 9),
        (1, 1): (1, 4, 2, 2, 9),
        (4, 1): (1, 1, 0, 1, 0),
        (1, 2): (1, 2, 0, 1, 3),
        (10, 2): (1, 1, 1, 1, 0),
        (10, 3): (10, 1, 0, 1, 0),
    }
    ends = {(1, 0): "7", (1, 1): "2", (4, 1): "4", (1, 2): "1,3", (10, 2): "", (10, 3): "10"}
    assert {k: r.ends_sha256 for k, r in found.items()} == {k: hashlib.sha256(v.encode()).hexdigest() for k, v in ends.items()}
    assert conversation_trie.prefix_trie(turns.limit(0)).count() == 0
