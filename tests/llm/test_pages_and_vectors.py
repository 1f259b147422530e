"""Page text on made-up pages, and vector groups against all products."""

from __future__ import annotations

import numpy as np
import pytest

from changeflow.llm import page_text, vector_dedup


def test_pages(spark):
    # made-up pages for the test
    marked = '<nav><a>Home</a></nav><div class="ad">Buy</div><article><header><h1>T &amp; U</h1></header><p>one\n <b>two</b><br>three<p>four</article><footer>end'
    plain = "<script>var t='</p>';</script><div>our site has news about ships and boats</div><div>story number {} of {} is told here</div>"
    pages = [(0, "https://a.example/x", marked), (1, None, None), (2, "https://a.example/y", "")]
    pages += [(i, f"https://b.example/{i}", plain.format(i, i * i)) for i in range(10, 15)]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {0: "T & U\none two three\nfour", 1: "", 2: ""} | {i: f"story number {i} of {i * i} is told here" for i in range(10, 15)}


MAIN_TEXT = "the mill by the river was sold"


@pytest.mark.parametrize(("page", "text"), [
    # made-up layouts around the same text
    ('<div class="page has-sidebar"><article>{}</article></div>', MAIN_TEXT),
    ('<article class="post comments-open">{}</article>', MAIN_TEXT),
    ('<div id="search-results"><main>{}</main></div>', MAIN_TEXT),
    ("<article><p class='share'>Share it<p>{}</article>", MAIN_TEXT),
    ("<ul><li class=ad>x<li>kept item</ul><p>{}", f"kept item\n{MAIN_TEXT}"),
    ("<p title=it's>{}</p><p>we don't go</p><p>last</p>", f"{MAIN_TEXT}\nwe don't go\nlast"),
    ("<form class=sidebar><nav>menu</nav><main>{}</main></form>", MAIN_TEXT),
    ("<article>{}</article><section id=comments><article>first!</article></section>", MAIN_TEXT),
    ("<table class=x><tr><td class=menu>a<td>{}<tr><td>b</table>", f"{MAIN_TEXT}\nb"),
    ("<p>{}<span class=cookie-banner>we use cookies</span><a title='a > b' href=x> to a&amp;b</a> 1 < 2", f"{MAIN_TEXT} to a&b 1 < 2"),
    ("<article><header class=post-header><h1>T</h1></header><select><option>1<option>2</select>{}</article>", f"T\n{MAIN_TEXT}"),
    ("</div></p><div><p>{}</div></span><!-- <p>no</p> --><script>'<p>'</script><div class='footer'>end", MAIN_TEXT),
])
def test_layouts_keep_the_main_text(page, text):
    blocks = page_text.page_blocks(page.format(MAIN_TEXT))
    assert "\n".join(t for t, place in blocks if place != page_text.RULED) == text


def test_odd_page_tables(spark):
    # made-up pages: repeated ids, one very long page, deeply nested and unclosed tags
    long = "<div>" * 20000 + "<p>word " * 20000
    table = [(1, "https://e.example/a", "<p>one</p>"), (1, "https://e.example/a", "<p>one</p>"), (1, None, "<p>two"), (2, "https://e.example/b", long)]
    rows = spark.createDataFrame(table, "page_id long, url string, html string")
    found = sorted((r.page_id, r.text) for r in page_text.extract_text(rows).collect())
    assert [f[:2] for f in found[:3]] == [(1, "one"), (1, "one"), (1, "two")]
    assert found[3] == (2, "\n".join(["word"] * 20000))
    assert page_text.extract_text(rows.limit(0)).count() == 0


def test_footers_teach_what_unmarked_blocks_repeat(spark):
    # made-up pages: the notice has markup on some pages of the host only
    notice = "all prices of this shop include the tax of the day"
    pages = [(i, f"https://f.example/{i}", f"<article>story {i}</article><{tag}>{notice}</{tag}>") for i, tag in enumerate(["footer", "footer", "div"])]
    found = page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {(r.page_id, r.text) for r in found} == {(i, f"story {i}") for i in range(3)}


def test_notices_are_counted_over_the_whole_host(spark, monkeypatch):
    # made-up pages: 4 of 60 hold the notice, and groups have about 3 pages
    monkeypatch.setattr(page_text, "GROUP_PAGES", 3)
    notice = "<div>all our shops stay closed on the first of may</div>"
    pages = [(i, f"https://c.example/{i}", f"<div>report {i} tells of day {i * i} only</div>" + notice * (i % 15 == 0)) for i in range(60)]
    found = page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"report {i} tells of day {i * i} only" for i in range(60)}


def test_copies_of_a_page_keep_their_text(spark):
    # a made-up page under five addresses
    page = "<div>the old mill by the river was sold to a baker</div>"
    pages = [(i, f"https://d.example/{i}", page) for i in range(5)]
    found = page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert [r.text for r in found] == ["the old mill by the river was sold to a baker"] * 5


def test_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", 40)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(150, 8))
    vectors = np.concatenate([base, base[:60] + rng.normal(size=(60, 8)) * 0.2, base[:10], base[:5] * 3]).astype(np.float32)
    odd = [None, [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] * 8, [1.0], []]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    labels = np.arange(len(unit))
    for _ in unit:
        labels = np.array([labels[row].min() for row in near])
    want = {i: (int(n) - 1, int(c), c == i) for i, (n, c) in enumerate(zip(near.sum(1), labels))} | {1000 + i: (0, 1000 + i, True) for i in range(len(odd))}
    # 50 more vectors of another length, and one length with two copies
    shorter = np.repeat(rng.normal(size=(10, 3)), 5, 0)
    rows += [(2000 + i, v.tolist()) for i, v in enumerate(shorter)] + [(3000, [1.0, 2.0]), (3001, [1.0, 2.0])]
    unit = shorter / np.linalg.norm(shorter, axis=1, keepdims=True)
    near = (unit.astype(np.float32) @ unit.astype(np.float32).T) >= 0.95
    labels = np.arange(len(unit))
    for _ in unit:
        labels = np.array([labels[row].min() for row in near])
    want |= {2000 + i: (int(n) - 1, 2000 + int(c), c == i) for i, (n, c) in enumerate(zip(near.sum(1), labels))}
    want |= {3000: (1, 3000, True), 3001: (1, 3000, False)}
    found = vector_dedup.mark_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()} == want
    assert vector_dedup.mark_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_crowded_cells_are_spread_over_tasks(spark, monkeypatch):
    compare = vector_dedup._compare

    def watched(threshold):
        run = compare(threshold)

        def checked(group):
            assert len(group) <= 160
            return run(group)

        return checked

    monkeypatch.setattr(vector_dedup, "CELL_ROWS", 40)
    monkeypatch.setattr(vector_dedup, "_compare", watched)
    rng = np.random.default_rng(6)
    vectors = np.concatenate([1 + rng.normal(size=(400, 8)) * 0.02, rng.normal(size=(50, 8))]).tolist()
    found = vector_dedup.mark_duplicates(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    assert all(r.n_links >= 399 and r.component_id == 0 for r in found if r.vec_id < 400)
