"""Extract the main text of web pages.

A page is cut into blocks of text.  Blocks in its ``article`` or ``main`` element
are the main part and stay, even if other pages repeat them.

All other blocks of a host's pages, menus and footers included, are put one after
another as streams of tokens and sorted as a suffix array.  Runs of ``RUN`` tokens
or more that several pages of the host hold are boilerplate, and a block that they
cover by more than half goes.  Suffixes are sorted down to ``RUN`` tokens: a longer
repeat consists of repeated runs, so more depth would not cover more.  A large
host is taken in groups of pages, and the pages that hold a run are summed over
all groups.

Reader comments, changing adverts and the like are unique to a page and go by their
markup, as do all menus, page headers, footers, sidebars, notices, forms and so on, by
the element or by its class, id or role.  These parts also go within the main part.
An element around the whole main part never counts as one of them.

Null pages count as empty.  Pages may repeat, and each row is extracted; pages of
a host with equal blocks count as one page when runs are counted.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.common import broadcast_if_small, limit_batches
from changeflow.session import new_run_dir, read_table

RUN = 6
LEAST_PAGES = 3
GROUP_PAGES = 400
HOST_BYTES = 80
IN_MAIN, OPEN, RULED = 0, 1, 2

# Attributes run up to ">", but for a ">" in quotes after "=".  A tag that never ends takes the rest of the page, as in browsers.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|))*+"""
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|noscript|template|title|textarea|iframe|svg)\b{ATTRIBUTES}(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    rf"|<(/?)([a-z][a-z0-9-]*)({ATTRIBUTES})(?:>|\Z)"
    r"|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
DROPPED = frozenset("nav header footer aside form menu dialog button select".split())
MAIN = frozenset("article main".split())
DROPPED_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer header masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted related search share "
    "sharing sidebar social sponsor sponsored subscribe toolbar".split()
)
# In names of two words or more: what says that the element is the thing named first, and what says that it only has or lacks it.
HOLDERS = frozenset("area bar block body box buttons container content form frame icons inner item items label link links list panel posts section slot text unit widget wrap wrapper".split())
STATES = frozenset("has hide is no not show with without".split())

TABLE_PARTS = frozenset("caption tbody td tfoot th thead tr".split())
# What a start tag closes if it is still open, and the elements in which the search for it ends.
P_CLOSED = (frozenset(["p"]), frozenset("button caption table td th".split()))
CLOSED_BY = {
    "li": (frozenset(["li"]), frozenset("menu ol ul".split())),
    **dict.fromkeys(("dt", "dd"), (frozenset(["dt", "dd"]), frozenset(["dl"]))),
    **dict.fromkeys(("td", "th"), (frozenset(["td", "th"]), frozenset(["table", "tr"]))),
    "tr": (frozenset("caption td th tr".split()), frozenset(["table"])),
    **dict.fromkeys(("tbody", "thead", "tfoot"), (TABLE_PARTS, frozenset(["table"]))),
    "option": (frozenset(["option"]), frozenset(["select"])),
}


@lru_cache(maxsize=1 << 14)
def names_boilerplate(name: str) -> bool:
    """Whether a class, id or role names a menu, an advert and the like, as in ``comments``, ``ad-slot`` or ``cookie-banner``."""
    words = [w for part in re.split(r"[-_]+", name.lower()) if len(w := part.strip("0123456789")) > 1]
    if not words or words[0] in STATES:
        return False
    return words[-1] in DROPPED_WORDS or words[0] in DROPPED_WORDS and words[-1] in HOLDERS


class _OpenElements:
    """The tags that are open at some place of a page, each with the number of the marked element that it lies in."""

    def __init__(self):
        self.stack: list[tuple[str, int]] = [("", 0)]
        self.counts: Counter[str] = Counter()

    def push(self, tag: str, element: int) -> None:
        self.stack.append((tag, element))
        self.counts[tag] += 1

    def _cut(self, place: int) -> None:
        for tag, _ in self.stack[place:]:
            self.counts[tag] -= 1
        del self.stack[place:]

    def end(self, tag: str) -> None:
        """An end tag closes the nearest such element, unless it lies outside of a table cell, or outside of a block for inline tags."""
        if not self.counts[tag]:
            return
        for place in range(len(self.stack) - 1, 0, -1):
            name = self.stack[place][0]
            if name == tag:
                return self._cut(place)
            if tag in INLINE and name not in INLINE or name == "table" or name in TABLE_PARTS and tag not in TABLE_PARTS and tag != "table":
                return

    def start(self, tag: str) -> None:
        """Close what the start of a block-level element closes."""
        for closed, borders in filter(None, (CLOSED_BY.get(tag), P_CLOSED)):
            left, found = sum(self.counts[name] for name in closed), 0
            if not left:
                continue
            for place in range(len(self.stack) - 1, 0, -1):
                if self.stack[place][0] in borders:
                    break
                if self.stack[place][0] in closed:
                    found, left = place, left - 1
                    if not left:
                        break
            if found:
                self._cut(found)


def _settle(elements: list[tuple[int, bool, bool]], blocks: list[list[tuple[int, str]]]) -> list[int]:
    """For each marked element (parent, ruled out, main): whether its text is main, open or ruled out."""
    ruled = [False] * len(elements)
    for e, (parent, rule, _) in enumerate(elements[1:], 1):
        ruled[e] = rule or ruled[parent]
    mains = [e for e, element in enumerate(elements) if element[2]]
    spared = set()
    if mains and all(ruled[e] for e in mains):
        # The whole main part lies in elements that look like boilerplate: the main element with most text is right.
        sizes = Counter()
        for e, text in (part for block in blocks for part in block):
            while e:
                sizes[e] += len(text)
                e = elements[e][0]
        e = max(mains, key=lambda e: sizes[e])
        while e:
            spared.add(e)
            e = elements[e][0]
    places = [OPEN] * len(elements)
    for e, (parent, rule, main) in enumerate(elements[1:], 1):
        if places[parent] == RULED or rule and e not in spared:
            places[e] = RULED
        else:
            places[e] = IN_MAIN if main or places[parent] == IN_MAIN else OPEN
    return places


def page_blocks(page: str) -> list[tuple[str, int]]:
    """The text blocks of a page in order, each ``IN_MAIN``, ``OPEN``, or ``RULED`` out by markup."""
    elements, tags = [(0, False, False)], _OpenElements()
    blocks: list[list[tuple[int, str]]] = []
    parts: list[tuple[int, str]] = []
    at = mains = 0
    for mark in MARKUP.finditer(page):
        inside = tags.stack[-1][1]
        if mark.start() > at:
            parts.append((inside, page[at : mark.start()]))
        at = mark.end()
        tag = (mark[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append((inside, " "))
        elif tag not in INLINE and parts:
            blocks.append(parts)
            parts = []
        if mark[2]:
            tags.end(tag)
        elif tag not in VOID:
            if tag not in INLINE:
                tags.start(tag)
            inside = tags.stack[-1][1]
            names = [name for found in NAMED.findall(mark[4]) for name in "".join(found).split()] if "=" in mark[4] else ()
            rule = (tag in DROPPED or any(map(names_boilerplate, names))) and tag not in ("html", "body")
            if rule and mains and (tag == "header" or any(name.lower().endswith("header") for name in names)):
                rule = not _within_main(elements, inside)  # an article's own header holds its title
            if rule or tag in MAIN:
                mains += tag in MAIN
                elements.append((inside, rule, tag in MAIN))
                inside = len(elements) - 1
            tags.push(tag, inside)
    blocks.append([*parts, (tags.stack[-1][1], page[at:])])
    places, out = _settle(elements, blocks), []
    for block in blocks:
        for ruled in (False, True):
            own = [(e, text) for e, text in block if (places[e] == RULED) == ruled]
            if own and (text := " ".join("".join(html.unescape(t) if "&" in t else t for _, t in own).split())):
                out.append((text, places[own[0][0]]))
    return out


def _within_main(elements: list[tuple[int, bool, bool]], e: int) -> bool:
    while e and not elements[e][2]:
        e = elements[e][0]
    return e > 0


def page_runs(tokens: np.ndarray, pages: np.ndarray, run: int = RUN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of ``run`` tokens within a page: where each one starts, its number, and how many pages hold each number.

    Suffixes are ranked by their first token, and then by twice as many each
    round, until suffixes of one rank agree in ``run`` tokens.
    """
    size, depth = len(tokens), 1
    if size < run:
        return (np.empty(0, np.int64),) * 3
    rank = np.unique(tokens, return_inverse=True)[1] + 1
    while depth < run:
        step = min(depth, run - depth)
        later = np.r_[rank[step:], np.zeros(step, rank.dtype)]
        rank = np.unique(rank * (size + 2) + later, return_inverse=True)[1] + 1
        depth += step
    whole = np.flatnonzero(pages[: size - run + 1] == pages[run - 1 :])
    order = whole[np.lexsort((pages[whole], rank[whole]))]
    number = np.unique(rank[order], return_inverse=True)[1]
    new_page = np.r_[True, (number[1:] != number[:-1]) | (pages[order][1:] != pages[order][:-1])][: len(order)]
    return order, number, np.bincount(number, new_page).astype(np.int64)


def _outside_runs(every: list[list[dict]]) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of the blocks of some pages: the number of tokens, the runs as in ``page_runs``, and a hash of each number's words."""
    numbers: dict[str, int] = {"\n": 0}
    words, pages = [], []
    for page, blocks in enumerate(every):
        for block in blocks:
            own = [*block.split(" "), "\n"]
            words += own
            pages += [page] * len(own)
    tokens = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    starts, number, held = page_runs(tokens, np.array(pages, np.int64))
    first = starts[np.unique(number, return_index=True)[1]].tolist()
    names = [hashlib.blake2b(" ".join(words[at : at + RUN]).encode(), digest_size=8).digest() for at in first]
    return len(words), starts, number, held, np.frombuffer(b"".join(names), np.int64)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("text", pa.string()), ("place", pa.int32()), ("at", pa.int32())]))
    for batch in batches:
        blocks = []
        for page in batch.column("html"):
            own, outside = [], 0
            for text, place in page_blocks(page.as_py() or ""):
                own.append({"text": text, "place": place, "at": -1 if place == IN_MAIN else outside})
                outside += place != IN_MAIN
            blocks.append(own)
        yield pa.record_batch([*batch.columns[:-1], pa.array(blocks, kind)], [*batch.schema.names[:-1], "blocks"])


def _count_runs(group: pa.Table) -> pa.Table:
    """How many of a group's pages hold each run of their blocks outside the main part."""
    _, _, _, held, names = _outside_runs(group.column("outside").to_pylist())
    place = [pa.array([group.column(c)[0].as_py()] * len(names), group.schema.field(c).type) for c in ("host", "part")]
    return pa.table([*place, pa.array(names), pa.array(held)], ["host", "part", "run", "pages"])


def _mark_repeated(group: pa.Table, repeats: pa.Table) -> pa.Table:
    """For each block outside the main part of a group's pages: whether the host's repeated runs cover more than half of it."""
    every = group.column("outside").to_pylist()
    size, starts, number, _, names = _outside_runs(every)
    starts = starts[np.isin(names, repeats.column("run").to_numpy())[number]]
    covers = np.zeros(size + 1, np.int64)
    for k in range(RUN):
        covers[starts + k + 1] = 1
    covered, at, marks = np.cumsum(covers).tolist(), 0, []
    for blocks in every:
        own = []
        for block in blocks:
            end = at + block.count(" ") + 1
            own.append(2 * (covered[end] - covered[at]) > end - at)
            at = end + 1
        marks.append(own)
    return pa.table([*group.select(["host", "content"]).columns, pa.array(marks, pa.list_(pa.bool_()))], ["host", "content", "repeated"])


def _host_repeats(parsed: DataFrame) -> DataFrame:
    """The blocks that a host repeats, of its different pages with open blocks: host, content, repeated.

    Runs are counted over all blocks outside the main parts, on all pages of the host.
    """
    outside = F.filter("blocks", lambda b: b["place"] != IN_MAIN)["text"]
    different = parsed.select("host", "content", outside.alias("outside"), "open").where(F.size("outside") > 0).dropDuplicates(["host", "content"])
    sizes = different.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / GROUP_PAGES).alias("groups")).checkpoint()
    dealt = different.join(broadcast_if_small(sizes, HOST_BYTES), "host").withColumn("part", F.pmod("content", "groups")).drop("groups")
    runs = dealt.drop("open").groupBy("host", "part").applyInArrow(_count_runs, "host string, part long, run long, pages long").checkpoint()
    common = runs.groupBy("host", "run").agg(F.sum("pages").alias("pages")).where(F.col("pages") >= LEAST_PAGES)
    repeats = runs.join(common, ["host", "run"], "left_semi").select("host", "part", "run")
    groups = dealt.where("open").drop("open").groupBy("host", "part").cogroup(repeats.groupBy("host", "part"))
    return groups.applyInArrow(_mark_repeated, "host string, content long, repeated array<boolean>")


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """For each page: its id, url and main text."""
    spark = pages.sparkSession
    limit_batches(spark)
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    kind = rows.schema["id"].dataType.simpleString()
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    parsed = rows.mapInArrow(_parse, f"id {kind}, url string, blocks array<struct<text:string,place:int,at:int>>")
    parsed = parsed.withColumns({"host": host, "content": F.xxhash64("blocks"), "open": F.exists("blocks", lambda b: b["place"] == OPEN)})
    folder = new_run_dir(spark, "pages")
    parsed.write.parquet(folder)
    stored = spark.read.schema(parsed.schema).parquet(folder)

    def text(keep) -> Column:
        return F.array_join(F.filter("blocks", keep)["text"], "\n").alias("text")

    # Markup settles most pages; only the others meet the marks of their hosts.
    settled = stored.where(~F.col("open")).select("id", "url", text(lambda b: b["place"] == IN_MAIN))
    marked = stored.where("open").join(_host_repeats(stored), ["host", "content"])
    cleaned = marked.select("id", "url", text(lambda b: (b["place"] == IN_MAIN) | (b["place"] == OPEN) & ~F.get("repeated", b["at"])))
    return settled.unionByName(cleaned).select(F.col("id").alias(id_column), F.col("url").alias(url_column), "text")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    pages = extract_text(read_table(spark, data_dir, "pages"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
