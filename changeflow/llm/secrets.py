"""Find credentials in texts with one automaton for all rules.

Each rule has a head (a pattern) and a tail (one or more characters of a
class).  The heads, each followed by one tail character, are compiled into a
single minimal automaton that reads every text once.  Where it accepts, the
rule's head is read backwards to its leftmost start, and the tail forwards to
its end.  Matches of one rule do not overlap; those that are too short are
dropped after they have used up their characters, as a regular expression
followed by a length test would do.

A null text counts as empty.  Offsets count characters, not bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.automaton import Automaton, Builder, compile_patterns
from changeflow.session import read_table


class Rule(NamedTuple):
    """A kind of secret: ``head`` then ``tail`` characters, with the least lengths of the whole and of the tail."""

    kind: str
    head: str
    tail: str
    least: int = 0
    least_tail: int = 1
    fold_head: bool = False


BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        "[A-Za-z0-9+/_.=-]",
        least_tail=6,
        fold_head=True,
    ),
    Rule("access", "AKIA", "[A-Z0-9]", least=20),
    Rule("hex", "[0-9a-f]{11}", "[0-9a-f]", least=24),
)
"""Assignments to names such as password, cloud access keys, and long lower-case hexadecimal strings."""

ISSUED_RULES = (
    Rule("code_host", "gh[pousr]_", "[A-Za-z0-9]", least=40),
    Rule("chat", "xox[abprs]-", "[A-Za-z0-9-]", least=24),
    Rule("maps", "AIza", "[A-Za-z0-9_-]", least=39),
    Rule("signed", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", "[A-Za-z0-9_-]", least=40),
    Rule("private_key", "-----BEGIN ([A-Z]+ )*PRIVATE KEY----", "-"),
)
"""Keys and tokens that services issue in a fixed form, and private keys in text form."""


class Scanner:
    """The compiled rules; ``find`` returns the spans of one text."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        forward = Builder()
        whole = []
        for rule in rules:
            head = forward.pattern(rule.head, rule.fold_head)
            tail = forward.pattern(rule.tail)
            forward.free[head.last].append(tail.first)
            whole.append(head._replace(last=tail.last))
        self.all = compile_patterns(forward, whole, anywhere=True)
        self.heads = [self._backwards(rule) for rule in rules]

    @staticmethod
    def _backwards(rule: Rule) -> Automaton:
        builder = Builder(backwards=True)
        return compile_patterns(builder, [builder.pattern(rule.head, rule.fold_head)], anywhere=False)

    @cached_property
    def tails(self) -> list[frozenset[int]]:
        """The characters that each rule's tail takes."""
        builder = Builder()
        return [builder.moves[builder.pattern(rule.tail).first][0] for rule in self.rules]

    def _start(self, rule: int, raw: bytes, at: int, least: int) -> int | None:
        """The leftmost start, from ``least`` on, of a head of ``rule`` that ends before ``at``."""
        classes, steps, hot, _ = self.heads[rule]
        state, start = 0, None
        while at > least:
            at -= 1
            state = steps[state + classes[raw[at]]]
            if state >= hot:
                start = at
            elif state == self._dead[rule]:
                break
        return start

    @cached_property
    def _dead(self) -> list[int]:
        """For each head, the state that no character leaves, or -1."""
        dead = []
        for classes, steps, hot, _ in self.heads:
            width = max(classes) + 1
            stuck = (s for s in range(0, min(hot, len(steps)), width) if set(steps[s : s + width]) == {s})
            dead.append(next(stuck, -1))
        return dead

    def find(self, text: str) -> list[tuple[int, int, int]]:
        """(start, rule number, end) of each secret, in order."""
        raw = text.encode("ascii", "replace")
        classes, steps, hot, found = self.all
        ends = [0] * len(self.rules)
        spans, state = [], 0
        for at, code in enumerate(raw.translate(classes)):
            state = steps[state + code]
            if state < hot:
                continue
            for number in found[state]:
                if at < ends[number] or (start := self._start(number, raw, at, ends[number])) is None:
                    continue
                end, tail, rule = at + 1, self.tails[number], self.rules[number]
                while end < len(raw) and raw[end] in tail:
                    end += 1
                ends[number] = end
                if end - start >= rule.least and end - at >= rule.least_tail:
                    spans.append((start, number, end))
        return sorted(spans)


def find_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    rules: tuple[Rule, ...] = BASE_RULES + ISSUED_RULES,
) -> DataFrame:
    """One row per text: its id and ``secrets``, an array of structs (kind, start, end) in order of start."""
    scanner = Scanner(rules)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [rule.kind for rule in rules]
        for batch in batches:
            found = [
                [{"kind": kinds[n], "start": a, "end": b} for a, n, b in scanner.find(text.as_py() or "")]
                for text in batch.column("text")
            ]
            yield pa.record_batch([batch.column("id"), pa.array(found, kind)], ["id", "secrets"])

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, secrets array<struct<kind:string,start:long,end:long>>"
    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_column)


def _joined(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the three base kinds, a hash of their spans, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    base = [rule.kind for rule in BASE_RULES]

    def count_of(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count_of, base),
        F.sha2(_joined(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"),
    )
