"""Regular expressions compiled into one minimal deterministic automaton.

Patterns use literals, escapes, classes such as ``[a-z0-9_]``, groups,
alternatives and the repeats ``? * + {n} {n,}``.  All of them are ASCII.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

REPEATS = {"?": (0, 1), "*": (0, None), "+": (1, None)}


class Fragment(NamedTuple):
    """A part of a nondeterministic automaton: its first and last state."""

    first: int
    last: int


class Builder:
    """Collects the states of several patterns: moves on characters, and free moves."""

    def __init__(self, backwards: bool = False):
        self.backwards = backwards
        self.moves: list[tuple[frozenset[int], int] | None] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append(None)
        self.free.append([])
        return len(self.moves) - 1

    def pattern(self, text: str, fold_case: bool = False) -> Fragment:
        """Add one pattern; with ``fold_case`` its letters match in either case."""
        self.text, self.at, self.fold = text, 0, fold_case
        whole = self._alternatives()
        if self.at != len(text):
            raise ValueError(f"unexpected {text[self.at]!r} in pattern {text!r}")
        return whole

    def _peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def _take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def _alternatives(self) -> Fragment:
        choices = [self._sequence()]
        while self._peek() == "|":
            self._take()
            choices.append(self._sequence())
        if len(choices) == 1:
            return choices[0]
        whole = Fragment(self.state(), self.state())
        for choice in choices:
            self.free[whole.first].append(choice.first)
            self.free[choice.last].append(whole.last)
        return whole

    def _sequence(self) -> Fragment:
        parts = []
        while self._peek() not in ("", "|", ")"):
            began = self.at
            part = self._item()
            after = self.at
            low, high = self._repeat()
            end = self.at
            copies = [part]
            while len(copies) < max(low, 1):
                self.at = began
                copies.append(self._item())
            self.at = end
            if after != end:
                if high is None:
                    self.free[copies[-1].last].append(copies[-1].first)
                if low == 0:
                    self.free[part.first].append(part.last)
            parts += copies
        if not parts:
            only = self.state()
            return Fragment(only, only)
        if self.backwards:
            parts.reverse()
        for left, right in zip(parts, parts[1:]):
            self.free[left.last].append(right.first)
        return Fragment(parts[0].first, parts[-1].last)

    def _repeat(self) -> tuple[int, int | None]:
        if self._peek() in REPEATS:
            return REPEATS[self._take()]
        if self._peek() != "{":
            return 1, 1
        self._take()
        close = self.text.index("}", self.at)
        low, comma, _ = self.text[self.at : close].partition(",")
        self.at = close + 1
        return int(low), None if comma else int(low)

    def _item(self) -> Fragment:
        char = self._take()
        if char == "(":
            inner = self._alternatives()
            if self._take() != ")":
                raise ValueError(f"group without end in pattern {self.text!r}")
            outer = Fragment(self.state(), self.state())
            self.free[outer.first].append(inner.first)
            self.free[inner.last].append(outer.last)
            return outer
        if char == "[":
            chars = set()
            while (low := self._take()) != "]":
                low = self._take() if low == "\\" else low
                high = low
                if self._peek() == "-" and self.text[self.at + 1] != "]":
                    self._take()
                    high = self._take()
                chars |= set(range(ord(low), ord(high) + 1))
        else:
            chars = {ord(self._take() if char == "\\" else char)}
        if self.fold:
            chars |= {ord(f(chr(c))) for c in chars for f in (str.upper, str.lower)}
        first, last = self.state(), self.state()
        self.moves[first] = (frozenset(chars), last)
        return Fragment(first, last)


class Automaton(NamedTuple):
    """Flat transition array: ``steps[state + classes[byte]]`` is the next state.

    States are multiples of the number of classes and start at 0.  Those from
    ``hot`` on accept the patterns listed for them in ``found``.
    """

    classes: bytes
    steps: list[int]
    hot: int
    found: dict[int, tuple[int, ...]]


def compile_patterns(builder: Builder, patterns: list[Fragment], anywhere: bool) -> Automaton:
    """Subset construction and minimisation; with ``anywhere``, a match may start at each byte."""

    def closure(states: Iterable[int]) -> frozenset[int]:
        todo, seen = list(states), set()
        while todo:
            if (state := todo.pop()) not in seen:
                seen.add(state)
                todo += builder.free[state]
        return frozenset(s for s in seen if builder.moves[s] or s in accepts)

    accepts = {p.last: i for i, p in enumerate(patterns)}
    sets = sorted({m[0] for m in builder.moves if m}, key=sorted)
    kinds: dict[tuple[bool, ...], int] = {}
    classes = bytes(kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256))
    sample = {c: b for b, c in reversed(list(enumerate(classes)))}
    start = closure(p.first for p in patterns)
    numbers, todo, rows = {start: 0}, [start], []
    for states in todo:
        row = []
        for c in range(len(kinds)):
            reached = {builder.moves[s][1] for s in states if builder.moves[s] and sample[c] in builder.moves[s][0]}
            target = closure(reached) | (start if anywhere else frozenset())
            if target not in numbers:
                numbers[target] = len(todo)
                todo.append(target)
            row.append(numbers[target])
        rows.append(row)
    table = np.array(rows)
    labels: dict[tuple[int, ...], int] = {}
    found = [tuple(sorted(accepts[s] for s in states if s in accepts)) for states in todo]
    block = np.array([labels.setdefault(f, len(labels)) for f in found])
    while True:
        _, refined = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)
        if refined.max() == block.max():
            break
        block = refined.ravel()
    _, chosen, block = np.unique(block, return_index=True, return_inverse=True)
    order = sorted(range(len(chosen)), key=lambda b: (bool(found[chosen[b]]), b != block[0]))
    place = np.empty(len(order), int)
    place[order] = np.arange(len(order)) * len(kinds)
    steps = place[block[table[chosen[order]]]].ravel().tolist()
    accepting = {int(place[b]): found[chosen[b]] for b in order if found[chosen[b]]}
    return Automaton(classes, steps, min(accepting, default=len(steps)), accepting)
