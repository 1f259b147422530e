"""Counting quotient filters over 64-bit fingerprints, as numpy arrays.

A fingerprint splits into a quotient (its top bits) and a remainder.  The
filter stores how many remainders each quotient has, the remainders in sorted
order, and a count for each.  Nothing is lost, so filters of different
partitions merge exactly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

QUOTIENT_BITS = 16
REMAINDER_BYTES = 6


class QuotientFilter(NamedTuple):
    """One slice of the quotient range: its first quotient, and runs, remainders and counts in order."""

    first: int
    runs: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    def fingerprints(self) -> np.ndarray:
        """The stored fingerprints, ascending."""
        quotients = np.repeat(np.arange(len(self.runs), dtype=np.uint64) + np.uint64(self.first), self.runs)
        return quotients << np.uint64(64 - QUOTIENT_BITS) | self.remainders

    def packed(self) -> tuple[bytes, bytes, bytes]:
        """Runs, remainders of six bytes each, and counts, as bytes."""
        short = self.remainders.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :REMAINDER_BYTES]
        return self.runs.astype("<u4").tobytes(), short.tobytes(), self.counts.astype("<i8").tobytes()


def unpack(first: int, runs: bytes, remainders: bytes, counts: bytes) -> QuotientFilter:
    """The filter slice that ``packed`` wrote."""
    short = np.frombuffer(remainders, np.uint8).reshape(-1, REMAINDER_BYTES)
    wide = np.zeros((len(short), 8), np.uint8)
    wide[:, :REMAINDER_BYTES] = short
    return QuotientFilter(first, np.frombuffer(runs, "<u4"), wide.view("<u8").ravel(), np.frombuffer(counts, "<i8"))


def build(fingerprints: np.ndarray, counts: np.ndarray | None = None, first: int = 0, width: int = 1 << QUOTIENT_BITS) -> QuotientFilter:
    """Count ``fingerprints`` whose quotients lie in ``[first, first + width)``; repeated ones add up."""
    order = np.argsort(fingerprints, kind="stable")
    fingerprints = fingerprints[order]
    counts = np.ones(len(order), np.int64) if counts is None else counts[order]
    starts = np.flatnonzero(np.r_[True, fingerprints[1:] != fingerprints[:-1]][: len(order)])
    kept = fingerprints[starts]
    quotients = (kept >> np.uint64(64 - QUOTIENT_BITS)).astype(np.int64) - first
    remainders = kept & np.uint64((1 << (64 - QUOTIENT_BITS)) - 1)
    sums = np.add.reduceat(counts, starts) if len(starts) else np.empty(0, np.int64)
    return QuotientFilter(first, np.bincount(quotients, minlength=width), remainders, sums)


def slices(whole: QuotientFilter, number: int) -> list[QuotientFilter]:
    """Cut a filter of the full range into ``number`` equal quotient ranges (a power of two); empty ones are left out."""
    width = (1 << QUOTIENT_BITS) // number
    ends = np.cumsum(whole.runs)[width - 1 :: width]
    starts = np.r_[0, ends[:-1]]
    return [
        QuotientFilter(k * width, whole.runs[k * width : (k + 1) * width], whole.remainders[a:b], whole.counts[a:b])
        for k, (a, b) in enumerate(zip(starts, ends))
        if b > a
    ]


def merge(parts: list[QuotientFilter]) -> QuotientFilter:
    """One filter with the summed counts of slices that cover the same quotients."""
    return build(
        np.concatenate([p.fingerprints() for p in parts]),
        np.concatenate([p.counts for p in parts]),
        parts[0].first,
        len(parts[0].runs),
    )
