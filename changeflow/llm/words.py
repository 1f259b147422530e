"""Words of many texts at once, as 64-bit hashes.

Words are runs of characters other than blank, tab and the line breaks; the
letters A to Z count as lower case.  A word's hash is a polynomial in random
byte values, taken from running sums, so no word is cut out as a string.
"""

from __future__ import annotations

import numpy as np

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_VALUES[65:91] = _VALUES[97:123]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, kept for the next call."""
    if len(_powers[0]) < size:
        for i, base in enumerate((BASE, _INVERSE)):
            _powers[i] = np.cumprod(np.r_[np.uint64(1), np.full(size, base, np.uint64)], dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that all their bits depend on all others."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the border of each text among them."""
    inside = ~SPACES[data]
    before = np.r_[False, inside[:-1]][: len(data)]
    borders = offsets[:-1][np.diff(offsets) > 0]
    before[borders] = False
    starts = np.flatnonzero(inside & ~before)
    stops = np.r_[~inside[1:], True][: len(data)]
    stops[borders[1:] - 1] = True
    ends = np.flatnonzero(inside & stops) + 1
    power, inverse = _powers_to(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, offsets)


def shingle_sets(words: np.ndarray, borders: np.ndarray, length: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``length`` words, sorted; a shorter text counts as one run."""
    runs = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for k in range(length):
        runs = runs * np.uint64(BASE) + words[k : k + len(runs)]
    runs, sets = mix(runs), []
    for first, end in zip(borders[:-1].tolist(), borders[1:].tolist()):
        if end - first >= length:
            sets.append(np.unique(runs[first : end - length + 1]))
        else:
            whole = np.full(min(end - first, 1), end - first, np.uint64)
            for at in range(first, end):
                whole = mix(whole * np.uint64(BASE) + words[at])
            sets.append(whole)
    return sets
