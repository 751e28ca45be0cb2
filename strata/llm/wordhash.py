"""Hashes of the words and word windows of a text, computed on whole byte arrays.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Every hash is a 64-bit number that depends on
the characters alone, so equal windows hash alike on every executor and in every
run.  NumPy does the work per text; nothing here needs Spark.
"""

from __future__ import annotations

import functools

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def _byte_tables(lower: bool) -> tuple[np.ndarray, np.ndarray]:
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    space = np.zeros(256, dtype=bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    return mix((codes + np.uint64(1)) * _BASE), space


_TABLES = {lower: _byte_tables(lower) for lower in (False, True)}


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> np.ndarray:
    steps = np.full(size, _BASE, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def word_hashes(text: str, lower: bool = True) -> np.ndarray:
    """One hash per word of ``text`` in reading order; ``lower`` folds A-Z to a-z first."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    if not len(data):
        return np.empty(0, dtype=np.uint64)
    values, space = _TABLES[lower]
    inside = ~space[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    # Each byte weighs by its place counted from the end of its word, as in a polynomial.
    lengths = ends - starts
    letters = np.flatnonzero(inside)
    places = np.repeat(ends, lengths) - letters - 1
    longest = int(lengths.max())
    terms = values[data[letters]] * _powers(1 << max(6, longest.bit_length()))[places]
    firsts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    return mix(np.add.reduceat(terms, firsts) + lengths.astype(np.uint64))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; the whole sequence when there are fewer."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = words[: len(words) - size + 1]
    for k in range(1, size):
        out = mix(out * _BASE + words[k : len(words) - size + 1 + k])
    return out
