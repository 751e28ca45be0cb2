"""Document fingerprints by winnowing, in SQL functions alone.

Every run of a few words is hashed as the run rolls along the text.  Of every
window of consecutive hashes the least is chosen, the rightmost of equal ones, and
kept with its place.  Two texts that share a passage of ``words + window - 1``
words share a chosen hash, wherever the passage stands in either.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 5
WINDOW = 4

# Scripts written without spaces; each of their characters counts as a word.
_UNSPACED = r"([\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{2E80}-\x{10FFFF}])"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, though ``use`` names it in a lambda for every element."""
    return F.transform(F.array(value), use)[0]


def _pairing(ahead: Column, combine: Callable[[Column, Column], Column]) -> Callable[[Column], Column]:
    return lambda found: F.zip_with(found, F.slice(found, ahead, F.size(found)), combine)


def _widened(values: Column, size: int, combine: Callable[[Column, Column], Column]) -> Column:
    """Every run of ``size`` consecutive values combined into one, in as many passes as ``size`` has doublings.

    Passes pair the array with itself, shifted; taking a slice for every element would copy the whole array each time.
    A shorter array gives one run of all its values.
    """
    covered, runs = 1, values
    while covered < size:
        shift = min(covered, size - covered)
        runs = _with(runs, _pairing(F.lit(shift + 1), combine))
        covered += shift
    return _with(runs, lambda found: F.slice(found, F.lit(1), F.greatest(F.size(found) - size + 1, F.lit(1))))


def fingerprint(text: Column, words: int = WORDS, window: int = WINDOW) -> Column:
    """Chosen hashes of ``text`` in reading order, as structs of ``hash`` and ``position`` (number of its first word, from 0).

    Letter case and the amount of white space do not matter.  A text with fewer
    than ``words`` words is one run, one with fewer runs than ``window`` one
    window.  Null, empty and blank texts have an empty fingerprint.
    """
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _UNSPACED, " $1 ")
    tokens = F.array_remove(F.split(spaced, r"[\x20\x09-\x0D]+"), "")
    rolled = _widened(F.transform(tokens, lambda word: F.xxhash64(word)), words, lambda a, b: F.xxhash64(a, b))
    # Of equal hashes the least struct is the one with the fewest words behind it, the rightmost.
    placed = F.transform(rolled, lambda run, i: F.struct(run.alias("hash"), (-i).alias("behind")))
    chosen = _widened(placed, window, lambda a, b: F.least(a, b))
    changes = _with(chosen, lambda least: F.filter(least, lambda c, i: (i == 0) | (c["behind"] != F.get(least, i - 1)["behind"])))
    return F.transform(changes, lambda c: F.struct(c["hash"].alias("hash"), (-c["behind"]).alias("position")))


def likeness(hashes: Column, others: Column) -> Column:
    """Share of distinct hashes that two fingerprints have in common, from 0 to 1; two empty ones are alike."""
    every = F.size(F.array_union(hashes, others))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(hashes, others)) / every)


def as_text(hashes: Column, positions: Column) -> Column:
    """``position:hash`` of every chosen run, comma-joined, with hashes in hexadecimal."""
    return F.array_join(F.zip_with(positions, hashes, lambda p, h: F.concat_ws(":", p, F.hex(h))), ",")


def fingerprint_documents(documents: DataFrame, text_col: str = "text", words: int = WORDS, window: int = WINDOW) -> DataFrame:
    """``documents`` with ``fingerprint`` added (or replaced); every row stays, and equal texts have equal fingerprints."""
    return documents.withColumn("fingerprint", fingerprint(F.col(text_col), words, window))
