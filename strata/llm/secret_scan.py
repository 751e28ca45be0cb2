"""Secrets in texts: credential patterns, and random-looking strings found by windowed entropy."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.spans import Span, digest, joined
from strata.session import read_table

PATTERN_KINDS = ("assign", "access", "hex")
ENTROPY_KINDS = ("random_hex", "random_alnum", "random_base64")
KINDS = PATTERN_KINDS + ENTROPY_KINDS

ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

WINDOW = 20
# Bits per character that a window of random characters of the class exceeds and words do not.
ENTROPY_LIMITS = {"random_hex": 2.9, "random_alnum": 3.7, "random_base64": 3.8}
# Random-looking strings that are no secrets: UUIDs, digests named as such, and runs of the alphabet.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"(md5|sha1|sha256|sha512)[-_=][0-9A-Za-z+/=]+",
    r"[a-zA-Z0-9]*(abcdefghij|ABCDEFGHIJ|0123456789)[a-zA-Z0-9]*",
)

# Parts of a run that are held to the limit of their own class, whatever name or separator stands beside them.
_OWN_CLASS = (re.compile(f"[0-9a-fA-F]{{{WINDOW},}}"), re.compile(f"[0-9A-Za-z]{{{WINDOW},}}"))
_SEPARATOR = re.compile("[+/=_-]")
# Parts of a run that read like words, as in file paths, addresses and names; none of them belongs to a key.
_WORD_PART = re.compile("(?<![0-9A-Za-z+])[A-Za-z][a-z]{3,}[0-9]{0,3}(?![0-9A-Za-z+])")
_WORD_WITH_DIGIT = re.compile("[A-Za-z][a-z]*[0-9]?[a-z]*")

_PART = [c * math.log2(c) if c else 0.0 for c in range(WINDOW + 1)]
_CANDIDATE = np.zeros(128, dtype=bool)
_CANDIDATE[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=_-"]] = True


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Runs of at least ``WINDOW`` characters that keys and tokens are written in."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    inside = _CANDIDATE[np.minimum(codes, 127)] & (codes < 127)
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= WINDOW
    return zip(starts[long].tolist(), ends[long].tolist())


def character_class(string: str) -> str | None:
    """Class whose limit a candidate is held to; strings without both digits and letters are words or numbers.

    So is a word with a single digit in it.
    """
    if not re.search("[0-9]", string) or not re.search("[A-Za-z]", string) or _WORD_WITH_DIGIT.fullmatch(string):
        return None
    if re.fullmatch("[0-9a-fA-F]+", string):
        return "random_hex"
    return "random_alnum" if string.isalnum() else "random_base64"


def random_stretches(string: str, limit: float) -> Iterator[tuple[int, int]]:
    """Joined windows whose Shannon entropy is at least ``limit``; counts change by one character a step."""
    counts: dict[str, int] = {}
    total, start, end = 0.0, None, 0
    for i, letter in enumerate(string):
        seen = counts.get(letter, 0)
        counts[letter] = seen + 1
        if i >= WINDOW:
            gone = string[i - WINDOW]
            had = counts[gone]
            counts[gone] = had - 1
            # The letter came in before the old one left, so a count can pass the window by one.
            total -= (had * math.log2(had) if had > WINDOW else _PART[had]) - _PART[had - 1]
        total += ((seen + 1) * math.log2(seen + 1) if seen >= WINDOW else _PART[seen + 1]) - _PART[seen]
        if i + 1 >= WINDOW and math.log2(WINDOW) - total / WINDOW >= limit - 1e-9:
            first = i + 1 - WINDOW
            if start is not None and first > end:
                yield start, end
                start = None
            start, end = first if start is None else start, i + 1
    if start is not None:
        yield start, end


def _random_parts(string: str) -> list[Span]:
    """Random-looking places of a stretch between words."""
    whole = character_class(string)
    if not whole:
        return []
    parts = {(0, len(string))} | {m.span() for pattern in _OWN_CLASS for m in pattern.finditer(string)}
    found = sorted(
        (start + a, start + b) for start, end in parts if (kind := character_class(string[start:end]))
        for a, b in random_stretches(string[start:end], ENTROPY_LIMITS[kind]))
    merged: list[tuple[int, int]] = []
    for start, end in found:
        if merged and start <= merged[-1][1]:
            start, end = merged[-1][0], max(end, merged.pop()[1])
        merged.append((start, end))
    return [(character_class(string[start:end]) or whole, start, end) for start, end in merged]


def random_spans(string: str, allowed: re.Pattern) -> list[Span]:
    """Random-looking places of one candidate run, between its words and up to an allowed string that ends it."""
    starts = (0, *(m.end() for m in _SEPARATOR.finditer(string)))
    string = string[: next((at for at in starts if allowed.fullmatch(string, at)), len(string))]
    words = [m.span() for m in _WORD_PART.finditer(string)]
    stretches = zip((0, *(end for _, end in words)), (*(start for start, _ in words), len(string)))
    return [
        (kind, start + a, start + b) for start, end in stretches if end - start >= WINDOW
        for kind, a, b in _random_parts(string[start:end])]


def find_secrets(text: str, allowed: re.Pattern) -> tuple[list[Span], list[Span]]:
    """Pattern spans and entropy spans of one text."""
    low, found, random = text.lower(), [], []
    if any(word in low for word in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    for start, end in candidates(text):
        string = text[start:end]
        found += [("hex", start + m.start(), start + m.end()) for m in HEX.finditer(string)]
        random += [(kind, start + a, start + b) for kind, a, b in random_spans(string, allowed)]
    return found, random


def scan_secrets(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", allowed: tuple[str, ...] = ALLOWED,
) -> DataFrame:
    """Secrets of every document.

    Returns one row per input row: the id, ``n_assign``, ``n_access``, ``n_hex``
    (pattern matches), ``n_random`` (entropy matches), ``base_sha256`` (digest of
    the joined pattern spans) and ``spans`` (all spans joined).  Strings that match
    a pattern of ``allowed`` as a whole raise no entropy span.  A null text counts
    as empty; null and repeated ids are kept; other columns are ignored.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        listed = re.compile("|".join(f"(?:{p})" for p in allowed) or r"(?!)")
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found, random = find_secrets(text or "", listed)
                kinds = [kind for kind, _, _ in found]
                rows.append((
                    *(kinds.count(kind) for kind in PATTERN_KINDS), len(random),
                    digest(joined(found, KINDS)), joined(found + random, KINDS)))
            out = pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans"])
            yield out.assign(id=batch["id"].array)

    # As strings, ids pass through pandas unchanged; a null would turn large numbers into rounded ones.
    rows = documents.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInPandas(
        scan, "id string, n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string")
    return found.select(F.col("id").cast(documents.schema[id_col].dataType).alias(id_col), *found.columns[1:])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every row of ``documents``."""
    return scan_secrets(read_table(spark, data_dir, "documents"))
