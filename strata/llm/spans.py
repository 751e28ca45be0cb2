"""Text spans as (kind, start, end) triples, in code points with the end exclusive."""

from __future__ import annotations

import hashlib

Span = tuple[str, int, int]


def joined(spans: list[Span], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of every span by start, then by the order of ``kinds``, comma-joined."""
    ordered = sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


def digest(line: str) -> str:
    """SHA-256 of a joined span list in lower-case hex."""
    return hashlib.sha256(line.encode()).hexdigest()
