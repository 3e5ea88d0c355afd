"""Spans found in texts, and their one-line form."""

from __future__ import annotations

from typing import NamedTuple


class Span(NamedTuple):
    """A stretch of text in code points; ``order`` is the place of its kind in
    the list of kinds, which settles ties in sorting."""

    start: int
    order: int
    end: int


def listed(spans: list[Span], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` by start, then kind, joined by commas."""
    return ",".join(f"{kinds[s.order]}:{s.start}:{s.end}" for s in sorted(spans))


def apart(found: list[tuple[float, Span]], taken: list[Span]) -> list[Span]:
    """The spans of ``found`` that touch neither ``taken`` nor a span with a
    higher score, best first."""
    kept = sorted((s.start, s.end) for s in taken)
    out = []
    for _, span in sorted(found, key=lambda x: (-x[0], x[1])):
        if all(span.end <= start or end <= span.start for start, end in kept):
            kept.append((span.start, span.end))
            out.append(span)
    return out
