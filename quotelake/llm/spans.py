"""Spans of findings in texts, by code point, and the columns that report them."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def apart(spans: list[Span], others: list[Span]) -> list[Span]:
    """The ``spans`` that overlap none of the ``others``."""
    starts, ends = (np.sort([getattr(s, side) for s in others]) for side in ("start", "end"))
    reached = np.searchsorted(starts, [s.end for s in spans])
    passed = np.searchsorted(ends, [s.start for s in spans], "right")
    return [s for s, free in zip(spans, reached == passed) if free]


def span_list(spans: list[Span], kinds: list[str]) -> str:
    """``kind:start:end`` by start, then by the order of ``kinds``, joined by commas."""
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in sorted(spans, key=lambda s: (s.start, kinds.index(s.kind), s.end)))


def masked(text: str, spans: list[Span]) -> str:
    """The text with each stretch of overlapping spans replaced by the kind of its first, as in ``[EMAIL]``."""
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= at:
            parts += [text[at:span.start], f"[{span.kind.upper()}]"]
        at = max(at, span.end)
    return "".join([*parts, text[at:]]) if parts else text
