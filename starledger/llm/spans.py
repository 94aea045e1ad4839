"""Labelled text spans, their Spark schema, and span replacement."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


class Span(NamedTuple):
    """A labelled text range. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def rewrite(
    text: str, spans: Iterable[Span], replacement: Callable[[Span], str]
) -> str:
    """Replace each span in ``text``. Overlapping spans merge and use the first's replacement."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], replacement(span)]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
