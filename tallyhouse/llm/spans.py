"""Utilities for half-open ``[start, end)`` ranges within a text."""

from collections.abc import Iterable

Span = tuple[int, int]

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


def remove_byte_spans(text: bytes, spans: list[Span]) -> bytes:
    """Remove the spans from the text. The spans must already be merged."""
    return b"".join(_slices_outside_spans(text, spans))


def remove_word_spans(text: bytes, spans: list[Span]) -> bytes:
    """Remove merged, word-aligned spans from the text, along with the whitespace after each."""
    first, *rest = _slices_outside_spans(text, spans)
    return first + b"".join(segment.lstrip() for segment in rest)


def _slices_outside_spans(text: bytes, spans: list[Span]) -> list[bytes]:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
