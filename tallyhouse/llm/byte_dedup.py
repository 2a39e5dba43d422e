"""Byte-level exact substring deduplication using suffix arrays.

A suffix array of the whole corpus would not fit on one machine, so the corpus is partitioned by
minimizer. Candidate duplicates land in the same small group of pieces (see ``repeats``), and
identical substrings are adjacent in that group's suffix array (see ``suffix_array``).
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import combine_hashes, mix64, run_starts
from tallyhouse.llm.pieces import Pieces
from tallyhouse.llm.repeats import Windows, remove_repeated_spans
from tallyhouse.llm.spans import SPANS_TYPE, Span, remove_byte_spans
from tallyhouse.llm.suffix_array import build_suffix_arrays
from tallyhouse.llm.texts import Texts, window_starts

_CHUNK_WINDOWS = 1 << 15


def remove_repeated_bytes(docs: DataFrame, window_bytes: int = 100) -> DataFrame:
    """Remove every substring of ``window_bytes`` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then start offset. Windows may overlap, never span
    documents, and are matched against the original input. Adds ``n_bytes``, ``n_removed``,
    ``removed_spans`` and ``kept_bytes``; the last is binary because a span boundary may split a
    UTF-8 character. Texts shorter than a window are left unchanged, and duplicate rows are not
    deduplicated against each other.
    """
    if window_bytes < 1:
        raise ValueError("A window needs at least one byte")

    def remove_spans(text: bytes, spans: list[Span] | None) -> tuple:
        if spans is None:
            spans = [(0, len(text))] if len(text) >= window_bytes else []
        kept_bytes = remove_byte_spans(text, spans)
        return len(text), len(text) - len(kept_bytes), spans, kept_bytes

    schema = (
        f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary"
    )
    return remove_repeated_spans(docs, ByteWindows(window_bytes), remove_spans, schema)


@dataclass(frozen=True)
class ByteWindows:
    """Sliding windows of ``width`` bytes, each anchored at its minimizer (lowest-hash n-gram)."""

    width: int
    within_document = True

    def pieces(self, texts: Texts) -> Pieces:
        n_windows = max(len(texts.data) - self.width + 1, 0)
        chunks = [
            self._minimizers(
                texts, chunk_start, min(chunk_start + _CHUNK_WINDOWS, n_windows)
            )
            for chunk_start in range(0, n_windows, _CHUNK_WINDOWS)
        ]
        empty_chunk = np.empty(0, np.int64), np.empty(0, np.uint64)
        boundaries, anchors = map(np.concatenate, zip(empty_chunk, *chunks))

        # A run of windows ends when the minimizer changes or the document ends.
        starts = np.sort(
            np.concatenate([boundaries, texts.offsets[texts.offsets < n_windows]])
        )
        text_indices = texts.offsets.searchsorted(starts, "right") - 1
        ends = np.append(starts, n_windows)[1:] + self.width - 1
        ends = np.minimum(ends, texts.offsets[text_indices + 1])
        is_valid = ends - starts >= self.width
        anchors = anchors[boundaries.searchsorted(starts[is_valid], "right") - 1]
        return Pieces.joining(
            anchors, text_indices[is_valid], starts[is_valid], ends[is_valid]
        )

    def _minimizers(
        self, texts: Texts, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window offsets in a range where the minimizer changes, and their anchors."""
        ngram_size = 1 << (max(self.width // 3, 1).bit_length() - 1)
        hashed_bytes = min(ngram_size, 8)
        octets = texts.octets[start : end + self.width - hashed_bytes]
        hashes = mix64(octets & np.uint64(256**hashed_bytes - 1))
        while hashed_bytes < ngram_size:
            hashes = combine_hashes(hashes[:-hashed_bytes], hashes[hashed_bytes:])
            hashed_bytes *= 2

        # Pack each n-gram's position into the low bits, so the minimum also gives the argmin.
        position_mask = np.uint64(2 ** (_CHUNK_WINDOWS + self.width).bit_length() - 1)
        minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        n_compared = 1
        ngrams_per_window = self.width - ngram_size + 1
        while step := min(n_compared, ngrams_per_window - n_compared):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            n_compared += step
        boundaries = run_starts(minimizers)
        return start + boundaries, mix64(hashes[minimizers[boundaries] & position_mask])

    def windows(self, pieces: Texts, group_ids: np.ndarray) -> Windows:
        starts, piece_indices = window_starts(pieces.offsets, self.width)
        offset_to_window = np.full(len(pieces.data), -1, np.int32)
        offset_to_window[starts] = np.arange(len(starts))
        group_offsets = pieces.offsets[np.append(run_starts(group_ids), len(group_ids))]
        sorted_indices = offset_to_window[
            build_suffix_arrays(Texts(pieces.data, group_offsets))
        ]
        sorted_indices = sorted_indices[sorted_indices >= 0]
        labels = np.empty(len(starts), np.int64)
        labels[sorted_indices] = self._differ_from_previous(
            pieces, starts[sorted_indices]
        ).cumsum()
        return Windows(piece_indices, starts, starts + self.width, labels)

    def _differ_from_previous(self, pieces: Texts, starts: np.ndarray) -> np.ndarray:
        matches = np.arange(1, len(starts))
        for offset in range(0, self.width, 8):
            mask = np.uint64(256 ** min(8, self.width - offset) - 1)
            current = starts[matches] + offset
            previous = starts[matches - 1] + offset
            matches = matches[
                (pieces.octets[current] ^ pieces.octets[previous]) & mask == 0
            ]
        differs = np.ones(len(starts), bool)
        differs[matches] = False
        return differs

    def content(self, window: bytes) -> bytes:
        return window
