"""Flat numpy representations of blocks of byte strings and their words."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    combine_hashes,
    mix64,
    counts_to_segment_ids,
    concat_ranges,
)
from tallyhouse.llm.spans import Span

WHITE_SPACE = b" \t\n\v\f\r"
# All non-alphanumeric ASCII characters.
PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """Concatenated byte strings, where string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """Build from an Arrow array of strings, which must not contain nulls."""
        if not len(strings):
            return cls(b"", np.zeros(1, np.int64))
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def octets(self) -> np.ndarray:
        """The little-endian uint64 starting at each byte offset, zero-padded past the end."""
        return np.ndarray(len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,))

    def lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range."""
        lengths = ends - starts
        hashes = combine_hashes(mix64(self.chunks(starts, lengths)), lengths)
        n_extra_chunks = np.maximum(lengths - 1, 0) // 8
        range_ids = counts_to_segment_ids(n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = self.chunks(
            starts[range_ids] + chunk_offsets, lengths[range_ids] - chunk_offsets
        )
        np.add.at(hashes, range_ids, combine_hashes(mix64(chunks), -chunk_offsets))
        return hashes

    def chunks(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return up to the first eight bytes of each range, packed into a uint64."""
        return self.octets[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Extract the given byte ranges, which must be sorted and non-overlapping."""
        bounds = np.append(np.column_stack([starts, ends]), len(self.data))
        with_gaps = Texts(self.data, bounds).to_arrow()
        return Texts.of(with_gaps.take(np.arange(0, len(with_gaps), 2)))

    def words(self, separators: bytes = WHITE_SPACE) -> "Words":
        """Split each text into words, defined as maximal runs of non-separator bytes."""
        word_byte_table = bytes(code not in separators for code in range(256))
        in_word = np.frombuffer(
            b"\0" + self.data.translate(word_byte_table) + b"\0", bool
        )
        word_before = in_word[:-1]
        word_after = in_word[1:]
        is_boundary = word_before != word_after
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary & word_after)
        ends = np.flatnonzero(is_boundary & word_before)
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Byte ranges of words, where text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return self.texts.hashes(self.starts, self.ends)

    def byte_spans(self, text_id: int, word_spans: list[Span]) -> list[Span]:
        """Convert a text's word spans to byte spans relative to the start of that text."""
        first_word = self.offsets[text_id]
        text_start = self.texts.offsets[text_id]
        return [
            (
                self.starts[first_word + start] - text_start,
                self.ends[first_word + end - 1] - text_start,
            )
            for start, end in word_spans
        ]

    def to_arrow(self) -> pa.Array:
        return self.texts.slices(self.starts, self.ends).to_arrow()


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and sequence id of every sliding window that fits in a sequence."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), counts_to_segment_ids(counts)


def distinct(values: pa.Array | np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``values`` into distinct values (in first-seen order) and indices."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary, encoded.indices.to_numpy()
