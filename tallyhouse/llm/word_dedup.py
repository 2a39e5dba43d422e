"""Cross-document passage deduplication that uses shared recompression symbols to find matches.

Each word window is anchored at a high-level symbol in its interior (see ``recompression``). Only
windows whose anchor occurs more than once are shuffled (see ``repeats``), and these candidates are
then verified word for word. The earliest document keeps the passage.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import pack_documents, unpack_documents
from tallyhouse.llm.pieces import Pieces
from tallyhouse.llm.recompression import compute_window_anchors
from tallyhouse.llm.repeats import Windows, remove_repeated_spans
from tallyhouse.llm.spans import SPANS_TYPE, Span, remove_word_spans
from tallyhouse.llm.texts import Texts, distinct, window_starts


def remove_repeated_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove every run of ``window_words`` words that also occurs in a document with a lower id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input. Adds ``n_words``, ``n_removed``, ``removed_spans`` (byte offsets)
    and ``kept_text``, which preserves the whitespace after each remaining word. Texts shorter than
    one window are unchanged, and null texts stay null. Duplicates within a document, or between
    rows with the same id, are kept.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")

    def apply_removals(text: bytes, spans: list[Span] | None) -> tuple:
        n_words = len(text.split())
        if spans is None and n_words >= window_words:
            spans = [(len(text) - len(text.lstrip()), len(text.rstrip()))]
        if not spans:
            return n_words, 0, [], None
        kept_text = remove_word_spans(text, spans)
        return n_words, n_words - len(kept_text.split()), spans, kept_text

    output_schema = (
        f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text binary"
    )
    result = remove_repeated_spans(
        docs, WordWindows(window_words), apply_removals, output_schema
    )
    return result.withColumn(
        "kept_text", F.coalesce(F.col("kept_text").cast("string"), "text")
    )


def drop_repeated_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Replace each text with ``kept_text``, dropping documents that had all their words removed."""
    deduped = remove_repeated_passages(pack_documents(docs), window_words)
    return unpack_documents(
        deduped.filter("n_removed = 0 OR n_removed < n_words"), text="kept_text"
    )


@dataclass(frozen=True)
class WordWindows:
    """Sliding windows of ``width`` words, each anchored at a symbol of the recompressed text."""

    width: int
    within_document = False

    def pieces(self, texts: Texts) -> Pieces:
        words = texts.words()
        start_indices, text_ids = window_starts(words.offsets, self.width)
        anchors = compute_window_anchors(words.hashes(), start_indices, self.width)
        byte_ends = words.ends[start_indices + self.width - 1]
        pieces = Pieces.joining(
            anchors, text_ids, words.starts[start_indices], byte_ends
        )
        return pieces._replace(recurs=np.zeros_like(pieces.recurs))

    def windows(self, pieces: Texts, groups: np.ndarray) -> Windows:
        words = pieces.words()
        start_indices, piece_ids = window_starts(words.offsets, self.width)
        # Prefix doubling: label distinct words, then label longer n-grams by prefix and suffix.
        _, labels = distinct(words.to_arrow())
        ngram_size = 1
        while step := min(ngram_size, self.width - ngram_size):
            _, labels = distinct(
                (labels[:-step].astype(np.int64) << 32) + labels[step:]
            )
            ngram_size += step
        byte_ends = words.ends[start_indices + self.width - 1]
        return Windows(
            piece_ids, words.starts[start_indices], byte_ends, labels[start_indices]
        )

    def content(self, window: bytes) -> bytes:
        return b" ".join(window.split())
