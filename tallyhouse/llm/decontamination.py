"""Detect and remove benchmark contamination in training documents.

Benchmark items are indexed in a suffix automaton, which is broadcast so that each task can scan
its documents locally. The corpus is never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import counts_to_segment_ids, run_lengths, run_starts
from tallyhouse.llm.frames import (
    with_struct_fields,
    pack_documents,
    unique_column_name,
    stage_to_parquet,
    text_bytes,
    unpack_documents,
)
from tallyhouse.llm.spans import SPANS_TYPE, Span, remove_word_spans, merge_spans
from tallyhouse.llm.suffix_automaton import SuffixAutomaton
from tallyhouse.llm.tasks import apply_block_udf
from tallyhouse.llm.texts import PUNCTUATION, Texts, Words, distinct
from tallyhouse.workspace import release

# Bytes of benchmark text per automaton. A worker needs about 100x this much memory.
INDEX_BYTES = 4 << 20

_CONTAMINATION_SCHEMA = (
    f"n_words long, n_hit long, longest_match long, item_ids array<string>, hits {SPANS_TYPE}, "
    "clean_text binary"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    coverage_percent: int = 5,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Measure each document's overlap with a benchmark that has ``item_id`` and ``text`` columns.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. A document
    word is matched if it falls within an occurrence of a window. Adds these columns:

    - ``n_words`` and ``n_hit``: the total and matched word counts;
    - ``hits``: the matched spans, as word offsets;
    - ``longest_match``: the length in words of the longest match with a single item;
    - ``item_ids``: the distinct ids of the matched items, sorted as strings;
    - ``contaminated``: whether matches exist and cover at least ``coverage_percent`` of the words;
    - ``clean_text``: the text with matched spans removed, or null if the text is null.

    Items without words never match. Items with a null id match but are omitted from ``item_ids``.
    A benchmark larger than ``index_bytes`` is split into chunks of that size, each of which takes
    one pass over the corpus.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    spark = docs.sparkSession
    result_name = unique_column_name(docs, "_found")
    result = F.col(result_name)
    scanned = docs.withColumn(
        result_name, F.lit(None).cast(f"struct<{_CONTAMINATION_SCHEMA}>")
    )
    staged = []
    for chunk_idx, items in enumerate(_iter_benchmark_chunks(benchmark, index_bytes)):
        if chunk_idx:
            scanned = stage_to_parquet(scanned, "scanned")
            release(*staged)
            staged = [scanned]
        index = spark.sparkContext.broadcast(BenchmarkIndex(items, window_words))
        scanned = scanned.withColumn(result_name, _scan(spark, index, result))

    is_contaminated = (result["n_hit"] > 0) & (
        100 * result["n_hit"] >= coverage_percent * result["n_words"]
    )
    clean_text = F.coalesce(result["clean_text"].cast("string"), "text")
    outputs = result.withField("clean_text", clean_text).withField(
        "contaminated", is_contaminated
    )
    return with_struct_fields(scanned, outputs).drop(result_name)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    coverage_percent: int = 5,
) -> DataFrame:
    """Drop documents flagged by ``find_contamination`` and remove matched spans from the rest.

    The result has the same columns as ``docs``. Documents without matches are unchanged.
    """
    scanned = find_contamination(
        pack_documents(docs), benchmark, window_words, coverage_percent
    )
    return unpack_documents(scanned.filter("NOT contaminated"), text="clean_text")


class BenchmarkIndex:
    """An index of benchmark item windows, keyed by the states of a word-level suffix automaton."""

    def __init__(
        self, items: list[tuple[str | None, bytes]], window_words: int
    ) -> None:
        words = _tokenize_normalized(pa.array([text for _, text in items], pa.binary()))
        self._vocabulary, tokens = distinct(words.to_arrow())
        sequences = [
            item_tokens.tolist()
            for item_tokens in np.split(tokens, words.offsets[1:-1])
        ]
        self._shortest = min([window_words, *filter(None, map(len, sequences))])
        self._automaton = automaton = SuffixAutomaton(sequences)
        sorted_states = automaton.states_by_length()

        # Map each state to the state for the last ``window_words`` words of its longest string.
        window_states = list(range(len(automaton.lengths)))
        for state in sorted_states:
            if automaton.lengths[link := automaton.links[state]] >= window_words:
                window_states[state] = window_states[link]
        items_by_state = defaultdict(lambda: defaultdict(set))
        for (item_id, _), sequence in zip(items, sequences):
            size = min(window_words, len(sequence))
            for state, match_length in automaton.matches(sequence):
                if match_length >= size:
                    items_by_state[window_states[state]][size].add(item_id)

        # For each state, the size and item ids of every window that is a suffix of its longest string.
        self._windows: list[tuple] = [()] * len(window_states)
        for state in sorted_states:
            new_windows = (
                (size, frozenset(ids - {None}))
                for size, ids in items_by_state.get(state, {}).items()
            )
            self._windows[state] = self._windows[automaton.links[state]] + tuple(
                new_windows
            )

    def occurrences(
        self, words: Words
    ) -> Iterator[tuple[int, Span, int, frozenset[str]]]:
        """Yield the text index, word span, match length and item ids of each window occurrence."""
        tokens = (
            pc.index_in(words.to_arrow(), self._vocabulary).fill_null(-1).to_numpy()
        )
        text_indices = counts_to_segment_ids(words.counts)
        # Out-of-vocabulary words reset the automaton, so skip runs that are too short to match.
        starts = run_starts(text_indices, tokens >= 0)
        lengths = run_lengths(starts, len(tokens))
        is_candidate = (tokens[starts] >= 0) & (lengths >= self._shortest)
        for start, count in zip(
            starts[is_candidate].tolist(), lengths[is_candidate].tolist()
        ):
            text_idx = int(text_indices[start])
            matches = self._automaton.matches(tokens[start : start + count].tolist())
            for end, (state, match_length) in enumerate(
                matches, start - int(words.offsets[text_idx]) + 1
            ):
                for size, item_ids in self._windows[state]:
                    if size <= match_length:
                        yield text_idx, (end - size, end), match_length, item_ids


def _tokenize_normalized(texts: pa.Array) -> Words:
    return Texts.of(texts).lower().words(PUNCTUATION)


def _iter_benchmark_chunks(
    benchmark: DataFrame, chunk_bytes: int
) -> Iterator[list[tuple]]:
    """Yield benchmark items in size-bounded chunks. Always yields at least one chunk."""
    items = benchmark.select(F.col("item_id").cast("string"), text_bytes())
    chunk, size = [], 0
    for item_id, text in items.toLocalIterator():
        if chunk and size + len(text) > chunk_bytes:
            yield chunk
            chunk, size = [], 0
        chunk.append((item_id, bytes(text)))
        size += len(text) + 1
    yield chunk


def _scan(spark: SparkSession, index: Broadcast, prev_result: Column) -> Column:
    """Scan texts against one index and merge the matches with any results from earlier passes."""

    def scan_block(
        texts: pa.Array,
        prev_hits: pa.Array,
        prev_items: pa.Array,
        prev_longest: pa.Array,
    ):
        words = _tokenize_normalized(texts)
        spans = [
            [(hit["start"], hit["end"]) for hit in row or ()]
            for row in prev_hits.to_pylist()
        ]
        item_sets = [{frozenset(row or ())} for row in prev_items.to_pylist()]
        longest = prev_longest.fill_null(0).to_pylist()
        for text_idx, span, match_length, item_ids in index.value.occurrences(words):
            spans[text_idx].append(span)
            item_sets[text_idx].add(item_ids)
            longest[text_idx] = max(longest[text_idx], match_length)
        hits = list(map(merge_spans, spans))
        return (
            words.counts,
            [sum(end - start for start, end in hit_spans) for hit_spans in hits],
            longest,
            [sorted(frozenset().union(*id_sets)) for id_sets in item_sets],
            hits,
            [
                (
                    remove_word_spans(
                        texts[text_idx].as_py(), words.byte_spans(text_idx, hit_spans)
                    )
                    if hit_spans
                    else None
                )
                for text_idx, hit_spans in enumerate(hits)
            ],
        )

    prev_cols = (
        prev_result["hits"],
        prev_result["item_ids"],
        prev_result["longest_match"],
    )
    return apply_block_udf(
        spark, scan_block, _CONTAMINATION_SCHEMA, text_bytes(), *prev_cols
    )
