import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import pieces
from tallyhouse.llm.arrays import mix64
from tallyhouse.llm.byte_dedup import ByteWindows, remove_repeated_bytes
from tallyhouse.llm.recompression import compute_window_anchors
from tallyhouse.llm.suffix_array import build_suffix_arrays
from tallyhouse.llm.texts import Texts
from tallyhouse.llm.word_dedup import drop_repeated_passages, remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import documents
from tests.support import sort_rows, collect_sorted, collect_tuples


def test_suffix_arrays_equal_sorted_suffixes():
    rng = random.Random(0)
    for _ in range(300):
        alphabet = b"\0ab\xff"[: rng.randint(1, 4)]
        lengths = rng.choices(range(40), k=rng.randint(0, 6))
        strings = [bytes(rng.choices(alphabet, k=length)) for length in lengths]
        texts = Texts.of(pa.array(strings, pa.binary()))
        expected = [
            offset + start
            for string, offset in zip(strings, texts.offsets)
            for _, start in sorted(
                (string[start:], start) for start in range(len(string))
            )
        ]
        assert build_suffix_arrays(texts).tolist() == expected


@pytest.mark.parametrize("width", [1, 7, 30, 100])
def test_byte_chunks_cover_each_window_once_with_consistent_anchors(
    awkward_rows, width
):
    texts = Texts.of(pa.array([brute_force.utf8(text) for _, text in awkward_rows]))
    chunks = ByteWindows(width).pieces(texts)
    anchor_by_window = {}
    starts = []
    for anchor, begin, end in zip(
        chunks.anchors.tolist(), chunks.starts.tolist(), chunks.ends.tolist()
    ):
        for start in range(begin, end - width + 1):
            assert (
                anchor_by_window.setdefault(texts.data[start : start + width], anchor)
                == anchor
            )
            starts.append(start)
    bounds = zip(texts.offsets, texts.offsets[1:])
    assert starts == [
        start for begin, end in bounds for start in range(begin, end - width + 1)
    ]
    assert (chunks.ends - chunks.starts).max() < 256 + 2 * width


@pytest.mark.parametrize("width", [1, 8, 13, 50])
@pytest.mark.parametrize("alphabet", [2, 5, 1000])
def test_equal_word_windows_get_equal_anchors_in_any_context(width, alphabet):
    rng = random.Random(width)
    tokens = rng.choices(range(alphabet), k=200)
    for _ in range(60):
        start = rng.randrange(len(tokens))
        tokens += tokens[start : start + rng.randint(1, 120)] + [
            tokens[start]
        ] * rng.randint(0, 9)
    windows = brute_force.windows(tokens, width)
    anchors = compute_window_anchors(
        mix64(np.array(tokens)), np.arange(len(windows)), width
    )
    assert len(set(zip(windows, anchors.tolist()))) == len(set(windows)) < len(windows)


def test_distinct_anchors_are_far_fewer_than_windows():
    anchors = compute_window_anchors(mix64(np.arange(20_000)), np.arange(19_000), 50)
    assert len(set(anchors.tolist())) < 19_000 / 8


@pytest.mark.parametrize("width", [12, 100])
def test_byte_dedup_matches_brute_force(
    awkward, awkward_rows, many_tasks, monkeypatch, width
):
    monkeypatch.setattr(pieces, "_BUCKET_BYTES", 20_000)
    result_df = remove_repeated_bytes(awkward, width).withColumn(
        "n_spans", F.size("removed_spans")
    )
    actual = collect_sorted(
        result_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"
    )
    assert actual == sort_rows(brute_force.repeated_bytes(awkward_rows, width))


@pytest.mark.parametrize("width", [2, 13, 50])
def test_word_dedup_matches_brute_force(awkward, awkward_rows, many_tasks, width):
    result_df = remove_repeated_passages(awkward, width)
    rows = collect_tuples(result_df, "doc_id", "n_words", "n_removed", "kept_text")
    actual = [(*counts, brute_force.utf8(text).split()) for *counts, text in rows]
    assert sort_rows(actual) == sort_rows(
        brute_force.repeated_passages(awkward_rows, width)
    )


def test_passage_dedup_preserves_text_layout(spark):
    rows = [
        (1, "a b c a b c"),
        (2, "Top\n\na  b\tc\nend"),
        (3, "b c a"),
        (4, None),
        (5, "A b c"),
    ]
    deduplicated_df = drop_repeated_passages(documents(spark, rows), window_words=3)
    assert collect_sorted(deduplicated_df) == [
        rows[0],
        (2, "Top\n\nend"),
        rows[3],
        rows[4],
    ]
