import random

import pytest

from tallyhouse.llm.decontamination import (
    INDEX_BYTES,
    decontaminate,
    find_contamination,
)
from tallyhouse.llm.suffix_automaton import SuffixAutomaton
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text
from tests.support import make_df, sort_rows, collect_sorted

ITEMS_SCHEMA = "item_id long, text string"
COLUMNS = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"


def test_automaton_tracks_the_longest_match():
    rng = random.Random(0)
    for _ in range(300):
        *patterns, text = (
            bytes(rng.choices(b"abc", k=rng.randint(0, 15))) for _ in range(4)
        )
        expected = [
            max(
                size
                for size in range(end + 1)
                if any(text[end - size : end] in p for p in patterns)
            )
            for end in range(1, len(text) + 1)
        ]
        assert [
            length for _, length in SuffixAutomaton(patterns).matches(text)
        ] == expected


@pytest.mark.parametrize("index_bytes", [INDEX_BYTES, 700])
def test_edge_cases_match_brute_force(spark, awkward, awkward_rows, index_bytes):
    passage = generate_text("passage", 70)
    items = [
        (10, passage),
        (9, passage.replace(" ", ", ")),
        (9, generate_text("base", 20)),
        (1, "One!"),
    ]
    items += [(2, "ab cd"), (2, "ab cd"), (3, None), (4, "?!"), (None, "x y z " * 5)]
    result = find_contamination(
        awkward, make_df(spark, ITEMS_SCHEMA, items), index_bytes=index_bytes
    )
    assert collect_sorted(result, *COLUMNS) == sort_rows(
        brute_force.contamination(awkward_rows, items, 13)
    )


def test_overlapping_windows_of_all_sizes(spark):
    rng = random.Random(1)
    items = [
        (item_id, " ".join(rng.choices("abc", k=rng.randint(3, 9))))
        for item_id in range(15)
    ]
    docs = [
        (doc_id, " ".join(rng.choices("abcd", k=rng.randint(0, 70))))
        for doc_id in range(200)
    ]
    result = find_contamination(
        documents(spark, docs), make_df(spark, ITEMS_SCHEMA, items), window_words=5
    )
    assert collect_sorted(result, *COLUMNS) == brute_force.contamination(docs, items, 5)


def test_drops_contaminated_documents_and_strips_matches_below_threshold(spark):
    item = generate_text("item", 20)
    prefix = generate_text(1, 266)
    excerpt = " ".join(item.split()[2:16])
    docs = documents(
        spark, [(1, f"{prefix} {excerpt}"), (2, f"{prefix} {excerpt} End."), (3, None)]
    )
    benchmark = make_df(spark, ITEMS_SCHEMA, [(1, item)])
    assert collect_sorted(decontaminate(docs, benchmark)) == [
        (2, f"{prefix} End."),
        (3, None),
    ]
    result = find_contamination(docs, benchmark)
    assert collect_sorted(result, "doc_id", "n_words", "longest_match") == [
        (1, 280, 14),
        (2, 281, 14),
        (3, 0, 0),
    ]


def test_empty_benchmark_leaves_documents_unchanged(spark, awkward, awkward_rows):
    assert collect_sorted(
        decontaminate(awkward, make_df(spark, ITEMS_SCHEMA, []))
    ) == sort_rows(awkward_rows)
