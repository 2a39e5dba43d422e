import random

import numpy as np
import pytest

from tallyhouse.llm import frames, near_duplicates, superminhash
from tallyhouse.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tallyhouse.llm.union_find import find_component_roots
from tests.llm import brute_force
from tests.llm.corpora import documents, apply_random_edits, generate_text
from tests.support import make_df, sort_rows, collect_sorted

COLUMNS = "doc_id", "n_shingles", "component_id", "kept"


def reference_signature(elements, size):
    """Compute a SuperMinHash signature with a full permutation per element (no early stopping)."""
    signature = [2**64 - 1] * size
    for element in elements:
        slots = list(range(size))
        for rank in range(size):
            (swap_index,), (value,) = superminhash._draw_permutation_step(
                np.array([element]), rank, size
            )
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            signature[slots[rank]] = min(signature[slots[rank]], int(value))
    return signature


def test_early_stopping_does_not_change_signatures():
    counts = np.array([1, 0, 2, 7, 150])
    elements = np.random.default_rng(0).integers(
        2**64, size=counts.sum(), dtype=np.uint64
    )
    expected = [
        reference_signature(part, 16)
        for part in np.split(elements, counts.cumsum()[:-1])
    ]
    assert superminhash.compute_signatures(elements, counts, 16).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(0).integers(2**64, size=(2000, 60), dtype=np.uint64)
    left_signatures, right_signatures = (
        superminhash.compute_signatures(part.ravel(), np.full(2000, 45))
        for part in (unions[:, :45], unions[:, 15:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.6 * 0.5 * 0.5 / superminhash.SIGNATURE_SIZE


def test_edge_case_groups_match_brute_force(awkward, awkward_rows):
    expected = brute_force.near_duplicates(awkward_rows, 3, 85)
    assert collect_sorted(group_near_duplicates(awkward, 3, 85), *COLUMNS) == sort_rows(
        expected
    )


def test_finds_all_near_duplicates_in_skewed_buckets(spark, many_tasks, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_KEYS", 0)
    monkeypatch.setattr(near_duplicates, "_FIRST_PIVOTS", 3)
    rng = random.Random(3)
    texts = [generate_text("root", 120)]
    while len(texts) < 200:
        texts.append(
            apply_random_edits(rng.choice(texts), len(texts), rng.randint(1, 5))
        )
    rng.shuffle(texts)
    # One pair is exactly at the Jaccard threshold (16/20 shingles), the other just below (15/19).
    at_threshold = generate_text("at", 24).split()
    below_threshold = generate_text("below", 23).split()
    texts += map(
        " ".join,
        [at_threshold, at_threshold[:20], below_threshold, below_threshold[:19]],
    )
    rows = list(enumerate(texts))
    expected = brute_force.near_duplicates(rows, 5, 80)
    assert [component_id for _, _, component_id, _ in expected[-4:]] == [
        200,
        200,
        202,
        203,
    ]
    assert (
        collect_sorted(group_near_duplicates(documents(spark, rows)), *COLUMNS)
        == expected
    )


def test_pivots_are_capped_for_large_components_and_include_all_singletons(spark):
    large_component = [
        (7, node, 0, 100, 150 if node == 321 else 100) for node in range(500)
    ]
    singletons = [(7, node, node, 100, 100) for node in range(500, 508)]
    schema = "shingle long, node long, root long, size long, reach long"
    pivots = collect_sorted(
        near_duplicates._select_pivots(
            make_df(spark, schema, large_component + singletons), 8
        )
    )
    assert pivots[8:] == singletons and large_component[321] in pivots[:8]


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    text = generate_text(1, 200)
    rows = [
        (2, text, "b"),
        (2, text, "a"),
        (3, apply_random_edits(text, 1, 1), "c"),
        (None, text, "d"),
    ]
    rows += [
        (4, None, "e"),
        (5, None, "f"),
        (5, None, "f"),
        (None, generate_text(2, 30), None),
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, "doc_id long, text string, kept string", rows)
    )
    assert collect_sorted(deduplicated_df) == [rows[7], rows[1], rows[4], rows[5]]


def test_merges_connected_components_across_partitions(spark):
    edges = make_df(
        spark, "a long, b long", [(node, node + 1) for node in range(40) if node != 19]
    )
    expected = [
        (node, node // 20 * 20 if node < 40 else 20)
        for node in range(1, 41)
        if node != 20
    ]
    assert collect_sorted(find_component_roots(edges, links_per_task=15)) == expected
