from collections import Counter

import pytest

from tallyhouse.llm import sharding
from tallyhouse.llm.sharding import SlotMapStore, assign_shards, plan_shards
from tests.llm.brute_force import utf8
from tests.llm.corpora import documents, generate_text
from tests.support import sort_rows, collect_sorted, collect_tuples


@pytest.fixture
def store(spark, tmp_path):
    return SlotMapStore(spark, f"{tmp_path}/maps")


@pytest.fixture(scope="module")
def varied(spark):
    return documents(
        spark, [(n, generate_text(n // 2, 5 + n // 2 % 20)) for n in range(6000)]
    )


def shard_skew_ratio(assigned_df, n_shards: int) -> float:
    shard_sizes = dict(collect_tuples(assigned_df.groupBy("shard").sum("size")))
    assert sorted(shard_sizes) == list(range(n_shards))
    return max(shard_sizes.values()) / min(shard_sizes.values())


def test_shards_are_balanced_and_colocate_duplicates(varied, store):
    assigned_df = assign_shards(varied, plan_shards(varied, 16, store))
    assert shard_skew_ratio(assigned_df, 16) < 1.01
    assert len(set(collect_tuples(assigned_df, "text", "shard"))) == 3000


def test_oversized_duplicate_group_is_spread_across_shards(spark, varied, store):
    docs_df = varied.union(
        documents(spark, [(-n, generate_text("copy", 15)) for n in range(1, 3000)])
    )
    slot_map = plan_shards(docs_df, 16, store)
    assert len(slot_map.scattered) == 1
    assert shard_skew_ratio(assign_shards(docs_df, slot_map), 16) < 1.01


def test_rebalancing_minimizes_slot_movement_and_retains_versions(varied, store):
    initial_map = plan_shards(varied, 8, store)
    assert plan_shards(varied, 8, store) == initial_map
    expanded_map = plan_shards(varied, 9, store)
    assert {
        new for old, new in zip(initial_map.shards, expanded_map.shards) if old != new
    } == {8}
    assert shard_skew_ratio(assign_shards(varied, expanded_map), 9) < 1.03
    reduced_map = plan_shards(varied, 5, store)
    assert all(
        old == new
        for old, new in zip(expanded_map.shards, reduced_map.shards)
        if old < 5
    )
    assert shard_skew_ratio(assign_shards(varied, reduced_map), 5) < 1.01
    assert store.versions() == [1, 2, 3] and store.load(1) == initial_map


def test_edge_case_rows_get_contiguous_positions(
    awkward, awkward_rows, store, many_tasks
):
    assigned_df = assign_shards(awkward, plan_shards(awkward, 4, store))
    numbered_df = sharding.number_within_shards(assigned_df)
    sizes = [(doc_id, len(utf8(text)) + 1) for doc_id, text in awkward_rows]
    assert collect_sorted(numbered_df, "doc_id", "size") == sort_rows(sizes)
    positions = collect_sorted(numbered_df, "shard", "position")
    counts = sorted(Counter(shard for shard, _ in positions).items())
    assert positions == [
        (shard, position) for shard, count in counts for position in range(count)
    ]


def test_written_shards_contain_all_documents(spark, varied, store, tmp_path):
    slot_map = plan_shards(varied, 3, store)
    sharding.write_shards(varied, slot_map, f"{tmp_path}/shards")
    columns = "doc_id", "text", "shard"
    written_rows = collect_sorted(spark.read.parquet(f"{tmp_path}/shards"), *columns)
    assert written_rows == collect_sorted(assign_shards(varied, slot_map), *columns)


def test_rejects_more_shards_than_slots(varied, store):
    with pytest.raises(ValueError, match="1 to 8"):
        plan_shards(varied, 9, store, n_slots=8)
