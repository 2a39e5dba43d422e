"""Balance shards by byte size using a fixed number of virtual slots.

A document's slot is derived from its content hash and is independent of the shard count. Only a
small slot-to-shard map depends on that count. Rebalancing updates the map and stores it as a new
version, so little data moves and every earlier layout can be reproduced.
"""

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import doc_rank, stage_to_parquet, text_bytes
from tallyhouse.operators.ordering import number_rows
from tallyhouse.sources.filesystem import Folder
from tallyhouse.workspace import release

VIRTUAL_SLOTS = 4096
# Fraction by which a shard may exceed its target size before it is rebalanced.
TOLERANCE = 0.02


@dataclass(frozen=True)
class SlotMap:
    """Mapping from virtual slots to shards.

    Identical texts hash to the same slot, and therefore the same shard. A slot large enough to
    overload its shard, such as one with many duplicates, is listed in ``scattered``: its documents
    are salted by ID to spread them across all slots.
    """

    version: int
    n_shards: int
    shards: tuple[int, ...]
    scattered: tuple[int, ...] = ()

    def rebalanced(self, slot_bytes: Sequence[int], n_shards: int) -> "SlotMap":
        """Return a copy balanced across ``n_shards`` with minimal data movement.

        Slots from overloaded or removed shards are reassigned to the least-loaded shard, largest
        first. The version is unchanged.
        """
        target_bytes = sum(slot_bytes) / n_shards
        loads = replace(self, n_shards=n_shards).loads(slot_bytes)
        is_overloaded = [
            load > target_bytes * (1 + TOLERANCE * (n_shards == self.n_shards))
            for load in loads
        ]
        shards, slots_to_move = list(self.shards), []
        for slot in sorted(range(len(shards)), key=lambda slot: -slot_bytes[slot]):
            shard, size = shards[slot], slot_bytes[slot]
            if shard not in range(n_shards):
                shards[slot] = slot % n_shards
                slots_to_move += [slot] if size else []
            elif is_overloaded[shard] and 0 < size <= loads[shard] - target_bytes:
                loads[shard] -= size
                slots_to_move.append(slot)

        load_heap = sorted((load, shard) for shard, load in enumerate(loads))
        for slot in slots_to_move:
            load, shards[slot] = load_heap[0]
            heapq.heapreplace(load_heap, (load + slot_bytes[slot], shards[slot]))
        return replace(self, n_shards=n_shards, shards=tuple(shards))

    def loads(self, slot_bytes: Sequence[int]) -> list[int]:
        """Return the total bytes assigned to each shard."""
        loads = [0] * self.n_shards
        for shard, size in zip(self.shards, slot_bytes):
            if shard in range(self.n_shards):
                loads[shard] += size
        return loads

    def oversized_slots(self, slot_bytes: Sequence[int]) -> set[int]:
        """Return the large slots in overloaded shards, excluding those already salted."""
        tolerance_bytes = TOLERANCE * sum(slot_bytes) / self.n_shards
        loads = self.loads(slot_bytes)
        max_load = sum(loads) / self.n_shards + tolerance_bytes
        slots = enumerate(zip(self.shards, slot_bytes))
        oversized = {
            slot
            for slot, (shard, size) in slots
            if loads[shard] > max_load and size > tolerance_bytes
        }
        return oversized - set(self.scattered)

    def slot_of(self, content_hash: Column, rank: Column) -> Column:
        base_slot = F.pmod(content_hash, F.lit(len(self.shards)))
        salted_slot = F.pmod(F.xxhash64(content_hash, rank), F.lit(len(self.shards)))
        return F.when(
            F.array_contains(_long_array_literal(self.scattered), base_slot),
            salted_slot,
        ).otherwise(base_slot)


class SlotMapStore:
    """Versioned slot map storage, with one immutable JSON file per version in a directory."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._folder = Folder(spark, location)

    def versions(self) -> list[int]:
        filenames = self._folder.names()
        return [
            int(name.removesuffix(".json"))
            for name in filenames
            if name.endswith(".json")
        ]

    def load(self, version: int) -> SlotMap:
        data = json.loads(self._folder.read_text(f"{version:08}.json"))
        return SlotMap(
            version, data["n_shards"], (*data["shards"],), (*data["scattered"],)
        )

    def save(self, slot_map: SlotMap) -> None:
        self._folder.publish_text(
            f"{slot_map.version:08}.json", json.dumps(asdict(slot_map))
        )


def record_size() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus one separator."""
    return F.length(text_bytes()).cast("long") + 1


def plan_shards(
    docs_df: DataFrame, n_shards: int, store: SlotMapStore, n_slots: int = VIRTUAL_SLOTS
) -> SlotMap:
    """Rebalance the latest stored map for these documents, saving a new version if it changed.

    ``n_slots`` only applies when creating the first map. One total per slot is collected to the
    driver. Shard balance is limited by the largest document, including its duplicate rows.
    """
    versions = store.versions()
    latest_map = (
        store.load(versions[-1]) if versions else SlotMap(0, 0, (-1,) * n_slots)
    )
    if not 0 < n_shards <= len(latest_map.shards):
        raise ValueError(f"The number of shards must be 1 to {len(latest_map.shards)}")
    keys_df = docs_df.select(F.xxhash64(text_bytes()), doc_rank(), record_size())
    keys_df = stage_to_parquet(keys_df.toDF("content", "rank", "size"), "keys")

    candidate_map = latest_map
    while True:
        slot_col = candidate_map.slot_of(F.col("content"), F.col("rank"))
        totals = dict(keys_df.groupBy(slot_col).sum("size").collect())
        slot_bytes = [totals.get(slot, 0) for slot in range(len(candidate_map.shards))]
        balanced_map = candidate_map.rebalanced(slot_bytes, n_shards)
        if not (oversized := balanced_map.oversized_slots(slot_bytes)):
            break
        candidate_map = replace(
            candidate_map,
            scattered=tuple(sorted({*candidate_map.scattered, *oversized})),
        )
    release(keys_df)

    if balanced_map != latest_map:
        balanced_map = replace(balanced_map, version=latest_map.version + 1)
        store.save(balanced_map)
    return balanced_map


def assign_shards(docs_df: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add each document's ``size``, ``virtual_slot`` and ``shard``, without a shuffle."""
    slot_col = slot_map.slot_of(F.xxhash64(text_bytes()), doc_rank()).cast("int")
    shard_col = _long_array_literal(slot_map.shards)[F.col("virtual_slot")].cast("int")
    with_slots_df = docs_df.withColumns(
        {"size": record_size(), "virtual_slot": slot_col}
    )
    return with_slots_df.withColumn("shard", shard_col)


def number_within_shards(assigned_df: DataFrame) -> DataFrame:
    """Add ``position``, a zero-based row number within each shard, ordered by virtual slot and ID.

    Each shard is numbered by multiple tasks. Positions have no gaps, and ties get consecutive values.
    """
    sort_cols = ["shard", "virtual_slot", "rank", "size"]
    keyed_df = assigned_df.select(
        "shard", "virtual_slot", doc_rank(), "size", F.struct("*")
    )
    keyed_df = stage_to_parquet(keyed_df.toDF(*sort_cols, "row"), "assigned")
    numbered_df = number_rows(keyed_df, sort_cols, "number")
    release(keyed_df)
    shard_starts = dict(numbered_df.groupBy("shard").min("number").collect())
    offsets = _long_array_literal(
        [
            shard_starts.get(shard, 0)
            for shard in range(max(shard_starts, default=0) + 1)
        ]
    )
    row_with_position = F.col("row").withField(
        "position", F.col("number") - offsets[F.col("shard")]
    )
    return numbered_df.select(row_with_position.alias("row")).select("row.*")


def write_shards(docs_df: DataFrame, slot_map: SlotMap, output_dir: str) -> None:
    """Write the documents to a new directory as Parquet, partitioned by shard."""
    sharded_df = assign_shards(docs_df, slot_map).hint("rebalance", "shard")
    sharded_df.sortWithinPartitions("shard", "virtual_slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def _long_array_literal(values: Sequence[int]) -> Column:
    return F.from_json(F.lit(json.dumps(list(values))), "array<long>")
