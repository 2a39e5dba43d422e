import json
import random
import re
from contextlib import suppress
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse import workspace
from tallyhouse.session import settings
from tallyhouse.sources.filesystem import Folder
from tallyhouse.warehouse import key_ranges
from tallyhouse.warehouse.store import Warehouse
from tests.support import make_df, collect_sorted


def stock(spark, *rows):
    return make_df(spark, "item string, units int", rows)


def test_writes_are_visible_to_readers_only_after_commit(spark, warehouse):
    with warehouse.change() as txn:
        txn.append("stock", stock(spark, ("a", 1)))
        assert collect_sorted(txn.read("stock")) == [("a", 1)]
        assert not warehouse.snapshot().has("stock")
    assert collect_sorted(Warehouse(spark, warehouse.root).read("stock")) == [("a", 1)]


def test_failed_transaction_leaves_all_tables_unchanged(spark, warehouse):
    with warehouse.change() as txn:
        txn.replace_all(
            {"north": stock(spark, ("a", 1)), "south": stock(spark, ("b", 2))}
        )
    with pytest.raises(PySparkException), warehouse.change() as txn:
        txn.replace("north", stock(spark))
        txn.append(
            "south", txn.read("south").withColumn("units", F.raise_error("broken"))
        )
    assert collect_sorted(warehouse.read("north").union(warehouse.read("south"))) == [
        ("a", 1),
        ("b", 2),
    ]


def test_reader_keeps_its_snapshot_during_overwrite(spark, warehouse):
    with warehouse.change() as txn:
        txn.append("stock", stock(spark, ("a", 1)))
    before_df = warehouse.read("stock")
    with warehouse.change() as txn:
        written_df = txn.replace(
            "stock", before_df.selectExpr("item", "2L AS units", "true AS flag")
        )
    assert collect_sorted(before_df) == [("a", 1)]
    assert collect_sorted(written_df) == [("a", 2, True)]
    assert collect_sorted(warehouse.read("stock")) == [("a", 2)]
    (unused_folder,) = warehouse.unused_folders()
    assert all(unused_folder in path for path in before_df.inputFiles())


def test_conflicting_concurrent_commit_is_rejected(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.change() as slow_txn:
        slow_txn.marks["writer"] = "slow"
        with Warehouse(spark, warehouse.root).change() as quick_txn:
            quick_txn.marks["writer"] = "quick"
    assert warehouse.snapshot().marks == {"writer": "quick"}


def test_upserts_match_dict_semantics(spark, warehouse, monkeypatch):
    monkeypatch.setattr(key_ranges, "FILE_ROWS", 2)
    rng, expected = random.Random(8), {}
    for _ in range(8):
        updates = {
            item: rng.choice([0, 1, 2, None]) for item in rng.sample("abcdef", 3)
        }
        expected = {
            item: units for item, units in (expected | updates).items() if units != 0
        }
        with warehouse.change() as txn:
            txn.upsert(
                "stock", stock(spark, *updates.items()), "item", F.col("units") == 0
            )
        assert collect_sorted(warehouse.read("stock")) == sorted(expected.items())


def test_upsert_rewrites_only_affected_files_and_needs_no_merge_on_read(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(key_ranges, "FILE_ROWS", 10)
    warehouse = Warehouse(spark, f"{tmp_path}/a b+c")
    with warehouse.change() as txn:
        txn.upsert("stock", stock(spark, *((f"{n:03}", 1) for n in range(100))), "item")
    files_before = set(warehouse.read("stock").inputFiles())
    with pytest.raises(OSError), warehouse.change() as txn:
        txn.upsert("stock", stock(spark, ("050", 7)), "item")
        raise OSError("power cut")
    with warehouse.change() as txn:
        txn.upsert("stock", stock(spark, ("015", 2), ("085", 2)), "item")

    after_df = warehouse.read("stock")
    assert len(files_before) == len(after_df.inputFiles()) == 10
    assert len(files_before & set(after_df.inputFiles())) == 8
    assert (
        collect_sorted(after_df.filter("units > 1")) == [("015", 2), ("085", 2)]
        and after_df.count() == 100
    )
    after_df.explain()
    assert not re.search("Exchange|Join", capsys.readouterr().out)


@pytest.mark.parametrize("kind", ["long", "string"])
def test_new_min_key_does_not_prune_full_first_file_with_matching_key(
    spark, warehouse, monkeypatch, kind
):
    def make_batch(items, units):
        df = stock(spark, *((str(item), units) for item in items))
        return df.withColumn("item", F.col("item").cast(kind))

    monkeypatch.setattr(key_ranges, "FILE_ROWS", 10)
    with warehouse.change() as txn:
        txn.upsert("stock", make_batch(range(20, 40), 1), "item")
    updates_df = make_batch([10, 25], 2)
    pruned_df = warehouse.snapshot().read_near("stock", updates_df, "item")
    with warehouse.change() as txn:
        txn.upsert("stock", updates_df, "item")

    unchanged_df = make_batch(set(range(20, 40)) - {25}, 1)
    assert collect_sorted(warehouse.read("stock")) == collect_sorted(
        unchanged_df.union(updates_df)
    )
    assert collect_sorted(pruned_df) == collect_sorted(make_batch(range(20, 30), 1))


@pytest.mark.parametrize(("rows", "expected"), [(4, ["first"]), (5, [])])
def test_new_min_key_selects_first_file_only_if_under_half_full(
    spark, monkeypatch, rows, expected
):
    monkeypatch.setattr(key_ranges, "FILE_ROWS", 10)
    files = [
        key_ranges.FileKeyRange(20, 29, rows, "first"),
        key_ranges.FileKeyRange(30, 39, 2, "last"),
    ]
    assert [
        file.path
        for file in key_ranges.prune_files_by_keys(files, spark.range(1), "id")
    ] == expected


def test_manifest_does_not_grow_with_small_commits(spark, warehouse):
    def add_item(item, should_fail=False):
        with suppress(OSError), warehouse.change() as txn:
            txn.append("log", stock(spark, (item, 1)))
            txn.upsert("stock", stock(spark, (item, 1)), "item")
            if should_fail:
                raise OSError("power cut")
        return len(json.dumps(warehouse.snapshot().listing))

    assert add_item("a") == add_item("b") == add_item("c")
    add_item("lost", should_fail=True)
    add_item("d")
    expected = [(item, 1) for item in "abcd"]
    assert (
        collect_sorted(warehouse.read("log"))
        == collect_sorted(warehouse.read("stock"))
        == expected
    )


def test_release_deletes_materialized_files(spark):
    table = workspace.materialize(stock(spark, ("a", 1)), "stock")
    file = Folder(spark, table.inputFiles()[0])
    workspace.release(table)
    assert not file.exists()


def test_scratch_scope_deletes_only_folders_created_inside_it(spark):
    def create_folder():
        return Folder(spark, workspace.create_scratch_folder(spark, "test"))

    outer_folder = create_folder()
    with workspace.scratch_scope():
        inner_folders = [
            create_folder(),
            *workspace.run_concurrently(spark, create_folder),
        ]
        assert all(folder.exists() for folder in inner_folders)
    assert outer_folder.exists() and not any(
        folder.exists() for folder in inner_folders
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_confs), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        table = workspace.materialize(stock(spark, ("a", 1)), "stock")
    assert all(str(tmp_path) in path for path in table.inputFiles())
    assert collect_sorted(table) == [("a", 1)]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
