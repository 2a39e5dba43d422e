import datetime
import itertools
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyhouse.operators import integrity
from tallyhouse.plans import maintenance as jobs
from tallyhouse.schemas import FACT_SALES, SHORT_DIM_DATE
from tallyhouse.sources.tables import read_star
from tallyhouse.warehouse import maintenance
from tallyhouse.warehouse.store import Transaction
from tallyhouse.warehouse.summaries import refresh_monthly_summary
from tests.support import make_df, sort_rows, collect_sorted, collect_tuples


@pytest.fixture
def stored(spark, odd_dir):
    return read_star(spark, odd_dir)


def collect_orphan_keys(star):
    return set(
        collect_tuples(
            integrity.find_orphan_keys(star).filter("key_column <> 'date_id'")
        )
    )


def keys(star):
    customer_keys = {
        ("customer", key) for (key,) in collect_tuples(star.dim_customer, "customer_id")
    }
    return customer_keys | {
        ("product", str(key))
        for (key,) in collect_tuples(star.dim_product, "product_id")
    }


def test_restrict_delete_removes_only_keys_reported_as_deleted(
    spark, odd_dir, tmp_path, warehouse, stored
):
    report_df = jobs.restrict_delete(spark, odd_dir, output=str(tmp_path))
    deleted_keys = set(
        collect_tuples(
            report_df.filter("outcome = 'deleted'"), "dimension", "key_value"
        )
    )
    assert deleted_keys and keys(warehouse.star()) == keys(stored) - deleted_keys
    assert collect_orphan_keys(warehouse.star()) == collect_orphan_keys(stored)


def test_cascade_key_update_preserves_uniqueness_and_referential_integrity(
    spark, odd_dir, tmp_path, warehouse, stored
):
    facts_df = jobs.cascade_key_update(spark, odd_dir, output=str(tmp_path))
    assert not facts_df.filter("was_changed").isEmpty()
    assert len(keys(warehouse.star())) == len(keys(stored))
    assert collect_orphan_keys(warehouse.star()) <= collect_orphan_keys(stored)
    reasons_df = (
        warehouse.read(maintenance.REFUSED_REKEYS_TABLE).select("refusal").distinct()
    )
    assert collect_sorted(reasons_df) == [
        ("new_key_taken",),
        ("new_key_wanted_twice",),
        ("unknown_key",),
    ]


def test_deduplication_is_idempotent(warehouse, stored):
    with warehouse.change() as txn:
        txn.replace_all(stored.tables())
    for deduplicate, changed_filter in [
        (maintenance.merge_duplicate_products, "merged_ids + moved_facts > 0"),
        (maintenance.remove_doubled_facts, "copies_removed > 0"),
    ]:
        assert not deduplicate(warehouse).filter(changed_filter).isEmpty()
        assert deduplicate(warehouse).filter(changed_filter).isEmpty()
    assert collect_orphan_keys(warehouse.star()) <= collect_orphan_keys(stored)


@pytest.fixture
def fragmented(warehouse, stored):
    with warehouse.change() as txn:
        txn.append("fact_sales", stored.fact_sales.repartition(12))
    return warehouse


def test_compaction_writes_fewer_files_clustered_by_date(fragmented, stored):
    target_bytes = fragmented.snapshot().size("fact_sales") // 3 + 1
    facts_df = maintenance.compact_facts(fragmented, target_file_bytes=target_bytes)
    assert collect_sorted(facts_df) == collect_sorted(stored.fact_sales)
    paths = sorted(facts_df.inputFiles())
    files = [pq.read_table(path, columns=["date_id", "status"]) for path in paths]
    sort_keys = [
        tuple(row.values()) for row in itertools.chain(*(f.to_pylist() for f in files))
    ]
    assert len(files) == 3 and sort_keys == sort_rows(sort_keys)


def test_compaction_aborts_on_data_mismatch(fragmented, monkeypatch):
    original_replace = Transaction.replace
    monkeypatch.setattr(
        Transaction,
        "replace",
        lambda txn, name, rows: original_replace(txn, name, rows.fillna(0, "qty")),
    )
    with pytest.raises(RuntimeError, match="differ"):
        maintenance.compact_facts(fragmented)
    assert len(fragmented.read("fact_sales").inputFiles()) == 12


def test_summary_refresh_is_incremental_and_idempotent(spark, warehouse):
    january = datetime.date(2025, 1, 1)
    march = datetime.date(2025, 3, 1)
    dates_df = make_df(spark, SHORT_DIM_DATE, [(1, january), (3, march)])

    facts = []

    def refresh(*new_facts, cutoff=None):
        for date_id, load_day in new_facts:
            created_at = load_day and datetime.datetime(2025, 4, load_day)
            fact = {"date_id": date_id, "total": Decimal(10), "created_at": created_at}
            facts.append({"sale_id": len(facts)} | fact)
        summary_df = refresh_monthly_summary(
            warehouse, make_df(spark, FACT_SALES, facts), dates_df, cutoff
        )
        return collect_sorted(summary_df, "month_start", "revenue", "new_sales")

    initial_summary = refresh(
        (1, 2), (1, None), (3, 1), cutoff=datetime.datetime(2025, 4, 2)
    )
    assert initial_summary == [(january, 10, 0), (march, 10, 0)]
    assert refresh() == refresh() == [(january, 20, 1), (march, 10, 0)]
    assert refresh((3, 3)) == [(january, 20, 0), (march, 20, 1)]
    null_tied_and_late_facts = (3, None), (3, 3), (3, 1)
    assert (
        refresh(*null_tied_and_late_facts)
        == refresh()
        == [(january, 20, 0), (march, 50, 3)]
    )


def test_restrict_delete_and_cascade_update_apply_to_date_keys(spark, warehouse):
    with warehouse.change() as txn:
        txn.append("dim_date", make_df(spark, SHORT_DIM_DATE, [(1,), (2,)]))
        txn.append(
            "fact_sales", make_df(spark, FACT_SALES, [{"sale_id": 1, "date_id": 1}])
        )
    requests = [(1, "delete", 1), (2, "delete", 2), (3, "rekey", 1, 7)]
    schema = "edit_id long, edit_kind string, date_id long, new_date_id long"
    edits = {"date_id": make_df(spark, schema, requests)}
    report_df = maintenance.delete_unreferenced_rows(warehouse, edits)
    assert collect_sorted(report_df) == [
        ("date", "1", 1, "refused"),
        ("date", "2", 0, "deleted"),
    ]
    maintenance.rekey(warehouse, edits)
    for table in ("dim_date", "fact_sales"):
        assert collect_tuples(warehouse.read(table), "date_id") == [(7,)]


def test_inferred_members_resolve_orphans_and_are_not_merged(
    spark, odd_dir, tmp_path, warehouse
):
    jobs.adopt_orphan_facts(spark, odd_dir, output=str(tmp_path))
    assert integrity.find_orphan_keys(warehouse.star()).isEmpty()
    products_df = maintenance.merge_duplicate_products(warehouse)
    assert (1000, "unknown 1000") in collect_tuples(
        products_df, "product_id", "item_description"
    )
