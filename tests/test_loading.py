import datetime

import pytest

from tallyhouse.operators import dimensions, integrity
from tallyhouse.operators.cleaning import clean_sales
from tallyhouse.plans import loading
from tallyhouse.schemas import STAR_TABLES
from tallyhouse.star import LABELLED_SALE_COLUMNS
from tallyhouse.warehouse import deliveries, loader
from tallyhouse.warehouse.store import Transaction, Warehouse
from tests.support import make_df, collect_sorted, collect_tuples

RAW_SCHEMA = (
    "row_id long, batch_no int, invoice_id string, issue_date string, customer_id string,"
    " customer_name string, item_description string, total string, status string"
)
JANUARY_ROWS = [
    (1, 1, "R-2", "2026-01-02", "K1", "Later Name", "Rope", "20", "pending"),
    (2, 1, "R-10", "2026-01-03", "K1", "First Name", "Nail", "100", "paid"),
    (3, 1, None, "never", "K2", "Other", None, "5", "paid"),
]
FEBRUARY_ROWS = [
    (4, 2, "R-2", "2026-01-02", "K1", "Renamed", "Rope", "20", "paid"),
    (5, 2, "R-11", "2026-02-01", "K3", "Third", "Glue", "7", "pending"),
]


@pytest.fixture
def load(spark, warehouse):
    def run(rows, load_fn=loader.load_sales, **options):
        with warehouse.change() as txn:
            return load_fn(
                txn, clean_sales(make_df(spark, RAW_SCHEMA, rows)), **options
            )

    return run


def counts(warehouse):
    return dict(collect_tuples(integrity.row_counts(warehouse.star())))


def test_incremental_load_continues_surrogate_keys_and_preserves_names(warehouse, load):
    load(JANUARY_ROWS)
    load(FEBRUARY_ROWS)
    columns = ["sale_id", "invoice_id", "customer_name", "product_id", "date_id"]
    assert collect_sorted(warehouse.star().flatten(), *columns) == [
        (1, "R-10", "first name", 1, 20260103),
        (2, "R-2", "first name", 2, 20260102),
        (3, None, "other", None, None),
        (4, "R-11", "third", 4, 20260201),
        (5, "R-2", "first name", 2, 20260102),
    ]
    products = collect_sorted(
        warehouse.read("dim_product"), "product_id", "item_description"
    )
    assert (3, "unknown") in products


def test_load_uses_one_timestamp_across_tables(warehouse, load):
    def collect_timestamps():
        tables = ("dim_customer", "dim_product", "fact_sales")
        return {
            ts
            for table in tables
            for (ts,) in collect_tuples(warehouse.read(table), "created_at")
        }

    load(JANUARY_ROWS)
    (first_ts,) = collect_timestamps()
    (second_ts,) = {ts for (ts,) in collect_tuples(load(FEBRUARY_ROWS), "created_at")}
    assert first_ts < second_ts and collect_timestamps() == {first_ts, second_ts}


def test_reload_duplicates_facts_unless_skip_loaded_is_set(warehouse, load):
    load(JANUARY_ROWS)
    initial_counts = counts(warehouse)
    load(JANUARY_ROWS)
    assert counts(warehouse) == initial_counts | {"fact_sales": 6}
    assert collect_sorted(
        load(JANUARY_ROWS, skip_loaded=True), "sale_id", "invoice_id"
    ) == [(7, None)]


def test_skip_loaded_materializes_sales_once(load, written):
    load(FEBRUARY_ROWS)
    written.clear()
    appended_df = load(JANUARY_ROWS, skip_loaded=True)
    assert collect_sorted(appended_df, "sale_id", "invoice_id") == [
        (3, "R-10"),
        (4, None),
    ]
    assert written["issue_date"] == len(JANUARY_ROWS)


def test_upsert_preserves_key_timestamp_and_lineage_of_updated_fact(warehouse, load):
    preserved_columns = ["sale_id", "created_at", "batch_no"]
    initial_rows = collect_sorted(
        load(JANUARY_ROWS, lineage=["batch_no"]), *preserved_columns
    )
    inserted_df, updated_df = load(FEBRUARY_ROWS, loader.upsert_sales)
    assert collect_sorted(inserted_df, "sale_id", "invoice_id") == [(4, "R-11")]
    assert collect_sorted(updated_df, "sale_id", "status") == [(2, "paid")]
    assert (
        collect_sorted(warehouse.read("fact_sales"), *preserved_columns)[:3]
        == initial_rows
    )
    assert all(df.isEmpty() for df in load(FEBRUARY_ROWS, loader.upsert_sales))


def test_upsert_materializes_sales_once(load, written):
    load(JANUARY_ROWS)
    written.clear()
    load(FEBRUARY_ROWS, loader.upsert_sales)
    assert written["issue_date"] == len(FEBRUARY_ROWS)


def test_upsert_does_not_scan_facts_for_max_key(spark, odd_dir, monkeypatch, capsys):
    original_highest = dimensions.highest
    scanned_keys = []

    def spy_highest(table, key):
        scanned_keys.append(key)
        return original_highest(table, key)

    monkeypatch.setattr(dimensions, "highest", spy_highest)
    loading.upsert_facts(spark, odd_dir).explain()
    assert "sale_id" not in scanned_keys and "Subquery" not in capsys.readouterr().out


def test_keys_stay_consecutive_across_edge_case_upserts_and_loads(warehouse, load):
    load([*JANUARY_ROWS, *JANUARY_ROWS], loader.upsert_sales)
    load(JANUARY_ROWS)
    assert collect_sorted(load([(6,)]), "sale_id") == [(7,)]
    assert all(df.isEmpty() for df in load([], loader.upsert_sales))
    inserted_df, updated_df = load([*FEBRUARY_ROWS, (6,)], loader.upsert_sales)
    assert collect_sorted(inserted_df, "sale_id", "invoice_id") == [
        (8, "R-11"),
        (9, None),
    ]
    assert collect_sorted(updated_df, "sale_id", "status") == [(2, "paid"), (5, "paid")]
    assert collect_sorted(warehouse.read("fact_sales"), "sale_id") == list(
        zip(range(1, 10))
    )


def test_load_rolls_back_when_fact_write_fails(warehouse, load, monkeypatch):
    load(JANUARY_ROWS)
    initial_counts = counts(warehouse)
    original_append = Transaction.append

    def append_and_fail(txn, name, rows):
        appended_df = original_append(txn, name, rows)
        if name == "fact_sales":
            raise OSError("disk full")
        return appended_df

    monkeypatch.setattr(Transaction, "append", append_and_fail)
    with pytest.raises(OSError, match="disk full"):
        load(FEBRUARY_ROWS)
    assert counts(warehouse) == initial_counts


@pytest.mark.parametrize(("stop_in", "visible_facts"), [(1, 0), (2, 3)])
def test_resumed_load_matches_separate_batch_loads(
    spark, warehouse, load, tmp_path, stop_in, visible_facts
):
    raw_df = make_df(spark, RAW_SCHEMA, FEBRUARY_ROWS + JANUARY_ROWS)
    stopped = Warehouse(spark, f"{tmp_path}/stopped")
    with pytest.raises(deliveries.LoadStopped):
        deliveries.load_deliveries(
            stopped, raw_df, should_stop=lambda batch_no: batch_no == stop_in
        )
    assert stopped.read("fact_sales").count() == visible_facts

    restarted = Warehouse(spark, stopped.root)
    assert deliveries.load_deliveries(restarted, raw_df) == list(range(stop_in, 3))
    assert deliveries.load_deliveries(restarted, raw_df) == []
    load(JANUARY_ROWS)
    load(FEBRUARY_ROWS)
    expected = collect_sorted(warehouse.star().flatten(), *LABELLED_SALE_COLUMNS)
    assert (
        collect_sorted(restarted.star().flatten(), *LABELLED_SALE_COLUMNS) == expected
    )
    assert counts(restarted) == counts(warehouse)


def test_strict_load_satisfies_key_and_length_constraints(
    spark, odd_dir, tmp_path, warehouse
):
    loading.load_strict_quarantine(spark, odd_dir, output=str(tmp_path))
    star = warehouse.star()
    assert integrity.find_orphan_keys(star).isEmpty()
    assert (
        integrity.rule_violations(star)
        .filter("violations > 0 AND rule <> 'range'")
        .isEmpty()
    )
    assert {"remarks", "reasons"} <= set(
        warehouse.read(loader.QUARANTINE_TABLE).columns
    )


def test_extend_calendar_inserts_only_missing_dates(warehouse):
    first = datetime.date(2024, 2, 27)
    last = datetime.date(2024, 3, 1)
    with warehouse.change() as txn:
        loader.create_star_tables(txn)
        inserted_counts = [
            loader.extend_calendar(txn, start, end).count()
            for start, end in [
                (last, first),
                (first, first),
                (first, last),
                (first, last),
            ]
        ]
    assert inserted_counts == [0, 1, 3, 0]
    assert warehouse.read("dim_date").columns == STAR_TABLES["dim_date"].names
