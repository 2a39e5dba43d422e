"""Test jobs on small synthetic inputs against hand-computed results."""

import hashlib
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.plans import (
    analysis,
    audits,
    cleaning,
    csv_files,
    dimensions,
    integrity,
    loading,
    maintenance,
    metrics,
    profiling,
)
from tests import odd_tables
from tests.support import assert_same_rows, collect_sorted, collect_tuples

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, odd_tables.write(tmp_path, tables))


def make_raw_rows(columns: str, *rows) -> list[dict]:
    """Build raw rows with ``row_id`` starting at 1 and ``batch_no`` defaulting to 1."""
    records = (dict(zip(columns.split(), row, strict=True)) for row in rows)
    return [
        {"row_id": row_id, "batch_no": 1} | row for row_id, row in enumerate(records, 1)
    ]


def make_sales_tables(columns: str, *rows) -> dict[str, list]:
    """Build facts with ``sale_id`` starting at 1 and a ``dim_date`` row per distinct ``day``."""
    facts, date_rows = [], set()
    for sale_id, row in enumerate(rows, 1):
        fact = {"sale_id": sale_id} | dict(zip(columns.split(), row, strict=True))
        if day := fact.pop("day", None):
            fact["date_id"] = int(f"{day:%Y%m%d}")
            date_rows.add((fact["date_id"], day, day.month, day.year))
        facts.append(fact)
    return {"fact_sales": facts, "dim_date": list(date_rows)}


def test_profile_invoices(run):
    rows = make_raw_rows(
        "qty total status",
        ("1", "2.5", "TRUE"),
        (" 1", "3", "false"),
        (None, "3", None),
    )
    profile = run(profiling.profile_invoices, raw_invoices=rows)
    assert collect_sorted(
        profile.filter("column_name IN ('qty', 'remarks', 'status', 'total')")
    ) == [
        ("qty", 3, 10, 1, 2, "bigint"),
        ("remarks", 3, 10, 3, 0, "double"),
        ("status", 3, 10, 1, 2, "boolean"),
        ("total", 3, 10, 0, 2, "double"),
    ]


def test_csv_profile_counts_padded_fields_but_not_rejected_records(run):
    records = [
        ("a", n, text) for n, text in enumerate(["n,w", "1,N/A", "2", "2,x", "y,y,y"])
    ]
    assert collect_sorted(
        run(csv_files.profile_csv_files, invoice_csv=[*records, ("b", 0, "n")])
    ) == [
        ("a", 1, "n", 3, 0, 2, "bigint"),
        ("a", 2, "w", 3, 2, 1, "string"),
        ("b", 1, "n", 0, 0, 0, "double"),
    ]


def test_duplicate_file_detection_ignores_line_endings_but_not_row_order(run):
    files = {"a": "h 1 2", "b": "h\r  1\r 2\r", "c": "h 2 1", "d": "h", "e": "h"}
    records = [
        (name, *record)
        for name in files
        for record in enumerate(files[name].split(" "))
    ]
    assert collect_tuples(run(csv_files.repeated_csv_files, invoice_csv=records)) == [
        ("b", "a", 2)
    ]


def test_profile_value_shapes(run):
    rows = make_raw_rows(
        "issue_date total", ("2025-02-30", "$12"), ("2025-1-5", "$3"), (None, "ten")
    )
    assert collect_sorted(run(profiling.profile_value_shapes, raw_invoices=rows)) == [
        ("issue_date", "9-9-9", 2, 1, "2025-02-30"),
        ("total", "$9", 2, 0, "$12"),
        ("total", "a", 1, 1, "ten"),
    ]


def test_dedup_keeps_entire_latest_version_and_drops_exact_duplicates(run):
    rows = make_raw_rows(
        "invoice_id qty", ("A", ""), ("a", "1"), ("A", None), (None, "1"), (None, "1")
    )
    latest_df = run(cleaning.dedup_keep_last, raw_invoices=rows)
    assert collect_sorted(latest_df, "row_id", "versions") == [
        (2, 1),
        (3, 2),
        (4, 1),
        (5, 1),
    ]
    assert collect_tuples(latest_df.filter("invoice_id = 'A'"), "qty") == [(None,)]
    distinct_df = run(cleaning.dedup_exact, raw_invoices=rows)
    assert collect_sorted(distinct_df, "row_id", "copies") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 2),
    ]


def test_customer_ids_from_names_ignore_case_but_not_accents(run):
    def derive_id(name):
        return f"C-{hashlib.sha1(name.encode()).hexdigest()[:16]}"

    rows = make_raw_rows(
        "customer_name", *zip([" ANA ", "ana", "ana", "Aná", "", " ", None])
    )
    customers = run(dimensions.dim_customer_from_names, raw_invoices=rows)
    assert set(collect_tuples(customers)) == {
        (derive_id("ana"), " ANA ", 2),
        (derive_id("aná"), "Aná", 1),
        (derive_id("unknown"), "", 1),
        (derive_id(""), " ", 1),
    }


def test_lenient_lookup_ignores_accents_but_not_vowel_signs(run):
    products = [
        (1, "cafe "),
        (2, "Café"),
        (3, "Café"),
        (4, "कमल"),
        (5, "ปู"),
        (6, "\U00011099"),
    ]
    descriptions = ["Café", "CAFÉ", "कोमल", "कमाल", "ปี", "\U0001109a", None]
    rows = make_raw_rows("item_description", *zip(descriptions))
    matches = collect_sorted(
        run(dimensions.product_lookup, raw_invoices=rows, dim_product=products)
    )
    assert [exact_id for _, exact_id, _ in matches] == [
        2,
        None,
        None,
        None,
        None,
        None,
        None,
    ]
    assert [lenient_id for *_, lenient_id in matches] == [
        1,
        1,
        None,
        None,
        None,
        6,
        None,
    ]


def test_defaults_fill_null_and_empty_values_but_not_whitespace(run):
    tables = make_sales_tables(
        "customer_id qty total status", ("", None, None, ""), (" ", 2, 5, " ")
    )
    filled_df = run(loading.fact_defaults, **tables).drop(
        "invoice_id", "product_id", "date_id"
    )
    assert collect_sorted(filled_df) == [
        (1, "C-50d8b4a941c26b89", 0, 0, "pending", True),
        (2, " ", 2, 5, " ", False),
    ]


def test_unpaid_sales_include_refunds_and_untrimmed_statuses(run):
    statuses = ["PAGADO", "paid ", "refunded", None]
    tables = make_sales_tables(
        "customer_id status day", *zip("aabb", statuses, [None, MARCH, None, None])
    )
    unpaid_df = run(metrics.unpaid_sales, dim_customer=[("a", "ana")], **tables)
    columns = "sale_id", "customer_name", "full_date"
    assert collect_sorted(unpaid_df, *columns) == [(2, "ana", MARCH), (3, None, None)]


def test_top_customers_view_rounds_averages_and_sorts_null_sums_last(run):
    sales = zip("abbbbx", [None, 1, 1, 1, 1, 1], [None, 1, 1, 0, None, 9])
    tables = make_sales_tables("customer_id qty total", *sales)
    view = run(
        metrics.vw_top_customers, dim_customer=[("a", "same"), ("b", "same")], **tables
    )
    assert collect_tuples(view) == [
        ("b", "same", 4, 4, 2, Decimal("0.666667")),
        ("a", "same", 1, None, None, None),
    ]


def test_reverting_to_previous_name_starts_new_version(run):
    names = [(1, "x"), (1, "Ana"), (2, "ANA"), (3, "Bea"), (4, "unknown"), (6, "ana")]
    rows = make_raw_rows(
        "customer_id batch_no customer_name", *(("c", *entry) for entry in names)
    )
    assert collect_sorted(run(dimensions.customer_name_history, raw_invoices=rows)) == [
        ("C", 1, "ana", 1, 3, False),
        ("C", 2, "bea", 3, 6, False),
        ("C", 3, "ana", 6, None, True),
    ]


def test_dimension_coverage_distinguishes_missing_and_unknown_keys(run):
    tables = make_sales_tables(
        "customer_id total", ("a", 1), ("a", 2), ("b", 4), (None, None)
    )
    assert collect_sorted(
        run(integrity.dimension_coverage, dim_customer=[("a", "ana")], **tables)
    ) == [
        ("customer_id", "matched", 2, 3),
        ("customer_id", "missing", 1, 0),
        ("customer_id", "unknown", 1, 4),
        ("date_id", "missing", 4, 7),
        ("product_id", "missing", 4, 7),
    ]


def test_date_backfill_fills_nulls_without_overwriting_values(run):
    date_rows = [(20250104, None, None, None), (20250105, date(2025, 1, 5), 7, None)]
    assert collect_sorted(
        run(maintenance.complete_stored_days, dim_date=date_rows)
    ) == [
        (20250104, date(2025, 1, 4), 4, 1, 2025, 1, 0, 7, True),
        (20250105, date(2025, 1, 5), 5, 7, 2025, 1, 1, 1, True),
    ]


def test_rekey_chains_require_unused_and_uncontested_target_id(run):
    id_pairs = ["ab", "bz", "cc", "de", "fy", "gy", "qz"]
    edits = [(edit_id, None, "rekey", *pair) for edit_id, pair in enumerate(id_pairs)]
    tables = make_sales_tables(
        "customer_id total", ("a", 1), ("a", None), ("z", 4), ("q", 8), ("f", 16)
    )
    tables |= {
        "customer_edits": edits,
        "dim_customer": [(key, "name") for key in "acdefg"],
    }
    assert collect_sorted(
        run(maintenance.apply_rekey_chains, **tables).drop("customer_name")
    ) == [
        ("c", "c", "loop", 0, 0),
        ("d", "d", "taken", 0, 0),
        ("e", "e", "untouched", 0, 0),
        ("f", "f", "contested", 1, 16),
        ("g", "g", "contested", 0, 0),
        ("z", "a", "moved", 3, 5),
    ]


def test_legacy_date_parsing_moves_revenue_to_another_month(run):
    rows = make_raw_rows(
        "issue_date total", ("2025-01-05", "10"), ("2025-01-20", "1"), ("never", "100")
    )
    assert collect_sorted(run(audits.monthly_revenue_from_raw, raw_invoices=rows)) == [
        (2025, 1, 2, 11, 1, 1),
        (2025, 5, 0, 0, 1, 10),
    ]


def test_cleaning_audit_counts_defects_of_superseded_rows(run):
    columns = "batch_no invoice_id issue_date customer_id item_description unit_price total status"
    complete_row = (2, "A", "2025-01-20", "c", "Rope", "2", "8", "paid")
    rows = make_raw_rows(columns, (1, "A", *[None] * 6), complete_row)
    assert collect_sorted(run(audits.cleaning_audit_by_batch, raw_invoices=rows)) == [
        (1, 1, 0, 0, 1, 1, 1, 1, 1, 1),
        (2, 1, 1, 8, 0, 0, 0, 0, 0, 0),
    ]


def test_reconciliation_compares_with_latest_stored_fact(run):
    rows = make_raw_rows(
        "invoice_id total status", *((invoice_id, "5", "paid") for invoice_id in "ABCD")
    )
    stored_facts = [
        ("B", 9, "pending"),
        ("B", 5, "Pagado"),
        ("C", None, "paid"),
        ("D", 5, None),
    ]
    tables = make_sales_tables("invoice_id total status", *stored_facts)
    reconciled_df = run(audits.reconcile_with_warehouse, raw_invoices=rows, **tables)
    assert collect_sorted(reconciled_df, "invoice_id", "stored_facts", "verdict") == [
        ("A", 0, "new"),
        ("B", 2, "same"),
        ("C", 1, "amount_differs"),
        ("D", 1, "status_differs"),
    ]


def test_invoice_history_compares_normalized_values(run):
    versions = [
        ("A", "5", "pending"),
        ("B", "1", ""),
        ("A", "$5.00", "?"),
        ("A", "6", "paid"),
    ]
    rows = make_raw_rows("invoice_id total status", *versions)
    assert collect_sorted(run(audits.invoice_version_history, raw_invoices=rows)) == [
        (1, "A", 1, False, None, 5, "pending"),
        (3, "A", 2, False, "", 5, "pending"),
        (4, "A", 3, True, "total,status", 6, "paid"),
    ]


def test_invoice_number_gaps_use_both_raw_invoices_and_stored_facts(run):
    rows = make_raw_rows(
        "invoice_id", *zip(["f-001", " F-2 ", "F-9", "G-H-4", "17", "F-x"])
    )
    gaps = run(
        audits.invoice_number_gaps,
        raw_invoices=rows,
        **make_sales_tables("invoice_id", ["F-4"]),
    )
    assert collect_sorted(gaps) == [("F", 3, 3, 1), ("F", 5, 8, 4)]


def test_redated_invoice_restates_old_and_new_month(run):
    rows = make_raw_rows(
        "batch_no invoice_id issue_date total status",
        (1, "A", "2025-01-20", "10", "pending"),
        (2, "A", "2025-01-21", "10", "pending"),
        (3, "A", "2025-02-20", "12", "paid"),
    )
    assert collect_sorted(run(audits.revenue_restatements, raw_invoices=rows)) == [
        (1, JANUARY, 10, 10, 10, 10),
        (3, JANUARY, 0, -10, 0, -10),
        (3, FEBRUARY, 12, 12, 0, 0),
    ]


def test_total_mismatch_tolerance_is_one_cent(run):
    rows = make_raw_rows(
        "qty unit_price total", *(("3", "0.335", total) for total in ("1", "0.99", "0"))
    )
    mismatches = run(audits.total_mismatches, raw_invoices=rows)
    expected = [(2, Decimal("1.01"), Decimal("-0.02"))]
    assert (
        collect_tuples(mismatches, "row_id", "expected_total", "difference") == expected
    )


def test_price_outliers_use_lower_median_for_even_counts(run):
    prices = ["1", "1.01", "10", "20", "99.99", "100", "0"]
    rows = make_raw_rows(
        "item_description unit_price", *(("Rope", price) for price in prices)
    )
    assert collect_sorted(run(audits.unit_price_outliers, raw_invoices=rows)) == [
        (1, "Rope", 1, 10, 6, "low"),
        (6, "Rope", 100, 10, 6, "high"),
    ]


def test_missing_price_is_filled_from_latest_row_as_of_issue_date(run):
    days_and_prices = [(20, "2"), (20, None), (20, "3"), (21, "4"), (19, None)]
    sales = (("Rope", "5", f"2025-01-{day}", price) for day, price in days_and_prices)
    rows = make_raw_rows("item_description qty issue_date unit_price", *sales)
    filled_df = run(audits.fill_missing_prices, raw_invoices=rows)
    assert collect_sorted(filled_df) == [(2, 0, 3, 3, 15), (5, 0, None, None, None)]


def test_revenue_tier_upper_bounds_are_inclusive(run):
    tables = make_sales_tables("customer_id total", *zip("abcde", [80, 15, 4, 1, -3]))
    customers = [(key, "name") for key in "abcde"]
    ranked_df = run(
        analysis.customer_revenue_concentration, dim_customer=customers, **tables
    )
    expected = [("a", 1, 80, 80, 0.8, "A"), ("b", 2, 15, 95, 0.95, "B")]
    expected += [("c", 3, 4, 99, 0.99, "C"), ("d", 4, 1, 100, 1.0, "C")]
    assert_same_rows(collect_tuples(ranked_df), expected)


def test_aging_buckets_end_at_30_60_and_90_days(run):
    days = [(12, 1), (11, 30), (11, 1), (10, 31), (10, 2), (10, 1)]
    days = [date(2026, 1, 1), *(date(2025, *day) for day in days), None]
    receivables = (("a", "Pendiente", day, 2**power) for power, day in enumerate(days))
    aging_df = run(
        analysis.receivables_aging,
        **make_sales_tables("customer_id status day total", *receivables),
    )
    assert collect_tuples(aging_df) == [
        ("a", None, 8, date(2025, 10, 1), 1 + 2, 4 + 8, 16 + 32, 64, 128, 255)
    ]


def test_customer_statement_is_ordered_by_date_with_nulls_last(run):
    lines = [(None, -2, "refunded"), (MARCH, 5, "pending"), (JANUARY, 10, "paid")]
    tables = make_sales_tables(
        "customer_id day total status", *(("a", *line) for line in lines)
    )
    assert collect_sorted(run(analysis.customer_statements, **tables)) == [
        (1, "a", 3, None, -2, 13, 3),
        (2, "a", 2, MARCH, 5, 15, 5),
        (3, "a", 1, JANUARY, 10, 10, 0),
    ]


def test_cohort_retention_counts_each_returning_customer_once(run):
    sales = zip("abaa", [date(2025, 1, 31), JANUARY, MARCH, MARCH], [1, 2, 4, None])
    cohorts = run(
        analysis.customer_cohort_retention,
        **make_sales_tables("customer_id day total", *sales),
    )
    assert collect_sorted(cohorts) == [
        (JANUARY, 0, 2, 2, 1.0, 3),
        (JANUARY, 2, 2, 1, 0.5, 4),
    ]


def test_revenue_trend_includes_months_without_sales(run):
    tables = make_sales_tables(
        "day total", (date(2024, 1, 9), 6), (date(2024, 12, 31), 3), (JANUARY, 9)
    )
    trend = collect_sorted(run(analysis.revenue_trend, **tables))
    assert len(trend) == 13
    assert trend[0] == (date(2024, 1, 1), 6, None, None, 6.0, 6)
    assert trend[1] == (date(2024, 2, 1), 0, -6, None, 3.0, 6)
    assert trend[12] == (JANUARY, 9, 6, 3, 4.0, 9)


def test_revenue_rollup_sums_measures_and_counts_distinct_customers(run):
    sales = [
        ("a", MARCH, 1, "Pagado"),
        ("a", JANUARY, 2, None),
        (None, JANUARY, 4, "canceled"),
    ]
    tables = make_sales_tables("customer_id day total status", *sales)
    assert collect_sorted(run(analysis.revenue_rollup, **tables)) == [
        ("2025", "year", 3, 1, 7, 1, 2, 0, 4),
        ("2025-01", "month", 2, 1, 6, 0, 2, 0, 4),
        ("2025-03", "month", 1, 1, 1, 1, 0, 0, 0),
        ("2025-Q1", "quarter", 3, 1, 7, 1, 2, 0, 4),
        ("all", "all", 3, 1, 7, 1, 2, 0, 4),
    ]


def test_top_products_report_previous_rank_outside_top_n(run):
    sales = [(product_id, JANUARY, 5) for product_id in range(1, 7)] + [
        (6, FEBRUARY, 1),
        (1, MARCH, 1),
    ]
    products = [(product_id, "item") for product_id in range(1, 7)]
    tables = make_sales_tables("product_id day total", *sales)
    top_df = run(analysis.top_products_by_month, dim_product=products, **tables)
    assert collect_sorted(
        top_df, "month_start", "position", "product_id", "previous_position"
    ) == [
        *((JANUARY, product_id, product_id, None) for product_id in range(1, 6)),
        (FEBRUARY, 1, 6, 6),
        (MARCH, 1, 1, None),
    ]


def test_product_trend_extends_to_latest_month_across_all_products(run):
    tables = make_sales_tables(
        "product_id day total", (1, JANUARY, 6), (2, FEBRUARY, 1), (2, MARCH, 1)
    )
    trends = run(analysis.product_revenue_trends, **tables)
    assert_same_rows(collect_tuples(trends), [(1, 3, 6, -3.0, 5.0)])
