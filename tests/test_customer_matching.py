"""Tests for master customer matching. Company names and misspellings are synthetic."""

from pyspark.sql import functions as F

from tallyhouse.models.customer_matching import match_customers
from tallyhouse.operators.cleaning import clean_fields
from tallyhouse.schemas import DIM_CUSTOMER, FACT_SALES
from tallyhouse.sources.tables import read_tables
from tests.plain_rules import derive_customer_id
from tests.support import make_df, collect_tuples


def test_matches_record_variants_without_training_invoices(spark):
    master_rows = [
        ("K1", "Vivero Álamo S.A."),
        ("K2", "taller brumoso"),
        ("K3", "taller brumoso"),
    ]
    cases = [
        ("K1", "vivero álamo s.a.", 30, "K1"),
        ("K1", "vivero alamo sa", 1, "K1"),
        ("K1", "vivero álmo s.a.", 1, "K1"),
        ("K1", "unknown", 1, "K1"),
        (None, "vivero álamo s.a.", 2, "K1"),
        (None, "viveero álamo s.a.", 1, "K1"),
        ("K2", "vivero álamo s.a.", 1, "K1"),
        ("K2", "taller brumoso", 20, "K2"),
        ("K2", "grupo zenit", 15, "K2"),
        (None, "grupo zenit", 1, "K2"),
        ("K3", "taller brumoso", 5, "K3"),
        (None, "kiosco del puerto", 9, derive_customer_id("kiosco del puerto")),
        (None, "kiosco del puerta", 1, derive_customer_id("kiosco del puerto")),
        (None, "unknown", 4, derive_customer_id("unknown")),
    ]
    rows = [
        (source_id, name) for source_id, name, count, _ in cases for _ in range(count)
    ]
    cleaned_df = clean_fields(
        make_df(spark, "customer_id string, customer_name string", rows)
    )
    empty_facts_df = make_df(spark, FACT_SALES, [])
    matches_df = match_customers(
        cleaned_df, make_df(spark, DIM_CUSTOMER, master_rows), empty_facts_df
    )
    assert sorted(
        collect_tuples(matches_df, "customer_id", "customer_name", "master_id")
    ) == sorted(
        (source_id or derive_customer_id(name), name, master_id)
        for source_id, name, _, master_id in cases
    )


def test_matches_held_out_invoices_to_ground_truth_customers(spark, large_dir):
    tables = ("raw_invoices", "dim_customer", "fact_sales")
    raw_df, customers_df, facts_df = read_tables(spark, large_dir, *tables)
    cleaned_df = clean_fields(raw_df)
    is_held_out = F.xxhash64("invoice_id") > 0
    training_df = facts_df.withColumn(
        "invoice_id", F.when(~is_held_out, F.col("invoice_id"))
    )
    matches_df = match_customers(cleaned_df, customers_df, training_df)

    ground_truth_df = (
        facts_df.filter(is_held_out & ~F.col("customer_id").startswith("C-"))
        .groupBy("invoice_id")
        .agg(
            F.min("customer_id").alias("true_id"),
            F.count_distinct("customer_id").alias("ids"),
        )
        .filter("ids = 1")
    )
    eval_df = cleaned_df.join(ground_truth_df, "invoice_id").join(
        matches_df, ["customer_id", "customer_name"]
    )
    row_count, errors_before, errors_after = eval_df.selectExpr(
        "count(*)", "count_if(customer_id <> true_id)", "count_if(master_id <> true_id)"
    ).first()
    assert row_count > 1000
    assert errors_after < 0.03 * row_count and errors_after < 0.2 * errors_before
