"""Jobs that audit an export before it is loaded."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.cleaning import clean_sales
from tallyhouse.reports import intake, prices
from tallyhouse.sources.tables import read_table, read_tables


def monthly_revenue_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue from the raw export, with and without the legacy date swap."""
    return intake.monthly_revenue_by_date_policy(
        read_table(spark, data_dir, "raw_invoices")
    )


def cleaning_audit_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what cleaning repaired, defaulted or dropped in each batch."""
    return intake.audit_by_delivery(read_table(spark, data_dir, "raw_invoices"))


def reconcile_with_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each exported invoice as new, already loaded or restated."""
    return intake.reconcile_invoices(
        clean_sales(spark, data_dir), read_table(spark, data_dir, "fact_sales")
    )


def invoice_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each duplicated invoice, with the fields that changed."""
    return intake.version_history(read_table(spark, data_dir, "raw_invoices"))


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice number ranges missing from both the export and the warehouse, per series."""
    raw, facts = read_tables(spark, data_dir, "raw_invoices", "fact_sales")
    return intake.find_sequence_gaps(
        raw.select("invoice_id").union(facts.select("invoice_id"))
    )


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each batch changed each month's revenue and outstanding amount."""
    return intake.restatements(read_table(spark, data_dir, "raw_invoices"))


def total_mismatches(
    spark: SparkSession, data_dir: str, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Find invoices whose stated total does not match quantity times price."""
    return prices.find_total_mismatches(clean_sales(spark, data_dir), tolerance)


def unit_price_outliers(
    spark: SparkSession, data_dir: str, factor: int = 10
) -> DataFrame:
    """Find prices far from their product's median, such as those with misparsed decimal commas."""
    return prices.find_price_outliers(clean_sales(spark, data_dir), factor)


def fill_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the product's latest known price for each invoice with a missing price."""
    return prices.propose_missing_prices(clean_sales(spark, data_dir))
