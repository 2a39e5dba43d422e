"""Jobs that clean ``raw_invoices``, either in full or one field type at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_key
from tallyhouse.operators import cleaning, dedup
from tallyhouse.operators.cleaning import DEFAULT_RULES, CleaningRules
from tallyhouse.operators.date_recovery import recover_dates
from tallyhouse.plans._inputs import read_cleaned_rows, read_sales_for_load
from tallyhouse.plans.outputs import resolve_output_folder
from tallyhouse.schemas import INVOICE_FIELDS
from tallyhouse.sources.exports import export_clean_csv
from tallyhouse.sources.tables import read_table


def clean_sales(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the typed, deduplicated sales that feed every load and export."""
    raw = read_table(spark, data_dir, "raw_invoices")
    return cleaning.clean_sales(raw, rules).drop("batch_no", "sent_at")


def clean_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the clean sales as CSV, overwriting the previous export, and read the files back."""
    return export_clean_csv(
        read_sales_for_load(spark, data_dir),
        f"{resolve_output_folder(spark, output)}/clean",
    )


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's issue date and date key, both null if the date cannot be parsed."""
    date_id = date_key(F.col("issue_date")).alias("date_id")
    return read_cleaned_rows(spark, data_dir).select("row_id", "issue_date", date_id)


def normalize_dates_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each row's issue date with the date produced by the legacy loader."""
    return read_cleaned_rows(spark, data_dir, "legacy_date").selectExpr(
        "row_id",
        "issue_date",
        "legacy_date",
        "issue_date IS DISTINCT FROM legacy_date AS differs",
    )


def normalize_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's quantity, price and total, flagging imputed totals."""
    return read_cleaned_rows(spark, data_dir, "stated_total", "was_imputed").select(
        "row_id", "qty", "unit_price", "stated_total", "total", "was_imputed"
    )


def normalize_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's normalized customer id and name, flagging ids derived from the name."""
    return read_cleaned_rows(spark, data_dir, "id_derived").select(
        "row_id", "customer_id", "customer_name", "id_derived"
    )


def normalize_status_and_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's trimmed description and normalized payment status."""
    return read_cleaned_rows(spark, data_dir, "status_defaulted").select(
        "row_id", "item_description", "status", "status_defaulted"
    )


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw row for each invoice, with its version count."""
    raw = read_table(spark, data_dir, "raw_invoices")
    return dedup.latest_per_key(raw.select("row_id", *INVOICE_FIELDS))


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw rows with identical fields, keeping the first and counting the copies."""
    return dedup.deduplicate_with_counts(
        read_table(spark, data_dir, "raw_invoices"), INVOICE_FIELDS
    )


def recover_free_text_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose dates for the spelled-out, partial and spreadsheet dates that cleaning rejects."""
    return recover_dates(read_table(spark, data_dir, "raw_invoices"))
