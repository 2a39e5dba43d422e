"""Input readers shared by several jobs."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.cleaning import clean_fields, clean_sales_for_load
from tallyhouse.reports import revenue
from tallyhouse.sources.csv_folders import write_records
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.workspace import create_scratch_folder


def read_cleaned_rows(
    spark: SparkSession, data_dir: str, *audit_cols: str
) -> DataFrame:
    """Return every raw row with its fields cleaned, plus the given audit columns."""
    return clean_fields(read_table(spark, data_dir, "raw_invoices"), audit=audit_cols)


def read_sales_for_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean sales for a job that will sort them into load order."""
    return clean_sales_for_load(read_table(spark, data_dir, "raw_invoices"))


def dated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored facts that match the date dimension, with their date and month."""
    return revenue.dated_sales(*read_tables(spark, data_dir, "fact_sales", "dim_date"))


def restore_csv_files(spark: SparkSession, data_dir: str, n_groups: int = 1) -> str:
    """Restore the CSV files archived in ``invoice_csv`` to a new folder and return its path."""
    folder = f"{create_scratch_folder(spark, 'csv')}/files"
    write_records(read_table(spark, data_dir, "invoice_csv"), folder, n_groups)
    return folder
