"""Jobs that compute the dashboard metrics and the four views over the stored star schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.status import PAID_KEYWORDS
from tallyhouse.reports import metrics
from tallyhouse.reports.views import register_view
from tallyhouse.sources.tables import read_table, read_tables


def _load_view(
    spark: SparkSession, data_dir: str, view_name: str, *dimensions: str
) -> DataFrame:
    tables = {
        table: read_table(spark, data_dir, table)
        for table in ("fact_sales", *dimensions)
    }
    return register_view(view_name, tables)


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per year and month, oldest first."""
    return metrics.sales_by_month(
        *read_tables(spark, data_dir, "fact_sales", "dim_date")
    )


def top_customers(
    spark: SparkSession, data_dir: str, limit: int = metrics.TOP_CUSTOMERS
) -> DataFrame:
    """Return the top customers by total billed amount."""
    return metrics.top_customers(
        *read_tables(spark, data_dir, "fact_sales", "dim_customer"), limit
    )


def pending_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outstanding amount and the number of debtors."""
    return metrics.pending_summary(read_table(spark, data_dir, "fact_sales"))


def unpaid_sales(
    spark: SparkSession, data_dir: str, paid_words: Sequence[str] = PAID_KEYWORDS
) -> DataFrame:
    """Return each unpaid sale with its customer and date."""
    tables = read_tables(spark, data_dir, "fact_sales", "dim_customer", "dim_date")
    return metrics.unpaid_sales(*tables, paid_words)


def vw_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of monthly transactions, units, revenue and average sale."""
    return _load_view(spark, data_dir, "vw_sales_by_month", "dim_date")


def vw_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of purchases per customer, ordered by revenue."""
    return _load_view(spark, data_dir, "vw_top_customers", "dim_customer")


def vw_pending_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of debtors, pending invoices and pending amounts."""
    return _load_view(spark, data_dir, "vw_pending_payments")


def vw_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of sales per product, ordered by revenue."""
    return _load_view(spark, data_dir, "vw_top_products", "dim_product")
