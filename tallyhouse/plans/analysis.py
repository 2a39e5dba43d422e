"""Reports on revenue, products and customers over the stored star schema."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans._inputs import dated_sales
from tallyhouse.plans.outputs import create_warehouse
from tallyhouse.reports import customers, revenue
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.warehouse import summaries


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly revenue with prior-period comparisons, smoothing and YTD totals."""
    return revenue.monthly_trend(dated_sales(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly revenue by payment status, with quarter, year and grand totals."""
    return revenue.rollup_by_state(dated_sales(spark, data_dir))


def refresh_monthly_summary(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime.datetime = datetime.datetime(2025, 10, 1),
    output: str | None = None,
) -> DataFrame:
    """Write a monthly summary of the facts created before ``cutoff``, then merge in the rest."""
    facts, dim_date = read_tables(spark, data_dir, "fact_sales", "dim_date")
    warehouse = create_warehouse(spark, output)
    summaries.refresh_monthly_summary(warehouse, facts, dim_date, before=cutoff)
    return summaries.refresh_monthly_summary(warehouse, facts, dim_date)


def top_products_by_month(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return each month's best-selling products, with their rank in the previous month."""
    products = read_table(spark, data_dir, "dim_product")
    return revenue.top_products_by_month(dated_sales(spark, data_dir), products, limit)


def product_revenue_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend line to each product's monthly revenue to identify growth and decline."""
    return revenue.product_trends(dated_sales(spark, data_dir))


def ticket_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles of invoice totals per month."""
    return revenue.ticket_percentiles(dated_sales(spark, data_dir))


def debtors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unpaid amounts and approximate buyer and debtor counts by month, year and overall."""
    return revenue.estimate_debtors(dated_sales(spark, data_dir))


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue, with cumulative shares and ABC tiers."""
    tables = read_tables(spark, data_dir, "fact_sales", "dim_customer")
    return customers.revenue_concentration(*tables)


def receivables_aging(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime.date = datetime.date(2025, 12, 31),
) -> DataFrame:
    """Return each debtor's outstanding amount, bucketed by invoice age."""
    tables = read_tables(spark, data_dir, "fact_sales", "dim_customer", "dim_date")
    return customers.receivables_aging(*tables, as_of)


def customer_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's sales in date order, with running billed and unpaid amounts."""
    return customers.statements(*read_tables(spark, data_dir, "fact_sales", "dim_date"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and revenue for customer cohorts by first purchase month."""
    return customers.cohort_retention(dated_sales(spark, data_dir))
