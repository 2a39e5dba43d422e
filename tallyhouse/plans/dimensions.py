"""Jobs that build, extend or query a single dimension table."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import dimensions, identity
from tallyhouse.plans._inputs import read_cleaned_rows
from tallyhouse.plans.cleaning import clean_sales
from tallyhouse.plans.outputs import create_seeded_warehouse
from tallyhouse.sources.tables import read_table
from tallyhouse.warehouse import loader


def _union_with_new_flag(existing_df: DataFrame, inserted_df: DataFrame) -> DataFrame:
    old_df = existing_df.withColumn("is_new", F.lit(False))
    new_df = inserted_df.withColumn("is_new", F.lit(True))
    return old_df.unionByName(new_df).drop("created_at")


def _merged(
    spark: SparkSession, data_dir: str, output: str | None, dimension: str
) -> DataFrame:
    with create_seeded_warehouse(spark, data_dir, output, dimension).change() as txn:
        existing_df = txn.read(dimension)
        inserted_df = loader.extend_dimension(
            txn, dimension, clean_sales(spark, data_dir)
        )
    return _union_with_new_flag(existing_df, inserted_df)


def merge_dim_customer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new customers from the export and return the customer dimension."""
    return _merged(spark, data_dir, output, "dim_customer")


def merge_dim_product(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert the export's new products with the next surrogate keys and return the dimension."""
    return _merged(spark, data_dir, output, "dim_product")


def merge_dim_date(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new sale dates from the export and return the date dimension."""
    return _merged(spark, data_dir, output, "dim_date")


def populate_calendar(
    spark: SparkSession,
    data_dir: str,
    start: datetime.date = dimensions.CALENDAR_START,
    end: datetime.date = dimensions.CALENDAR_END,
    output: str | None = None,
) -> DataFrame:
    """Insert missing dates from ``start`` through ``end`` and return the date dimension."""
    with create_seeded_warehouse(spark, data_dir, output, "dim_date").change() as txn:
        existing_df = txn.read("dim_date")
        inserted_df = loader.extend_calendar(txn, start, end)
    return _union_with_new_flag(existing_df, inserted_df)


def dim_customer_from_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a customer dimension using only the export's raw customer names."""
    return dimensions.derive_customers_from_names(
        read_table(spark, data_dir, "raw_invoices")
    )


def product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each raw row's product ID by exact and by case- and accent-insensitive match."""
    products_df = read_table(spark, data_dir, "dim_product")
    exact_lookup_df = dimensions.with_product_id(
        read_cleaned_rows(spark, data_dir), products_df
    )
    combined_lookup_df = dimensions.with_lenient_product_id(
        exact_lookup_df, products_df
    )
    return combined_lookup_df.select("row_id", "product_id", "lenient_product_id")


def customer_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's name history, with the batches in which each name was valid."""
    return identity.build_name_history(read_cleaned_rows(spark, data_dir, "id_derived"))
