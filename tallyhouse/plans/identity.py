"""Entity resolution jobs that identify customer records belonging to the same company."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.customer_matching import match_customers
from tallyhouse.operators import identity
from tallyhouse.plans._inputs import read_cleaned_rows
from tallyhouse.sources.tables import read_table, read_tables


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the export's customer IDs by shared names."""
    return identity.cluster_by_shared_name(read_cleaned_rows(spark, data_dir))


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stored customer names that differ by a single typo."""
    return identity.find_similar_names(read_table(spark, data_dir, "dim_customer"))


def customer_master_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each stored and exported customer record to its master record."""
    stored_tables = read_tables(spark, data_dir, "dim_customer", "fact_sales")
    return match_customers(read_cleaned_rows(spark, data_dir), *stored_tables)
