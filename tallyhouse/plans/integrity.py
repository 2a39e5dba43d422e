"""Jobs that check the stored star schema against its declared constraints."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import integrity
from tallyhouse.sources.tables import read_star


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the four star schema tables."""
    return integrity.row_counts(read_star(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan facts whose customer, product or date key has no matching dimension row."""
    return integrity.find_orphan_keys(read_star(spark, data_dir))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each primary key and natural key for duplicates."""
    return integrity.uniqueness(read_star(spark, data_dir))


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that are missing, too long or out of range, per column and rule."""
    return integrity.rule_violations(read_star(spark, data_dir))


def dimension_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue excluded from customer, product or monthly reports due to missing keys."""
    return integrity.dimension_coverage(read_star(spark, data_dir))
