"""Jobs that profile ``raw_invoices`` before cleaning."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import profiling
from tallyhouse.schemas import INVOICE_FIELDS
from tallyhouse.sources.tables import read_table


def profile_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the export's shape and each field's nulls, exact cardinality and inferred type."""
    return profiling.profile(
        read_table(spark, data_dir, "raw_invoices"), INVOICE_FIELDS
    )


def profile_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile date and amount formats and count unparseable values."""
    return profiling.value_shapes(read_table(spark, data_dir, "raw_invoices"))


def profile_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each field's distinct count, per batch and overall."""
    raw_df = read_table(spark, data_dir, "raw_invoices")
    return profiling.estimate_distinct(raw_df, INVOICE_FIELDS, by="batch_no")


def frequent_values_approx(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find each field's frequent values, such as placeholders and high-volume accounts."""
    raw_df = read_table(spark, data_dir, "raw_invoices")
    return profiling.frequent_values(raw_df, INVOICE_FIELDS, share)
