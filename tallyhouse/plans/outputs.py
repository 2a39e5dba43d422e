"""Helpers that set up output folders and warehouses for jobs."""

from pyspark.sql import SparkSession

from tallyhouse.schemas import STAR_TABLES
from tallyhouse.sources.tables import read_table
from tallyhouse.warehouse.loader import import_tables
from tallyhouse.warehouse.store import Warehouse
from tallyhouse.workspace import create_scratch_folder


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if provided, otherwise a new scratch folder."""
    return output or create_scratch_folder(spark, "job")


def create_warehouse(spark: SparkSession, output: str | None) -> Warehouse:
    """Create a warehouse in the output folder."""
    return Warehouse(spark, f"{resolve_output_folder(spark, output)}/warehouse")


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, output: str | None, *tables: str
) -> Warehouse:
    """Create a warehouse seeded with copies of the given star schema tables (all by default)."""
    warehouse = create_warehouse(spark, output)
    with warehouse.change() as txn:
        import_tables(
            txn, {t: read_table(spark, data_dir, t) for t in tables or STAR_TABLES}
        )
    return warehouse
