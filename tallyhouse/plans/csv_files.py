"""Jobs that process the legacy CSV files, archived record by record in ``invoice_csv``.

Each job restores the files to a folder and reads them from there, like any other batch.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.etl import run_etl
from tallyhouse.operators import profiling
from tallyhouse.plans._inputs import restore_csv_files
from tallyhouse.plans.outputs import create_warehouse, resolve_output_folder
from tallyhouse.sources.exports import export_parquet
from tallyhouse.sources.legacy_csv import read_exports
from tallyhouse.star import LABELLED_SALE_COLUMNS


def csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return all accepted records as raw invoice fields, and write rejected records to Parquet."""
    exports = read_exports(spark, restore_csv_files(spark, data_dir))
    export_parquet(
        exports.rejected(), f"{resolve_output_folder(spark, output)}/rejected"
    )
    return exports.rows()


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header against the expected columns."""
    return profiling.check_headers(
        read_exports(spark, restore_csv_files(spark, data_dir))
    )


def csv_malformed_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return records that do not match their header, and quarantine them with their raw text."""
    malformed = read_exports(spark, restore_csv_files(spark, data_dir)).malformed()
    quarantine = export_parquet(
        malformed, f"{resolve_output_folder(spark, output)}/quarantine"
    )
    return quarantine.drop("is_accepted", "record_text")


def profile_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each file separately to show drift in nulls and data types."""
    return profiling.profile_files(
        read_exports(spark, restore_csv_files(spark, data_dir))
    )


def repeated_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files that were redelivered under a different name."""
    return profiling.repeated_files(
        read_exports(spark, restore_csv_files(spark, data_dir))
    )


def etl_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile, clean, export and load all files, and return the warehouse's labelled facts."""
    csv_dir = restore_csv_files(spark, data_dir)
    output = resolve_output_folder(spark, output)
    warehouse = create_warehouse(spark, output)
    run_etl(spark, csv_dir, f"{output}/clean", warehouse.root)
    return warehouse.star().flatten().select(*LABELLED_SALE_COLUMNS)
