"""Readers for input tables stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import INPUT_TABLES, STAR_TABLES
from tallyhouse.star import Star


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the star schema tables from ``data_dir``."""
    return Star(*read_tables(spark, data_dir, *STAR_TABLES))
