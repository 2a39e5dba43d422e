"""Jobs that load ``raw_invoices`` into an empty warehouse or a copy of the stored one."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.dimensions import with_fact_defaults
from tallyhouse.operators.joins import broadcast_if_fits
from tallyhouse.plans._inputs import read_sales_for_load
from tallyhouse.plans.cleaning import clean_sales
from tallyhouse.plans.outputs import create_seeded_warehouse, create_warehouse
from tallyhouse.schemas import FACT_VALUE_COLUMNS
from tallyhouse.sources.tables import read_table
from tallyhouse.star import LABELLED_SALE_COLUMNS
from tallyhouse.warehouse import deliveries, loader

log = logging.getLogger(__name__)


def _is_newly_appended(keys_from: Column | int) -> Column:
    """Flag facts from the latest append, whose ``sale_id`` is at least ``keys_from``."""
    return F.coalesce(F.col("sale_id") >= keys_from, F.lit(False))


def load_star(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load cleaned sales into an empty warehouse and return the denormalized facts."""
    warehouse = create_warehouse(spark, output)
    with warehouse.change() as txn:
        loader.load_sales(txn, read_sales_for_load(spark, data_dir))
    return warehouse.star().flatten().select(*LABELLED_SALE_COLUMNS)


def load_star_incremental(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append cleaned sales to the stored star schema and return all facts, flagging new ones."""
    warehouse = create_seeded_warehouse(spark, data_dir, output)
    with warehouse.change() as txn:
        appended_df = loader.load_sales(txn, read_sales_for_load(spark, data_dir))
    is_new = _is_newly_appended(
        keys_from=appended_df.agg(F.min("sale_id")).scalar()
    ).alias("is_new")
    return warehouse.star().flatten().select(*LABELLED_SALE_COLUMNS, is_new)


def load_skip_loaded(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append only invoices that are not already loaded and return their facts."""
    with create_seeded_warehouse(spark, data_dir, output).change() as txn:
        appended_df = loader.load_sales(
            txn, read_sales_for_load(spark, data_dir), skip_loaded=True
        )
    return appended_df.drop("created_at")


def upsert_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert cleaned sales and return all facts marked as inserted, updated or unchanged."""
    warehouse = create_seeded_warehouse(spark, data_dir, output)
    with warehouse.change() as txn:
        txn.list_by_key("fact_sales", "sale_id")
        is_inserted = _is_newly_appended(keys_from=loader.last_sale_id(txn) + 1)
        _, updated_df = loader.upsert_sales(txn, read_sales_for_load(spark, data_dir))
    update_flags_df = broadcast_if_fits(
        updated_df.selectExpr("sale_id", "true AS is_updated")
    )
    outcome = F.when(is_inserted, "inserted").when(F.col("is_updated"), "updated")
    return (
        warehouse.read("fact_sales")
        .join(update_flags_df, "sale_id", "left")
        .withColumn("outcome", outcome.otherwise("unchanged"))
        .select("sale_id", "invoice_id", *FACT_VALUE_COLUMNS, "outcome")
    )


def load_strict_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load cleaned sales, quarantine strict schema violations, and return each sale's outcome."""
    with create_warehouse(spark, output).change() as txn:
        loaded_df, quarantined_df = loader.load_with_quarantine(
            txn, clean_sales(spark, data_dir)
        )
    sale_columns = ["row_id", "invoice_id", "total"]
    return loaded_df.selectExpr(
        *sale_columns, "'loaded' AS outcome", "'' AS reasons"
    ).union(quarantined_df.selectExpr(*sale_columns, "'quarantined'", "reasons"))


def load_batches_with_restart(
    spark: SparkSession,
    data_dir: str,
    stop_in: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load batches sequentially, simulating one mid-load failure and a restart.

    This exercises recovery from a failed nightly load. The failure is injected in batch
    ``stop_in`` (the last by default), between the dimension writes and the fact write.
    """
    raw_df = read_table(spark, data_dir, "raw_invoices")
    warehouse = create_warehouse(spark, output)
    if stop_in is None:
        stop_in = raw_df.agg(F.max("batch_no")).first()[0]
    try:
        deliveries.load_deliveries(
            warehouse, raw_df, should_stop=lambda batch_no: batch_no == stop_in
        )
    except deliveries.LoadStopped as exc:
        log.info("%s; starting again", exc)
        deliveries.load_deliveries(warehouse, raw_df)
    return warehouse.star().flatten().select(*LABELLED_SALE_COLUMNS, "batch_no")


def fact_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored facts with loader defaults for values omitted during manual entry."""
    return with_fact_defaults(
        read_table(spark, data_dir, "fact_sales").drop("created_at")
    )
