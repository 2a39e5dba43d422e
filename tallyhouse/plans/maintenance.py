"""Jobs that edit and repair a copy of the stored star schema."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import key_edits
from tallyhouse.plans.outputs import create_seeded_warehouse
from tallyhouse.schemas import FOREIGN_KEYS
from tallyhouse.sources.tables import read_table
from tallyhouse.warehouse import maintenance

_EDITED_TABLES = ("dim_customer", "dim_product", "fact_sales")


def _read_edit_requests(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "customer_id": read_table(spark, data_dir, "customer_edits"),
        "product_id": read_table(spark, data_dir, "product_edits"),
    }


def restrict_delete(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete requested customers and products that no fact references; return each outcome."""
    warehouse = create_seeded_warehouse(spark, data_dir, output, *_EDITED_TABLES)
    return maintenance.delete_unreferenced_rows(
        warehouse, _read_edit_requests(spark, data_dir)
    )


def cascade_key_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cascade requested customer and product key updates, then return the keys of all facts.

    Rejected requests are written to the warehouse's ``refused_rekeys`` table.
    """
    warehouse = create_seeded_warehouse(spark, data_dir, output, *_EDITED_TABLES)
    facts_df = maintenance.rekey(warehouse, _read_edit_requests(spark, data_dir)).facts
    return facts_df.select(
        "sale_id", "customer_id", "product_id", "total", "was_changed"
    )


def refused_rekey_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the rekey requests and return those that would be rejected, with reasons."""

    def get_rejected_requests(key: str, edits_df: DataFrame) -> DataFrame:
        dimension_df = read_table(spark, data_dir, FOREIGN_KEYS[key])
        return key_edits.refused_rekeys(
            key_edits.validate_rekey_requests(edits_df, dimension_df, key), key
        )

    customer_rejects_df, product_rejects_df = (
        get_rejected_requests(*item)
        for item in _read_edit_requests(spark, data_dir).items()
    )
    return customer_rejects_df.union(product_rejects_df)


def resolve_rekey_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each customer's rekey chain to its final ID, or flag it as a cycle."""
    return key_edits.resolve_chains(
        read_table(spark, data_dir, "customer_edits"), "customer_id"
    )


def apply_rekey_chains(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rekey customers and their facts to their final IDs, skipping IDs in use or in conflict."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, output, "dim_customer", "fact_sales"
    )
    edits_df = read_table(spark, data_dir, "customer_edits")
    return maintenance.apply_customer_rekey_chains(warehouse, edits_df)


def remove_doubled_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remove duplicate facts created by loader reruns and return the remaining facts."""
    return maintenance.remove_doubled_facts(
        create_seeded_warehouse(spark, data_dir, output, "fact_sales")
    )


def merge_duplicate_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge duplicate products and return the surviving records with their facts."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, output, "dim_product", "fact_sales"
    )
    return maintenance.merge_duplicate_products(warehouse)


def adopt_orphan_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert inferred customer, product and date members for orphan facts; return their keys."""
    return maintenance.insert_inferred_members(
        create_seeded_warehouse(spark, data_dir, output)
    )


def complete_stored_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill missing calendar attributes and return the date dimension."""
    return maintenance.backfill_calendar_attributes(
        create_seeded_warehouse(spark, data_dir, output, "dim_date")
    )
