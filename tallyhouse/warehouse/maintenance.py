"""Warehouse maintenance and repair operations. Each runs as a single atomic transaction."""

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import sum_amounts, or_zero
from tallyhouse.operators import key_edits
from tallyhouse.operators.dimensions import (
    backfill_date_attributes,
    build_placeholder_rows,
    build_product_id_lookup,
)
from tallyhouse.operators.integrity import fingerprint
from tallyhouse.operators.joins import join_lookup
from tallyhouse.schemas import FACT_VALUE_COLUMNS, FOREIGN_KEYS
from tallyhouse.warehouse.loader import insert
from tallyhouse.warehouse.store import Warehouse
from tallyhouse.workspace import (
    run_concurrently,
    map_concurrently,
    materialize,
    scratch_scope,
)

REFUSED_REKEYS_TABLE = "refused_rekeys"
TARGET_FILE_BYTES = 256 * 2**20
MIN_FILE_BYTES = 2**20


class RekeyResult(NamedTuple):
    """All fact rows after a rekey, with a ``was_changed`` flag, and the rejected requests."""

    facts: DataFrame
    refused: DataFrame


def delete_unreferenced_rows(
    warehouse: Warehouse, requests: dict[str, DataFrame]
) -> DataFrame:
    """Delete requested dimension rows that no fact references, and return each key's outcome.

    ``requests`` maps each key column, such as ``customer_id``, to its delete requests.
    """
    with warehouse.change() as txn:
        facts = txn.read("fact_sales")

        def apply_deletes(key: str) -> DataFrame:
            dimension = txn.read(FOREIGN_KEYS[key])
            resolved = key_edits.resolve_delete_requests(
                requests[key], dimension, facts, key
            )
            resolved = materialize(resolved, "deletes")
            deleted = resolved.filter("outcome = 'deleted'")
            txn.replace(FOREIGN_KEYS[key], dimension.join(deleted, key, "left_anti"))
            return resolved.select(
                F.lit(key.removesuffix("_id")).alias("dimension"),
                F.col(key).cast("string").alias("key_value"),
                "fact_count",
                "outcome",
            )

        reports = map_concurrently(warehouse.spark, requests, apply_deletes)
    return reduce(DataFrame.union, reports.values())


def rekey(warehouse: Warehouse, requests: dict[str, DataFrame]) -> RekeyResult:
    """Update dimension keys as requested, and cascade the new keys to the fact table.

    ``requests`` maps each key column to its rekey requests. ``refused_rekeys`` is overwritten with
    the rejected requests and their reasons. Rows referenced by a rejected request are unchanged.
    """
    with warehouse.change() as txn:

        def validate_requests(key: str) -> DataFrame:
            validated = key_edits.validate_rekey_requests(
                requests[key], txn.read(FOREIGN_KEYS[key]), key
            )
            return materialize(validated, "rekeys")

        validated_by_key = map_concurrently(
            warehouse.spark, requests, validate_requests
        )
        facts, dimensions, rejected_dfs = txn.read("fact_sales"), {}, []
        for key, validated in validated_by_key.items():
            accepted = validated.filter("refusal IS NULL")
            facts = key_edits.remap_key(facts, key, accepted)
            name = FOREIGN_KEYS[key]
            dimensions[name] = key_edits.remap_key(txn.read(name), key, accepted)
            rejected_dfs.append(key_edits.refused_rekeys(validated, key))
        rejected = reduce(DataFrame.union, rejected_dfs)
        tables = {"fact_sales": facts, REFUSED_REKEYS_TABLE: rejected, **dimensions}
        written = txn.replace_all(tables)
    return RekeyResult(written["fact_sales"], written[REFUSED_REKEYS_TABLE])


def apply_customer_rekey_chains(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Remap customers and their facts directly to the final key of each rekey chain.

    Customers are never merged. Returns every customer with its previous ID, its outcome from
    ``key_edits.validate_rekey_chains`` (or ``untouched``), and its fact count and revenue.
    """
    key = "customer_id"
    with scratch_scope(), warehouse.change() as txn:
        customers = txn.read("dim_customer").withColumn(
            "previous_customer_id", F.col(key)
        )
        validated = materialize(
            key_edits.validate_rekey_chains(requests, customers, key), "chains"
        )
        key_mapping = validated.filter("outcome = 'moved'")
        customers_with_outcome = customers.join(
            validated.selectExpr(f"old_key AS {key}", "outcome"), key, "left"
        )
        tables = {
            "dim_customer": customers_with_outcome,
            "fact_sales": txn.read("fact_sales"),
        }
        written = txn.replace_all(
            {
                name: key_edits.remap_key(df, key, key_mapping)
                for name, df in tables.items()
            }
        )
    aggregates = F.count("*").alias("fact_count"), sum_amounts("total").alias("revenue")
    return (
        written["dim_customer"]
        .select(key, "previous_customer_id", "customer_name", "outcome")
        .join(written["fact_sales"].groupBy(key).agg(*aggregates), key, "left")
        .fillna({"outcome": "untouched", "fact_count": 0})
        .withColumn("revenue", or_zero("revenue"))
    )


def remove_doubled_facts(warehouse: Warehouse) -> DataFrame:
    """Deduplicate facts with the same invoice and values, keeping the lowest ``sale_id``.

    Returns the remaining facts, with the number of duplicates dropped in ``copies_removed``.
    """
    with warehouse.change() as txn:
        facts = txn.read("fact_sales")
        dedup_cols = ["invoice_id", *FACT_VALUE_COLUMNS]
        null_invoice_key = F.when(F.isnull("invoice_id"), F.col("sale_id"))
        first_values = [
            F.min_by(c, "sale_id").alias(c)
            for c in facts.columns
            if c not in dedup_cols
        ]
        deduplicated = facts.groupBy(*dedup_cols, null_invoice_key).agg(
            *first_values, (F.count("*") - 1).alias("copies_removed")
        )
        return txn.replace(
            "fact_sales", deduplicated.select(*facts.columns, "copies_removed")
        )


def merge_duplicate_products(warehouse: Warehouse) -> DataFrame:
    """Deduplicate products by description, keeping the lowest ID and remapping facts to it.

    Returns each remaining product with its number of merged IDs and remapped facts, and its
    resulting fact count and revenue.
    """
    with warehouse.change() as txn:
        products = txn.read("dim_product")
        canonical_ids = build_product_id_lookup(products).withColumnRenamed(
            "product_id", "new_key"
        )
        key_mapping = materialize(
            join_lookup(products, canonical_ids, "item_description", "inner")
            .filter("product_id <> new_key")
            .selectExpr("product_id AS old_key", "new_key"),
            "merges",
        )
        duplicate_ids = key_mapping.selectExpr("old_key AS product_id")
        written = txn.replace_all(
            {
                "dim_product": products.join(duplicate_ids, "product_id", "left_anti"),
                "fact_sales": key_edits.remap_key(
                    txn.read("fact_sales"), "product_id", key_mapping
                ),
            }
        )
    merge_counts = key_mapping.groupBy(F.col("new_key").alias("product_id")).agg(
        F.count("*").alias("merged_ids")
    )
    fact_metrics = (
        written["fact_sales"]
        .groupBy("product_id")
        .agg(
            F.count_if("was_changed").alias("moved_facts"),
            F.count("*").alias("fact_count"),
            sum_amounts("total").alias("revenue"),
        )
    )
    return (
        written["dim_product"]
        .select("product_id", "item_description")
        .join(merge_counts, "product_id", "left")
        .join(fact_metrics, "product_id", "left")
        .fillna(0, ["merged_ids", "moved_facts", "fact_count"])
        .withColumn("revenue", or_zero("revenue"))
    )


def insert_inferred_members(warehouse: Warehouse) -> DataFrame:
    """Insert a placeholder dimension row for each orphaned foreign key, so reports count its sales.

    Returns the ``key_column`` and ``key_value`` of each inserted row.
    """
    with warehouse.change() as txn:

        def insert_placeholders(key: str) -> DataFrame:
            dimension = FOREIGN_KEYS[key]
            placeholders = build_placeholder_rows(
                txn.read("fact_sales"), txn.read(dimension), key
            )
            return insert(txn, dimension, placeholders).select(
                F.lit(key).alias("key_column"),
                F.col(key).cast("string").alias("key_value"),
            )

        inserted = map_concurrently(warehouse.spark, FOREIGN_KEYS, insert_placeholders)
    return reduce(DataFrame.union, inserted.values())


def backfill_calendar_attributes(warehouse: Warehouse) -> DataFrame:
    """Backfill missing ``dim_date`` attributes and return the table. Loads never backfill them."""
    with warehouse.change() as txn:
        return txn.replace("dim_date", backfill_date_attributes(txn.read("dim_date")))


def compact_facts(
    warehouse: Warehouse, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the fact table into files of about the target size, clustered by date and status.

    The rewrite is committed only if the old and new fingerprints match. Returns the fact table.
    """
    with warehouse.change() as txn:
        facts = txn.read("fact_sales")
        table_bytes = txn.size("fact_sales")
        cores = warehouse.spark.sparkContext.defaultParallelism
        # If the table cannot fill one file per core, use smaller files, down to MIN_FILE_BYTES.
        parallelism = min(
            cores, table_bytes // MIN_FILE_BYTES, len(facts.inputFiles()) // 2
        )
        num_files = max(1, parallelism, math.ceil(table_bytes / target_file_bytes))
        # The trailing sale_id lets a date that is too large for one file be split across several.
        cluster_cols = ["date_id", "status", "sale_id"]
        clustered = facts.repartitionByRange(
            num_files, *cluster_cols
        ).sortWithinPartitions(*cluster_cols)
        old_fingerprint, new_fingerprint = run_concurrently(
            warehouse.spark,
            lambda: fingerprint(facts),
            lambda: fingerprint(txn.replace("fact_sales", clustered)),
        )
        if old_fingerprint != new_fingerprint:
            raise RuntimeError(
                "The compacted facts differ from the stored ones, which stay"
            )
    return warehouse.read("fact_sales")
