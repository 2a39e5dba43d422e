"""Load cleaned sales into the star schema.

All warehouse writes go through a ``Transaction``, so the caller controls the commit boundaries.
"""

import datetime
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators import dimensions
from tallyhouse.operators.integrity import with_rejection_reasons
from tallyhouse.operators.joins import broadcast_if_fits
from tallyhouse.operators.ordering import number_rows, split_and_renumber
from tallyhouse.schemas import DIMENSIONS, FACT_SALES, FACT_VALUE_COLUMNS, STAR_TABLES
from tallyhouse.star import Star
from tallyhouse.warehouse.store import Transaction, Snapshot
from tallyhouse.workspace import (
    run_concurrently,
    map_concurrently,
    materialize,
    scratch_scope,
)

QUARANTINE_TABLE = "quarantine"


class UpsertResult(NamedTuple):
    """The fact rows inserted and updated by an upsert."""

    inserted: DataFrame
    updated: DataFrame


def create_star_tables(change: Transaction) -> None:
    """Create the four star schema tables if they do not exist."""
    for name, schema in STAR_TABLES.items():
        change.create(name, schema)


def import_tables(change: Transaction, tables: dict[str, DataFrame]) -> None:
    """Overwrite star schema tables with copies of existing ones, such as another system's."""
    create_star_tables(change)
    change.replace_all(tables)


def last_sale_id(snapshot: Snapshot) -> int:
    """Return the maximum ``sale_id``, after which new IDs are assigned."""
    metadata_max = snapshot.highest_listed("fact_sales", "sale_id")
    return (
        _get_max_key(snapshot, "fact_sales", "sale_id")
        if metadata_max is None
        else metadata_max
    )


def find_new_dimension_rows(
    snapshot: Snapshot, dimension: str, sales: DataFrame, sort_key: Column
) -> DataFrame:
    """Return the rows that the sales reference but the dimension does not contain yet.

    ``first_seen`` holds the ``sort_key`` value of each row's first occurrence.
    """
    existing = snapshot.read(dimension)
    if dimension == "dim_customer":
        return dimensions.find_new_customers(sales, existing, sort_key)
    if dimension == "dim_date":
        return dimensions.find_new_sale_dates(sales, existing, sort_key)
    max_product_id = _get_max_key(snapshot, dimension, "product_id")
    return dimensions.find_new_products(sales, existing, sort_key, max_product_id)


def insert(change: Transaction, dimension: str, df: DataFrame) -> DataFrame:
    """Append rows to a dimension with the transaction timestamp, and return them."""
    timestamped = df.withColumn("created_at", _load_timestamp(change))
    return change.append(dimension, timestamped.select(STAR_TABLES[dimension].names))


def extend_dimension(
    change: Transaction, dimension: str, sales: DataFrame
) -> DataFrame:
    """Insert and return a dimension's missing rows for cleaned sales. ``sale_id`` is optional."""
    sort_key = (
        F.col("sale_id") if "sale_id" in sales.columns else dimensions.load_sort_key()
    )
    return insert(
        change, dimension, find_new_dimension_rows(change, dimension, sales, sort_key)
    )


def extend_dimensions(change: Transaction, sales: DataFrame) -> None:
    """Insert missing customers, products and dates. Scans ``sales`` three times."""
    map_concurrently(
        change.spark, DIMENSIONS, lambda name: extend_dimension(change, name, sales)
    )


def extend_calendar(
    change: Transaction,
    start: datetime.date = dimensions.CALENDAR_START,
    end: datetime.date = dimensions.CALENDAR_END,
) -> DataFrame:
    """Insert and return the missing dates from ``start`` to ``end``, inclusive."""
    new_dates = dimensions.find_new_calendar_dates(change.read("dim_date"), start, end)
    return insert(change, "dim_date", new_dates)


def build_fact_rows(
    change: Transaction,
    sales_with_ids: DataFrame,
    lineage: Sequence[str] = (),
    created_at: Column | None = None,
) -> DataFrame:
    """Convert sales that already have a ``sale_id`` into fact rows with dimension keys.

    The ``lineage`` columns identify each sale's source and are added to the table schema.
    ``created_at`` falls back to the transaction timestamp when omitted or null.
    """
    now = _load_timestamp(change)
    facts = (
        dimensions.with_dimension_keys(sales_with_ids, change.read("dim_product"))
        .withColumn(
            "created_at", now if created_at is None else F.coalesce(created_at, now)
        )
        .select(*FACT_SALES.names, *lineage)
    )
    change.create("fact_sales", facts.schema)
    return facts


def assign_sale_ids(change: Transaction, sales: DataFrame) -> DataFrame:
    """Assign the next available ``sale_id`` values in load order, and materialize the result."""
    create_star_tables(change)
    return number_rows(sales, dimensions.load_order(), "sale_id", last_sale_id(change))


def load_numbered_sales(
    change: Transaction,
    sales_with_ids: DataFrame,
    *,
    skip_loaded: bool = False,
    lineage: Sequence[str] = ()
) -> DataFrame:
    """Like ``load_sales``, but take the output of ``assign_sale_ids`` so callers can reuse it."""
    extend_dimensions(change, sales_with_ids)
    if skip_loaded:
        sales = select_load_columns(sales_with_ids, "sale_id", *lineage)
        _, sales_with_ids = _split_already_loaded(sales, change.read("fact_sales"))
    return change.append("fact_sales", build_fact_rows(change, sales_with_ids, lineage))


def load_sales(
    change: Transaction,
    sales: DataFrame,
    *,
    skip_loaded: bool = False,
    lineage: Sequence[str] = ()
) -> DataFrame:
    """Load cleaned sales into the dimension and fact tables, and return the new fact rows.

    With ``skip_loaded``, no facts are added for invoices that are already in the warehouse.
    """
    with scratch_scope():
        sales_with_ids = assign_sale_ids(change, select_load_columns(sales, *lineage))
        return load_numbered_sales(
            change, sales_with_ids, skip_loaded=skip_loaded, lineage=lineage
        )


def upsert_sales(change: Transaction, sales: DataFrame) -> UpsertResult:
    """Upsert cleaned sales into the fact table, matching on ``invoice_id``.

    Updated rows keep their ``sale_id`` and ``created_at``. Files with no updates are not rewritten.
    """
    create_star_tables(change)
    # The rewrite needs the per-file key ranges anyway, and they also provide the maximum sale_id.
    change.list_by_key("fact_sales", "sale_id")
    sales_with_ids = assign_sale_ids(change, select_load_columns(sales))
    extend_dimensions(change, sales_with_ids)
    existing = change.read("fact_sales")
    matched, unmatched = _split_already_loaded(sales_with_ids, existing)
    values = F.struct(*FACT_VALUE_COLUMNS)
    matched = materialize(
        build_fact_rows(change, matched).select("invoice_id", *FACT_VALUE_COLUMNS),
        "facts",
    )
    incoming_values = broadcast_if_fits(matched).select(
        "invoice_id", values.alias("restated")
    )
    updates = (
        existing.join(incoming_values, "invoice_id")
        .filter(values != F.col("restated"))
        .select(*existing.drop(*FACT_VALUE_COLUMNS).columns, "restated.*")
    )
    updated = materialize(updates, "updates")
    updated_keys = broadcast_if_fits(updated.select("sale_id"))
    change.upsert("fact_sales", updated, "sale_id", displacing=updated_keys)
    return UpsertResult(
        change.append("fact_sales", build_fact_rows(change, unmatched)), updated
    )


def build_star_inserts(existing: Star, sales: DataFrame) -> Star:
    """Materialize the rows needed to load cleaned sales into an externally stored star schema.

    The rows omit ``created_at``. The target tables are not written, so a failure leaves them intact.
    """
    order_by = dimensions.load_order()
    sort_key = F.col("sale_id")
    max_sale_id = dimensions.highest(existing.fact_sales, "sale_id")
    max_product_id = dimensions.highest(existing.dim_product, "product_id")
    sales = number_rows(select_load_columns(sales), order_by, "sale_id", max_sale_id)
    inserts = {
        "dim_customer": dimensions.find_new_customers(
            sales, existing.dim_customer, sort_key
        ),
        "dim_product": dimensions.find_new_products(
            sales, existing.dim_product, sort_key, max_product_id
        ),
        "dim_date": dimensions.find_new_sale_dates(sales, existing.dim_date, sort_key),
    }
    products = existing.dim_product.unionByName(
        inserts["dim_product"], allowMissingColumns=True
    )
    inserts["fact_sales"] = dimensions.with_dimension_keys(sales, products)

    def materialize_inserts(name: str) -> DataFrame:
        columns = [
            column for column in STAR_TABLES[name].names if column != "created_at"
        ]
        return materialize(inserts[name].select(columns), name)

    return Star(**map_concurrently(sales.sparkSession, inserts, materialize_inserts))


def load_with_quarantine(
    change: Transaction, sales: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Load sales that satisfy the strict schema, and quarantine the rest with rejection reasons.

    Returns:
        The loaded fact rows, including ``row_id``, and the quarantined rows.
    """
    validated = materialize(with_rejection_reasons(sales), "checked")
    loaded, quarantined = run_concurrently(
        change.spark,
        partial(
            load_sales, change, validated.filter("reasons = ''"), lineage=["row_id"]
        ),
        partial(change.append, QUARANTINE_TABLE, validated.filter("reasons <> ''")),
    )
    return loaded, quarantined


def select_load_columns(sales: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the columns required to load cleaned sales, plus ``extra_cols``."""
    required_cols = [
        "row_id",
        "invoice_id",
        "issue_date",
        "customer_id",
        "customer_name",
    ]
    required_cols += ["item_description", "qty", "total", "status"]
    return sales.select(*dict.fromkeys([*required_cols, *extra_cols]))


def _get_max_key(snapshot: Snapshot, table: str, key: str) -> int:
    return (
        dimensions.highest(snapshot.read(table), key)
        if snapshot.was_written(table)
        else 0
    )


def _load_timestamp(change: Transaction) -> Column:
    return F.lit(change.started_at.isoformat()).cast("timestamp_ntz")


def _split_already_loaded(
    sales_with_ids: DataFrame, existing: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split sales into already loaded and new invoices, renumbering the new ones without gaps."""
    incoming = sales_with_ids.select("invoice_id", "sale_id")
    existing_invoices = existing.select("invoice_id")
    already_loaded = incoming.join(
        existing_invoices.distinct(), "invoice_id", "left_semi"
    )
    return split_and_renumber(sales_with_ids, "sale_id", already_loaded)
