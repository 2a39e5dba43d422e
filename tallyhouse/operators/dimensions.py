"""Derive star schema rows from cleaned sales.

Dimensions are append-only: each ``find_new_`` function returns rows missing from the stored table.
Those that take sales also take their ``position`` in the load order, and record each new row's
earliest position as ``first_seen``.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.customers import UNKNOWN, derive_customer_id
from tallyhouse.functions.dates import calendar_attributes, date_key, date_from_key
from tallyhouse.functions.status import DEFAULT_STATUS
from tallyhouse.functions.text import fold_case_and_accents, lower, null_if_in, strip
from tallyhouse.operators.joins import fits_broadcast, join_lookup
from tallyhouse.operators.ordering import number_rows
from tallyhouse.schemas import DIM_DATE

CALENDAR_START = datetime.date(2023, 1, 1)
CALENDAR_END = datetime.date(2026, 12, 31)


def load_order() -> list[Column]:
    """Return the sort order for loading and exporting sales: invoice id (nulls last), then arrival."""
    return [*invoice_order(), F.asc("row_id")]


def invoice_order() -> list[Column]:
    """Return the prefix of ``load_order`` under which only versions of the same invoice tie."""
    return [F.asc_nulls_last("invoice_id"), F.asc(null_invoice_tiebreaker())]


def null_invoice_tiebreaker() -> Column:
    """Return ``row_id`` as a tiebreaker for rows without an invoice id, and null otherwise."""
    return F.when(F.isnull("invoice_id"), F.col("row_id"))


def load_sort_key() -> Column:
    """Return a struct that sorts in ``load_order``."""
    return F.struct(F.isnull("invoice_id").alias("unnumbered"), "invoice_id", "row_id")


def highest(table: DataFrame, key: str) -> int:
    """Return the maximum surrogate key, after which new keys start, or 0 for an empty table."""
    return table.agg(F.max(key)).first()[0] or 0


def exclude_existing_keys(
    candidates: DataFrame, existing: DataFrame, key: str
) -> DataFrame:
    """Return the candidates whose key is not in ``existing``."""
    return candidates.join(existing, key, "left_anti")


def find_new_customers(
    sales: DataFrame, dim_customer: DataFrame, position: Column
) -> DataFrame:
    """Return customers missing from the dimension, each with the name from its first sale."""
    # Spark uses a sort-based aggregate here. Leading with the hash avoids most id comparisons.
    candidates = sales.groupBy(F.hash("customer_id").alias("_hash"), "customer_id").agg(
        F.min_by("customer_name", position).alias("customer_name"),
        F.min(position).alias("first_seen"),
    )
    return exclude_existing_keys(candidates.drop("_hash"), dim_customer, "customer_id")


def find_new_products(
    sales: DataFrame, dim_product: DataFrame, position: Column, after: int
) -> DataFrame:
    """Return new product descriptions, with ids assigned from ``after + 1`` in first-seen order."""
    description = F.coalesce("item_description", F.lit(UNKNOWN)).alias(
        "item_description"
    )
    candidates = sales.groupBy(description).agg(F.min(position).alias("first_seen"))
    new_products = exclude_existing_keys(
        candidates, build_product_id_lookup(dim_product), "item_description"
    )
    return number_rows(new_products, ["first_seen"], "product_id", after)


def find_new_sale_dates(
    sales: DataFrame, dim_date: DataFrame, position: Column
) -> DataFrame:
    """Return sale dates missing from the dimension, with all calendar attributes."""
    # Filter nulls on the aggregate so that Spark does not reparse the dates in a pushed-down filter.
    first_seen = F.min(F.when(F.isnotnull("issue_date"), position)).alias("first_seen")
    sale_dates = (
        sales.groupBy("issue_date").agg(first_seen).filter("first_seen IS NOT NULL")
    )
    candidates = sale_dates.select(
        *calendar_attributes(F.col("issue_date")), "first_seen"
    )
    return exclude_existing_keys(candidates, dim_date, "date_id")


def find_new_calendar_dates(
    dim_date: DataFrame, start: datetime.date, end: datetime.date
) -> DataFrame:
    """Return missing dates from ``start`` through ``end``; empty if the range is reversed."""
    offsets = dim_date.sparkSession.range(
        max((end - start).days + 1, 0), numPartitions=1
    )
    day = F.date_add(F.lit(start.isoformat()).cast("date"), F.col("id").cast("int"))
    return exclude_existing_keys(
        offsets.select(calendar_attributes(day)), dim_date, "date_id"
    )


def backfill_date_attributes(dim_date: DataFrame) -> DataFrame:
    """Fill null calendar attributes from ``full_date``, falling back to ``date_id``."""
    day = F.coalesce("full_date", date_from_key(F.col("date_id")))
    derived = dim_date.withColumn("day", day).withColumn(
        "derived", F.struct(calendar_attributes(F.col("day")))
    )
    return derived.select(
        [F.coalesce(c, f"derived.{c}").alias(c) for c in DIM_DATE.names]
    )


def build_placeholder_rows(
    facts: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Build a placeholder dimension row for each orphaned foreign key in the facts.

    Product descriptions include the id, so that they are not later merged as duplicates.
    """
    orphan_keys = exclude_existing_keys(
        facts.select(key).dropna().distinct(), dimension, key
    )
    if key == "customer_id":
        return orphan_keys.withColumn("customer_name", F.lit(UNKNOWN))
    if key == "product_id":
        return orphan_keys.withColumn(
            "item_description", F.format_string(f"{UNKNOWN} %d", key)
        )
    _, *attributes = calendar_attributes(date_from_key(F.col(key)))
    return orphan_keys.select(key, *attributes)


def derive_customers_from_names(raw: DataFrame) -> DataFrame:
    """Build a customer dimension from raw names alone, for exports without ids.

    Each customer is named by its earliest spelling; ``spellings`` counts the distinct variants.
    """
    spellings = (
        raw.dropna(subset="customer_name")
        .groupBy("customer_name")
        .agg(F.min("row_id").alias("first_seen"))
    )
    name = F.coalesce(null_if_in(F.col("customer_name"), ""), F.lit(UNKNOWN))
    return spellings.groupBy(
        derive_customer_id(lower(strip(name))).alias("customer_id")
    ).agg(
        F.min_by("customer_name", "first_seen").alias("customer_name"),
        F.count("*").alias("spellings"),
    )


def build_product_id_lookup(dim_product: DataFrame) -> DataFrame:
    """Map each stored description to its lowest ``product_id``."""
    return dim_product.groupBy("item_description").agg(
        F.min("product_id").alias("product_id")
    )


def with_product_id(rows: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Add ``product_id`` by exact match on the description; null if unmatched."""
    lookup = build_product_id_lookup(dim_product)
    if fits_broadcast(dim_product.select(lookup.columns)):
        lookup = F.broadcast(lookup)
    return join_lookup(rows.drop("product_id"), lookup, "item_description")


def with_lenient_product_id(rows: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Add ``lenient_product_id`` by description, ignoring case, accents and trailing spaces."""
    join_key = F.rtrim(fold_case_and_accents(F.col("item_description"))).alias(
        "_folded"
    )
    lookup = dim_product.groupBy(join_key).agg(
        F.min("product_id").alias("lenient_product_id")
    )
    return join_lookup(rows.select("*", join_key), lookup, "_folded").drop("_folded")


def with_dimension_keys(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Add ``product_id`` and ``date_id``; a sale without description or date gets a null key."""
    return with_product_id(sales, dim_product).withColumn(
        "date_id", date_key(F.col("issue_date"))
    )


def with_fact_defaults(facts: DataFrame) -> DataFrame:
    """Fill missing customers, quantities, totals and statuses; flag those rows in ``was_changed``."""
    filled = {
        "customer_id": F.coalesce(
            null_if_in(F.col("customer_id"), ""), derive_customer_id(F.lit(UNKNOWN))
        ),
        "qty": F.coalesce("qty", F.lit(0)),
        "total": F.coalesce("total", F.lit(0)),
        "status": F.coalesce(null_if_in(F.col("status"), ""), F.lit(DEFAULT_STATUS)),
    }
    was_changed = F.struct(*filled) != F.struct(
        *(c.alias(name) for name, c in filled.items())
    )
    return facts.withColumns({**filled, "was_changed": was_changed})
