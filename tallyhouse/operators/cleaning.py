"""Transform raw invoice rows into typed, deduplicated sales."""

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import amounts, dates
from tallyhouse.functions.customers import UNKNOWN, derive_customer_id
from tallyhouse.functions.status import (
    DEFAULT_STATUS,
    STATUS_KEYWORDS,
    StatusKeywords,
    match_status,
)
from tallyhouse.functions.text import lower, null_if_in, quoted, strip, upper
from tallyhouse.operators.dedup import first_per_key, prune_hot_keys
from tallyhouse.operators.dimensions import invoice_order, null_invoice_tiebreaker
from tallyhouse.schemas import AMOUNT_TYPE, INVOICE_FIELDS

# Ingestion metadata columns, which describe the delivery rather than the sale.
DELIVERY_COLUMNS = ("row_id", "batch_no", "sent_at", "file_name", "data_no")

# Optional audit columns that cleaning can add alongside the cleaned fields.
AUDIT_COLUMNS = (
    "legacy_date",
    "stated_total",
    "was_imputed",
    "id_derived",
    "status_defaulted",
)


@dataclass(frozen=True)
class CleaningRules:
    """Configuration options for cleaning.

    Attributes:
        date_policy: ``legacy`` swaps day and month as the old loader did; ``iso`` does not.
        pivot_year: Two-digit years resolve to within fifty years of this year.
        status_words: The keywords that map to each standard payment status.
        collapse_null_keys: Treat all rows without an invoice id as versions of one invoice.
    """

    date_policy: dates.DatePolicy = "iso"
    pivot_year: int = dates.PIVOT_YEAR
    status_words: StatusKeywords = STATUS_KEYWORDS
    collapse_null_keys: bool = False


DEFAULT_RULES = CleaningRules()


def add_missing_columns(raw: DataFrame) -> DataFrame:
    """Add a null string column for each invoice field missing from the schema."""
    existing_columns = {name.lower() for name in raw.columns}
    missing = [name for name in INVOICE_FIELDS if name not in existing_columns]
    return (
        raw.withColumns(dict.fromkeys(missing, F.lit(None).cast("string")))
        if missing
        else raw
    )


def _with_codegen_barrier(value: Column) -> Column:
    """Wrap a value in a no-op that excludes its projection from whole-stage codegen.

    Fused into one method, the cleaning rules exceed the JVM's 8,000-byte JIT compilation limit
    and run three times slower. Spark does not fuse a projection that contains a lambda.
    """
    return F.when(F.exists(F.array(F.lit(True)), lambda x: x), value)


@functools.cache
def _build_projections(rules: CleaningRules) -> tuple[dict[str, Column], ...]:
    """Build the cleaning rules as three projections to avoid repeating expensive expressions."""
    normalize_exprs = {
        "issue_date": dates.extract_date_token(F.col("issue_date")),
        "customer_id": upper(strip(F.col("customer_id"))),
        "customer_name": lower(strip(F.col("customer_name"))),
        "item_description": strip(F.col("item_description")),
        "qty": amounts.extract_numeric_string(F.col("qty")),
        "unit_price": amounts.extract_amount_string(F.col("unit_price")),
        "total": amounts.extract_amount_string(F.col("total")),
    }
    parse_exprs = {
        "issue_date": _with_codegen_barrier(
            dates.parse_date_fields(F.col("issue_date"))
        ),
        "customer_id": null_if_in(F.col("customer_id"), "", "NAN"),
        "customer_name": F.coalesce(
            null_if_in(F.col("customer_name"), "nan"), F.lit(UNKNOWN)
        ),
        "item_description": null_if_in(F.col("item_description"), "", "nan"),
        "qty": F.coalesce(amounts.to_quantity(F.col("qty")), F.lit(0)),
        "unit_price": amounts.to_price(F.col("unit_price")),
        "total": amounts.to_price(F.col("total")),
        "status": match_status(F.col("status"), rules.status_words),
    }
    is_total_missing = F.coalesce("total", F.lit(0)) == 0
    computed_total = F.col("qty") * F.coalesce("unit_price", F.lit(0))
    name_to_hash = F.coalesce(null_if_in(F.col("customer_name"), ""), F.lit(UNKNOWN))
    finalize_exprs = {
        "issue_date": dates.resolve_date(
            F.col("issue_date"), rules.date_policy, rules.pivot_year
        ),
        "customer_id": F.coalesce("customer_id", derive_customer_id(name_to_hash)),
        "total": F.when(is_total_missing, computed_total)
        .otherwise(F.col("total"))
        .try_cast(AMOUNT_TYPE),
        "status": F.coalesce("status", F.lit(DEFAULT_STATUS)),
        "legacy_date": dates.resolve_date(
            F.col("issue_date"), "legacy", rules.pivot_year
        ),
        "stated_total": F.col("total"),
        "was_imputed": is_total_missing,
        "id_derived": F.col("customer_id").isNull(),
        "status_defaulted": F.col("status").isNull(),
    }
    return normalize_exprs, parse_exprs, finalize_exprs


def clean_fields(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES, audit: Sequence[str] = ()
) -> DataFrame:
    """Replace the invoice fields with cleaned values. Drops no rows and supports streaming.

    Unparseable dates and prices become null and unparseable quantities 0. A missing or zero total
    is computed, a missing customer id is derived from the name, and an unknown status defaults to
    pending. ``invoice_id`` and all other columns pass through. ``audit`` lists the
    ``AUDIT_COLUMNS`` to add.
    """
    if unknown := set(audit) - set(AUDIT_COLUMNS):
        raise ValueError(f"Unknown audit columns: {sorted(unknown)}")
    target_columns = {*INVOICE_FIELDS, *audit}
    df = add_missing_columns(raw)
    for projection in _build_projections(rules):
        df = df.withColumns(
            {name: c for name, c in projection.items() if name in target_columns}
        )
    return df


def get_latest_versions(raw: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the raw row with the highest ``row_id`` for each invoice id."""
    return first_per_key(raw, ["invoice_id", *within], [F.desc("row_id")])


def deduplicate_by_content(
    raw: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    within: Sequence[str] = (),
    order: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Deduplicate rows by their cleaned content, keeping the first raw row of each group."""
    content_columns = [
        quoted(name) for name in raw.columns if name not in DELIVERY_COLUMNS
    ]
    cleaned = clean_fields(raw.withColumn("_raw", F.struct("*")), rules)
    return first_per_key(cleaned, [*content_columns, *within], order).select("_raw.*")


def clean_sales(
    raw: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    audit: Sequence[str] = (),
    within: Sequence[str] = (),
    ranged_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Deduplicate to one row per sale and clean its fields.

    ``row_id`` is the arrival order: unique, and of any sortable type. The latest row of each
    invoice is kept. Rows without an invoice id are deduplicated by content, keeping the first.
    Cleaning runs last, so it is evaluated only for the remaining rows and the columns in use.

    Args:
        raw: Rows with ``row_id`` and any of the invoice fields as strings.
        rules: The cleaning configuration.
        audit: The ``AUDIT_COLUMNS`` to add.
        within: Columns that scope deduplication, e.g. to deduplicate each delivery separately.
        ranged_by: The caller's downstream sort order over uncleaned columns, if any. Spark samples
            the input of a sort; range partitioning by it makes that happen before cleaning.
    """
    raw = add_missing_columns(raw)
    if rules.collapse_null_keys:
        deduped = get_latest_versions(raw, within)
    else:
        invoices = get_latest_versions(raw.filter("invoice_id IS NOT NULL"), within)
        deduped = invoices.union(
            deduplicate_by_content(raw.filter("invoice_id IS NULL"), rules, within)
        )
    return clean_fields(
        deduped.repartitionByRange(*ranged_by) if ranged_by else deduped, rules, audit
    )


def clean_sales_for_load(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES, within: Sequence[str] = ()
) -> DataFrame:
    """Clean sales like ``clean_sales``, optimized for a later sort by ``within`` and load order.

    A single shuffle both co-locates the versions of an invoice and partitions for that sort. This
    takes two extra scans of the invoice ids, so pass a materialized table.
    """
    range_columns = [*within, *invoice_order()]
    if rules.collapse_null_keys:
        return clean_sales(raw, rules, within=within, ranged_by=range_columns)
    raw = add_missing_columns(raw)
    key = [*within, "invoice_id"]
    versions = prune_hot_keys(raw.filter("invoice_id IS NOT NULL"), key, "row_id")
    null_key_rows = deduplicate_by_content(
        raw.filter("invoice_id IS NULL"), rules, within
    )
    partitioned = versions.union(null_key_rows).repartitionByRange(*range_columns)
    sale_window = Window.partitionBy(*key, null_invoice_tiebreaker())
    row_number = F.row_number().over(sale_window.orderBy(F.desc("row_id")))
    deduped = partitioned.withColumn("_place", row_number).filter(
        "_place = 1 OR invoice_id IS NULL"
    )
    return clean_fields(deduped.drop("_place"), rules)
