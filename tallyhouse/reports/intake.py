"""Audit reports on an export's contents and the effects of cleaning and loading it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import sum_amounts, or_zero
from tallyhouse.functions.status import normalize_status
from tallyhouse.functions.text import strip, upper
from tallyhouse.operators.cleaning import (
    AUDIT_COLUMNS,
    clean_fields,
    clean_sales,
    deduplicate_by_content,
    get_latest_versions,
)
from tallyhouse.operators.dedup import latest_per_key
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordering import with_running_columns
from tallyhouse.schemas import INVOICE_FIELDS
from tallyhouse.workspace import materialize

# Cleaned fields tracked for changes in the version history.
TRACKED_FIELDS = tuple(
    name for name in INVOICE_FIELDS if name not in ("invoice_id", "remarks")
)

# SQL predicate for each defect type, evaluated on rows cleaned with all audit columns.
DEFECTS = {
    "bad_dates": "issue_date IS NULL",
    "bad_prices": "unit_price IS NULL",
    "imputed_totals": "was_imputed",
    "derived_ids": "id_derived",
    "missing_items": "item_description IS NULL",
    "defaulted_statuses": "status_defaulted",
}


def count_defects(raw_df: DataFrame, group_by: Column | str) -> DataFrame:
    """Count rows and each of the ``DEFECTS`` per group. Also supports streaming DataFrames."""
    defect_counts = (
        F.count_if(F.expr(predicate)).alias(defect)
        for defect, predicate in DEFECTS.items()
    )
    cleaned_df = clean_fields(raw_df, audit=AUDIT_COLUMNS)
    return cleaned_df.groupBy(group_by).agg(
        F.count("*").alias("rows_in"), *defect_counts
    )


def audit_by_delivery(raw_df: DataFrame) -> DataFrame:
    """Report defect counts and the deduplicated row count and total for each ``batch_no``."""
    deduplicated_stats_df = (
        clean_sales(raw_df)
        .groupBy("batch_no")
        .agg(F.count("*").alias("rows_kept"), F.sum("total").alias("kept_total"))
    )
    return (
        count_defects(raw_df, "batch_no")
        .join(deduplicated_stats_df, "batch_no", "left")
        .select(
            "batch_no",
            "rows_in",
            F.coalesce("rows_kept", F.lit(0)).alias("rows_kept"),
            or_zero("kept_total").alias("kept_total"),
            *DEFECTS,
        )
    )


def monthly_revenue_by_date_policy(raw_df: DataFrame) -> DataFrame:
    """Compare monthly invoice counts and revenue using correct and legacy (swapped) dates."""
    month_pairs_df = (
        clean_sales(raw_df, audit=["legacy_date"])
        .groupBy(
            F.trunc("issue_date", "month").alias("iso"),
            F.trunc("legacy_date", "month").alias("legacy"),
        )
        .agg(F.count("*").alias("invoices"), F.sum("total").alias("total"))
    )

    def build_aggregations(policy: str, prefix: str) -> list[Column]:
        matches_policy = F.col("policy") == policy
        return [
            F.sum(F.when(matches_policy, F.col("invoices")).otherwise(0)).alias(
                f"{prefix}invoices"
            ),
            sum_amounts(F.when(matches_policy, F.col("total"))).alias(f"{prefix}total"),
        ]

    return (
        month_pairs_df.unpivot(
            ["invoices", "total"], ["iso", "legacy"], "policy", "start"
        )
        .filter("start IS NOT NULL")
        .groupBy(F.year("start").alias("year"), F.month("start").alias("month"))
        .agg(*build_aggregations("iso", ""), *build_aggregations("legacy", "legacy_"))
    )


def reconcile_invoices(sales_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Classify each cleaned invoice as new, restated or unchanged against its latest fact."""
    stored_invoices_df = facts_df.filter("invoice_id IS NOT NULL").selectExpr(
        "invoice_id", "sale_id", "total AS stored_total", "status AS stored_status"
    )
    match_status = (
        F.when(F.isnull("versions"), "new")
        .when(~F.col("total").eqNullSafe(F.col("stored_total")), "amount_differs")
        .when(
            F.col("status") != normalize_status(F.col("stored_status")),
            "status_differs",
        )
        .otherwise("same")
    )
    return (
        sales_df.filter("invoice_id IS NOT NULL")
        .join(latest_per_key(stored_invoices_df, order="sale_id"), "invoice_id", "left")
        .select(
            "invoice_id",
            F.coalesce("versions", F.lit(0)).alias("stored_facts"),
            F.col("total").alias("export_total"),
            "stored_total",
            F.col("status").alias("export_status"),
            "stored_status",
            match_status.alias("verdict"),
        )
    )


def version_history(raw_df: DataFrame) -> DataFrame:
    """Return every version of each repeated invoice, listing the cleaned fields that changed."""
    duplicate_ids_df = (
        raw_df.groupBy("invoice_id")
        .agg(F.count("*").alias("versions"))
        .filter("versions > 1")
    )
    tracked_values = F.struct(*TRACKED_FIELDS)
    versions_df = clean_fields(
        join_lookup(raw_df, duplicate_ids_df, "invoice_id", "inner")
    )
    history_df = with_running_columns(
        materialize(versions_df.drop("batch_no", "sent_at", "remarks"), "versions"),
        ["invoice_id"],
        ["row_id"],
        sums={"version_no": F.lit(1)},
        previous={"before": tracked_values},
    )
    changed_fields = [
        F.when(~F.col(f).eqNullSafe(F.col(f"before.{f}")), f) for f in TRACKED_FIELDS
    ]
    return history_df.select(
        "row_id",
        "invoice_id",
        "version_no",
        F.expr("version_no = versions").alias("is_last"),
        F.when(F.col("version_no") > 1, F.concat_ws(",", *changed_fields)).alias(
            "changed_fields"
        ),
        "total",
        "status",
    )


def find_sequence_gaps(invoice_ids_df: DataFrame) -> DataFrame:
    """Find missing number ranges in each series of invoice IDs such as ``FA-0001-00000042``.

    Each block of 64 consecutive numbers is packed into one bitmap before the shuffle.
    """
    normalized_id = F.col("text")
    number = F.col("number")
    suffix = F.substring_index(normalized_id, "-", -1)
    bitmaps_df = (
        invoice_ids_df.select(upper(strip(F.col("invoice_id"))).alias("text"))
        .select(
            F.left(normalized_id, F.length(normalized_id) - F.length(suffix) - 1).alias(
                "series"
            ),
            F.when(suffix.rlike(r"^\d{1,18}\z"), suffix.cast("bigint")).alias("number"),
        )
        .groupBy(
            F.when(number.isNotNull(), F.col("series")).alias("series"),
            (number - number % 64).alias("start"),
        )
        .agg(F.expr("bit_or(shiftleft(1L, CAST(number % 64 AS INT)))").alias("bits"))
        .filter("bits IS NOT NULL")
    )
    present_numbers = F.expr(
        "filter(sequence(start, start + 63), n -> getbit(bits, n - start) = 1)"
    )
    block_max = F.expr("start + length(bin(bits)) - 1")
    candidate_gaps = F.zip_with(
        F.array_prepend("present", F.col("before")),
        "present",
        lambda prev, curr: F.struct(
            (prev + 1).alias("first_missing"), (curr - 1).alias("last_missing")
        ),
    )
    return (
        with_running_columns(
            bitmaps_df, ["series"], ["start"], previous={"before": block_max}
        )
        .filter("series <> ''")
        .withColumn("present", present_numbers)
        .select("series", F.inline_outer(candidate_gaps))
        .withColumn("missing_count", F.expr("last_missing - first_missing + 1"))
        .filter("missing_count > 0")
    )


def restatements(raw_df: DataFrame) -> DataFrame:
    """Compute how each batch changed monthly revenue and pending amounts.

    To avoid cleaning the export once per batch, each superseding invoice version adds its own
    amounts and reverses those of the previous version. Each sale is first deduplicated to one
    row per batch, which bounds the size of its window partition.
    """
    total = F.coalesce("total", F.lit(0))
    ledger_entry = F.struct(
        F.trunc("issue_date", "month").alias("month_start"),
        total.alias("revenue"),
        F.when(F.col("status") != "paid", total).otherwise(0).alias("pending"),
    )
    invoices_df = get_latest_versions(
        raw_df.filter("invoice_id IS NOT NULL"), within=["batch_no"]
    )
    missing_id_df = deduplicate_by_content(
        raw_df.filter("invoice_id IS NULL"), order=["batch_no", "row_id"]
    )
    versions_df = clean_fields(invoices_df.union(missing_id_df)).select(
        "invoice_id",
        F.when(F.isnull("invoice_id"), F.col("row_id")).alias("own_row"),
        "batch_no",
        F.struct("row_id", ledger_entry.alias("entry")).alias("version"),
    )
    prior_batches_window = (
        Window.partitionBy(F.xxhash64("invoice_id"), "invoice_id", "own_row")
        .orderBy("batch_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    changes_df = (
        versions_df.withColumn("held", F.max("version").over(prior_batches_window))
        .filter("held IS NULL OR version.row_id > held.row_id")
        .selectExpr(
            "batch_no", "stack(2, 1, version.entry, -1, held.entry) AS (sign, entry)"
        )
        .filter("entry.month_start IS NOT NULL")
        .groupBy("batch_no", "entry.month_start")
        .agg(
            sum_amounts(F.expr("sign * entry.revenue")).alias("revenue_change"),
            sum_amounts(F.expr("sign * entry.pending")).alias("pending_change"),
        )
        .filter("revenue_change <> 0 OR pending_change <> 0")
    )
    cumulative_window = Window.partitionBy("month_start").orderBy("batch_no")
    return changes_df.select(
        "batch_no",
        "month_start",
        or_zero(F.sum("revenue_change").over(cumulative_window)).alias("revenue"),
        "revenue_change",
        or_zero(F.sum("pending_change").over(cumulative_window)).alias("pending"),
        "pending_change",
    )
