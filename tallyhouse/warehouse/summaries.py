"""A monthly summary table, refreshed incrementally without reprocessing old facts."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import sum_amounts
from tallyhouse.reports.revenue import dated_sales
from tallyhouse.warehouse.store import Warehouse
from tallyhouse.workspace import materialize, scratch_scope

SUMMARY_TABLE = "monthly_summary"
PROGRESS_MARKER = "monthly_summary_through"


def refresh_monthly_summary(
    warehouse: Warehouse,
    facts: DataFrame,
    dim_date: DataFrame,
    before: datetime.datetime | None = None,
) -> DataFrame:
    """Merge the facts appended since the last refresh into the summary, and return it.

    The first refresh defers facts created at or after ``before`` to the second; later refreshes
    ignore ``before``. ``new_sales`` counts the sales added to each month by the last non-empty
    refresh; a refresh with no new facts leaves the summary unchanged. The high-water mark is
    ``sale_id``, so loads must assign IDs above the existing ones and must not modify stored facts.
    """
    sale_id = F.col("sale_id")
    created_at = F.col("created_at")
    with scratch_scope(), warehouse.change() as txn:
        is_first_refresh = PROGRESS_MARKER not in txn.marks
        watermark, previous_cutoff = txn.marks.get(PROGRESS_MARKER, (None, None))
        cutoff = before.isoformat() if before and is_first_refresh else None
        if watermark is not None:
            facts = facts.filter(
                (sale_id > watermark) | (created_at >= previous_cutoff)
            )
        watermark = facts.agg(F.greatest(F.max(sale_id), F.lit(watermark))).first()[0]
        batch_df = facts.filter(
            (sale_id <= watermark) & ~(created_at >= cutoff).eqNullSafe(True)
        )
        monthly_df = materialize(
            _aggregate_by_month(dated_sales(batch_df, dim_date)), "new-months"
        )
        if is_first_refresh:
            txn.replace(
                SUMMARY_TABLE,
                monthly_df.withColumn("new_sales", F.lit(0).cast("bigint")),
            )
        elif not monthly_df.isEmpty():
            increment_df = monthly_df.withColumn("new_sales", F.col("sales"))
            txn.replace(SUMMARY_TABLE, _merge(txn.read(SUMMARY_TABLE), increment_df))
        txn.marks[PROGRESS_MARKER] = [watermark, cutoff]
    return warehouse.read(SUMMARY_TABLE)


def _aggregate_by_month(sales: DataFrame) -> DataFrame:
    return sales.groupBy("month_start").agg(
        F.count("*").alias("sales"),
        F.coalesce(F.sum("qty"), F.lit(0)).alias("units"),
        sum_amounts("total").alias("revenue"),
    )


def _merge(existing_df: DataFrame, increment_df: DataFrame) -> DataFrame:
    return (
        existing_df.withColumn("new_sales", F.lit(0))
        .unionByName(increment_df)
        .groupBy("month_start")
        .agg(
            F.sum("sales").alias("sales"),
            F.sum("units").alias("units"),
            sum_amounts("revenue").alias("revenue"),
            F.sum("new_sales").alias("new_sales"),
        )
    )
