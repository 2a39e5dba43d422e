"""Streaming aggregations that maintain metric tables using Spark's state store.

No watermarks are set, so late rows are always counted. State grows only with the number of days
or customers. Read the input using a session from ``runner.create_stateful_session``.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.reports import metrics
from tallyhouse.reports.intake import count_defects
from tallyhouse.streaming.runner import create_warehouse_writer
from tallyhouse.warehouse.store import Transaction, Warehouse
from tallyhouse.workspace import materialize

MONTHLY_TABLE = "sales_by_month"
TOTALS_TABLE = "customer_totals"
RANKING_TABLE = "top_customers"
QUALITY_TABLE = "intake_quality"


def track_monthly_sales(
    facts: DataFrame, warehouse: Warehouse, dim_date: DataFrame
) -> DataStreamWriter:
    """Maintain ``sales_by_month`` with the monthly count and total of all facts streamed so far."""

    def write_monthly_sales(txn: Transaction, daily_totals: DataFrame) -> None:
        txn.replace(MONTHLY_TABLE, metrics.days_into_months(daily_totals, dim_date))

    daily_sales = metrics.sales_by_day(facts)
    return create_warehouse_writer(
        daily_sales, warehouse, MONTHLY_TABLE, write_monthly_sales, "complete"
    )


def track_top_customers(
    facts: DataFrame,
    warehouse: Warehouse,
    dim_customer: DataFrame,
    limit: int = metrics.TOP_CUSTOMERS,
) -> DataStreamWriter:
    """Maintain the ``top_customers`` table.

    State holds every customer's total, since a refund can move any of them into the ranking.
    Each micro-batch upserts only the changed totals into ``customer_totals``. Only customers at or
    above the lowest current total of the previous top customers are then read back and ranked.
    """
    if limit < 1:
        raise ValueError(f"The limit must be positive, but is {limit}")

    def update_ranking(txn: Transaction, updated_totals: DataFrame) -> None:
        txn.upsert(TOTALS_TABLE, materialize(updated_totals, "totals"), "customer_id")
        candidates = txn.read(TOTALS_TABLE)
        if (threshold := _get_ranking_threshold(txn, limit)) is not None:
            candidates = materialize(
                candidates.filter(F.col("total") >= threshold), "contenders"
            )
        txn.replace(
            RANKING_TABLE, metrics.rank_customers(candidates, dim_customer, limit)
        )

    customer_totals = metrics.billed_by_customer(facts.dropna(subset="customer_id"))
    return create_warehouse_writer(
        customer_totals, warehouse, RANKING_TABLE, update_ranking, "update"
    )


def _get_ranking_threshold(txn: Transaction, limit: int) -> Decimal | None:
    """Return the lowest current total among the previous top customers.

    Returns None if there is no previous ranking or it has fewer than ``limit`` non-null totals.
    """
    if not txn.has(RANKING_TABLE):
        return None
    top_customers = txn.read(RANKING_TABLE).select("customer_id")
    totals = txn.read_near(TOTALS_TABLE, top_customers, "customer_id").join(
        top_customers, "customer_id"
    )
    return totals.agg(F.when(F.count("total") >= limit, F.min("total"))).first()[0]


def track_intake_quality(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain ``intake_quality`` with row and defect counts for each ``sent_at`` date."""

    def write_quality_metrics(txn: Transaction, daily_counts: DataFrame) -> None:
        txn.replace(QUALITY_TABLE, daily_counts.repartition(F.year("sent_day")))

    defect_counts = count_defects(raw, F.col("sent_at").cast("date").alias("sent_day"))
    return create_warehouse_writer(
        defect_counts, warehouse, QUALITY_TABLE, write_quality_metrics, "complete"
    )
