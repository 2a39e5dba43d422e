"""Jobs that replay a stored table through a streaming job and return its sink table.

The source table arrives as files in several batches. The stream stops after each batch and
resumes from its checkpoint for the next.
"""

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.plans.outputs import create_warehouse
from tallyhouse.schemas import INVOICE_FIELDS
from tallyhouse.sources.tables import read_table
from tallyhouse.star import LABELLED_SALE_COLUMNS
from tallyhouse.streaming import intake, invoices, metrics
from tallyhouse.streaming.runner import replay, replay_files, create_stateful_session
from tallyhouse.warehouse.loader import QUARANTINE_TABLE
from tallyhouse.warehouse.store import Warehouse

_ARRIVAL_ORDER_COLUMNS = {"raw_invoices": "row_id", "fact_sales": "sale_id"}
# State keyed by day stays small regardless of input volume.
_DAILY_STATE_PARTITIONS = 2


def _replay_into_warehouse(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    table: str,
    job: Callable[..., DataStreamWriter],
    *arguments: object,
) -> Warehouse:
    warehouse = create_warehouse(spark, output)
    source_df = read_table(spark, data_dir, table)
    replay(
        source_df,
        _ARRIVAL_ORDER_COLUMNS[table],
        lambda stream_df: job(stream_df, warehouse, *arguments),
    )
    return warehouse


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each incoming CSV file once, using its own header, and return the accepted rows."""
    warehouse = create_warehouse(spark, output)
    archived_csv_df = read_table(spark, data_dir, "invoice_csv")
    replay_files(archived_csv_df, lambda source: intake.ingest_csv(source, warehouse))
    return warehouse.read(intake.EXPORTED_TABLE)


def stream_load_star(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming rows into a star schema, replacing restated invoices."""
    warehouse = _replay_into_warehouse(
        spark, data_dir, output, "raw_invoices", invoices.load_star
    )
    return warehouse.star().flatten().select("row_id", *LABELLED_SALE_COLUMNS)


def stream_clean_and_route(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean incoming rows, route them to the clean or quarantine table, and return the union."""
    warehouse = _replay_into_warehouse(
        spark, data_dir, output, "raw_invoices", intake.clean_and_route
    )
    columns = ["row_id", *INVOICE_FIELDS]
    cleaned_df = warehouse.read(intake.CLEAN_TABLE).selectExpr(
        *columns, "'clean' AS route", "'' AS reasons"
    )
    return cleaned_df.union(
        warehouse.read(QUARANTINE_TABLE).selectExpr(*columns, "'quarantine'", "reasons")
    )


def stream_drop_resends(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate incoming messages, regardless of how often or how late they are resent."""
    warehouse = _replay_into_warehouse(
        spark, data_dir, output, "raw_invoices", intake.drop_resends
    )
    return warehouse.read(intake.MESSAGES_TABLE).select(
        "row_id", *intake.MESSAGE_FIELDS
    )


def stream_sales_by_month(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update monthly sales counts and totals as facts arrive."""
    spark = create_stateful_session(spark, _DAILY_STATE_PARTITIONS)
    dim_date = read_table(spark, data_dir, "dim_date")
    warehouse = _replay_into_warehouse(
        spark, data_dir, output, "fact_sales", metrics.track_monthly_sales, dim_date
    )
    return warehouse.read(metrics.MONTHLY_TABLE)


def stream_top_customers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Update the ranking of the top five customers as facts arrive."""
    spark = create_stateful_session(spark, state_partitions)
    dim_customer = read_table(spark, data_dir, "dim_customer")
    warehouse = _replay_into_warehouse(
        spark, data_dir, output, "fact_sales", metrics.track_top_customers, dim_customer
    )
    return warehouse.read(metrics.RANKING_TABLE)


def stream_pending_by_customer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each customer's outstanding balance as invoices are issued, paid and corrected."""
    warehouse = _replay_into_warehouse(
        spark, data_dir, output, "raw_invoices", invoices.track_balances
    )
    return warehouse.read(invoices.BALANCES_TABLE)


def stream_intake_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track daily counts of incoming rows and data quality defects."""
    spark = create_stateful_session(spark, _DAILY_STATE_PARTITIONS)
    warehouse = _replay_into_warehouse(
        spark, data_dir, output, "raw_invoices", metrics.track_intake_quality
    )
    return warehouse.read(metrics.QUALITY_TABLE).select(
        "sent_day",
        "rows_in",
        "bad_dates",
        "imputed_totals",
        "derived_ids",
        "defaulted_statuses",
    )


def stream_payment_tracking(
    spark: SparkSession,
    data_dir: str,
    term: datetime.timedelta = invoices.PAYMENT_TERM,
    output: str | None = None,
) -> DataFrame:
    """Match each pending invoice with its payment as rows arrive, and flag overdue ones."""
    warehouse = _replay_into_warehouse(
        spark, data_dir, output, "raw_invoices", invoices.track_payments, term
    )
    return warehouse.read(invoices.OUTCOMES_TABLE).drop("open_until")
