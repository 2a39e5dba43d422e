"""Resumable, sequential loading of deliveries, which are batches identified by ``batch_no``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean_sales_for_load,
)
from tallyhouse.operators.dimensions import load_order
from tallyhouse.operators.ordering import number_rows
from tallyhouse.schemas import DIMENSIONS
from tallyhouse.warehouse import loader
from tallyhouse.warehouse.store import Transaction, Warehouse
from tallyhouse.workspace import map_concurrently, materialize, scratch_scope

COMPLETED_DELIVERIES_MARKER = "complete_deliveries"


class LoadStopped(Exception):
    """Raised when a load is stopped early. The delivery in progress is rolled back."""


def complete_deliveries(warehouse: Warehouse) -> list[int]:
    """Return the batch numbers of the completed deliveries, in load order."""
    return list(warehouse.snapshot().marks.get(COMPLETED_DELIVERIES_MARKER, []))


@scratch_scope()
def load_deliveries(
    warehouse: Warehouse,
    raw: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    should_stop: Callable[[int], bool] = lambda batch_no: False,
) -> list[int]:
    """Load each pending ``batch_no`` in its own transaction, and return the loaded batch numbers.

    A delivery's rows and its completion marker are committed atomically, so an interrupted run
    never loses or duplicates a sale. All pending deliveries are cleaned, assigned IDs and compared
    with the dimensions in one pass; each transaction then reads only its own range of the result.

    Raises:
        LoadStopped: If another job modified the warehouse or ``should_stop`` returned true. The
            callback is checked before writing each delivery's facts, the slowest step, so that a
            run can stay within a maintenance window.
    """
    with warehouse.change() as txn:
        loader.create_star_tables(txn)
        txn.create("fact_sales", raw.select("batch_no").schema)
    snapshot = warehouse.snapshot()
    pending = raw.filter(~F.col("batch_no").isin(complete_deliveries(warehouse)))
    order_by = ["batch_no", *load_order()]
    cleaned = clean_sales_for_load(pending, rules, within=["batch_no"])
    max_sale_id = loader.last_sale_id(snapshot)
    sales = number_rows(
        loader.select_load_columns(cleaned, "batch_no"),
        order_by,
        "sale_id",
        max_sale_id,
    )
    deliveries = sorted(
        sales.groupBy("batch_no").agg(F.min("sale_id"), F.max("sale_id")).collect()
    )

    def stage_new_rows(dimension: str) -> DataFrame:
        return materialize(
            loader.find_new_dimension_rows(
                snapshot, dimension, sales, F.col("sale_id")
            ),
            dimension,
        )

    new_rows = map_concurrently(warehouse.spark, DIMENSIONS, stage_new_rows)
    for expected_version, (batch_no, first_id, last_id) in enumerate(
        deliveries, snapshot.version + 1
    ):
        with warehouse.change() as txn:
            if txn.version != expected_version:
                raise LoadStopped(
                    "Another job changed the warehouse; start the load again"
                )
            _insert_due_dimension_rows(
                txn, new_rows, F.col("first_seen").between(first_id, last_id)
            )
            if should_stop(batch_no):
                raise LoadStopped(f"Stopped in delivery {batch_no}")
            delivery = sales.filter(F.col("batch_no") == batch_no)
            txn.append(
                "fact_sales", loader.build_fact_rows(txn, delivery, ["batch_no"])
            )
            txn.marks.setdefault(COMPLETED_DELIVERIES_MARKER, []).append(batch_no)
    return [delivery.batch_no for delivery in deliveries]


def _insert_due_dimension_rows(
    txn: Transaction, new_rows: dict[str, DataFrame], condition: Column
) -> None:
    inserts = {dimension: df.filter(condition) for dimension, df in new_rows.items()}
    map_concurrently(
        txn.spark,
        inserts,
        lambda dimension: loader.insert(txn, dimension, inserts[dimension]),
    )
