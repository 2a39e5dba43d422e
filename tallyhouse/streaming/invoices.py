"""Streaming jobs that track invoices across versions.

An invoice can be restated at any time, so its state is kept in warehouse tables rather than in the
streaming state store. The tables are sorted by invoice, so a micro-batch reads and rewrites only
the files covering its invoices. Since IDs are sequential, these are usually the same few files.
"""

import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tallyhouse.functions.amounts import sum_amounts
from tallyhouse.functions.status import normalize_status
from tallyhouse.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_sales
from tallyhouse.operators.joins import fits_broadcast, join_on_hashed_key, join_lookup
from tallyhouse.operators.ordering import number_rows
from tallyhouse.schemas import AMOUNT_TYPE, AMOUNT_SUM_TYPE, INVOICE_FIELDS
from tallyhouse.streaming.runner import create_warehouse_writer
from tallyhouse.warehouse import loader
from tallyhouse.warehouse.store import Transaction, Warehouse
from tallyhouse.workspace import materialize

DEBTS_TABLE = "invoice_debts"
BALANCES_TABLE = "pending_by_customer"
EVENTS_TABLE = "payment_events"
OUTCOMES_TABLE = "payment_outcomes"
SALE_ID_MARKER = "last_sale_id"
PAYMENT_WATERMARK_MARKER = "payments_known_through"

PAYMENT_TERM = datetime.timedelta(days=30)

_VERSION_SCHEMA = StructType().add("sale_key", "string").add("row_id", "long")
_DEBT_SCHEMA = (
    StructType(_VERSION_SCHEMA.fields[:])
    .add("customer_id", "string")
    .add("owed", AMOUNT_TYPE)
)
_BALANCE_SCHEMA = (
    StructType()
    .add("customer_id", "string")
    .add("unpaid_invoices", "long")
    .add("pending_total", AMOUNT_SUM_TYPE)
)
_EVENT_SCHEMA = (
    StructType()
    .add("invoice_id", "string")
    .add("state", "string")
    .add("sent_at", "timestamp_ntz")
)


def _build_keyed_sales(batch: DataFrame, rules: CleaningRules) -> DataFrame:
    """Clean a micro-batch and add a ``sale_key`` shared by all versions of a sale.

    The key is the invoice ID, falling back to a hash of the invoice fields. The hash is prefixed
    with the issue date so that sales from the same day are stored together.
    """
    invoice_key = F.concat(F.lit("#"), "invoice_id")
    content_key = F.concat_ws(
        "", "issue_date", F.sha2(F.to_json(F.struct(*INVOICE_FIELDS)), 256)
    )
    keyed_sales = clean_sales(batch, rules).withColumn(
        "sale_key", F.coalesce(invoice_key, content_key)
    )
    return loader.select_load_columns(keyed_sales, "sale_key")


def _find_upserts(
    sales: DataFrame, txn: Transaction, table: str, *columns: str
) -> tuple[DataFrame, DataFrame, bool]:
    """Return the sales to upsert, the keys of the rows they replace, and a stale-version flag.

    ``sales`` must be materialized. The replaced row's ``columns`` are returned in the ``held``
    struct. Versions are compared by ``sale_key`` and ``row_id`` only, and full rows are shuffled
    only if the matches are too large to broadcast.

    The flag is true if any invoice arrived with a version no newer than the stored one. Only then
    is a shuffled result materialized, for callers that need to read it several times.
    Otherwise, the only rows filtered out are exact duplicates of stored sales.
    """
    stored_values = F.struct(*columns).alias("held")
    candidates = txn.read_near(table, sales, "sale_key").select(
        *_VERSION_SCHEMA.names, *columns
    )
    if not txn.was_written(table):
        return (
            sales.join(
                candidates.select("sale_key", stored_values), "sale_key", "left"
            ),
            candidates,
            False,
        )

    incoming = sales.selectExpr(
        "sale_key", "row_id AS sent", "invoice_id IS NULL AS first_wins"
    )
    should_replace = F.expr("if(first_wins, sent < row_id, sent > row_id)").alias(
        "wins"
    )
    stale_count = F.expr(
        "count_if(NOT first_wins AND (sent > row_id) IS NOT TRUE)"
    ).alias("late")
    observation = Observation()
    matches = join_on_hashed_key(candidates, incoming, "sale_key", "inner").observe(
        observation, stale_count
    )
    matches = materialize(
        matches.select("sale_key", should_replace, *columns), "matches"
    )
    has_stale = observation.get["late"] > 0
    if can_broadcast := fits_broadcast(matches):
        matches = F.broadcast(matches)
    joined = sales.join(
        matches.select("sale_key", "wins", stored_values), "sale_key", "left"
    )
    upserts = joined.filter("held IS NULL OR wins").drop("wins")
    if has_stale and not can_broadcast:
        upserts = materialize(upserts, "current")
    return upserts, matches.filter("wins"), has_stale


def load_star(
    raw: DataFrame, warehouse: Warehouse, rules: CleaningRules = DEFAULT_RULES
) -> DataStreamWriter:
    """Upsert the latest version of each sale into the star schema, regardless of arrival order.

    A restated fact keeps its ``sale_id`` and ``created_at``. Facts also store their ``row_id``.

    Raises:
        ValueError: The warehouse has facts that this stream did not load.
    """
    snapshot = warehouse.snapshot()
    if snapshot.was_written("fact_sales") and SALE_ID_MARKER not in snapshot.marks:
        raise ValueError(
            f"{warehouse.root} has facts from other loads, without their versions"
        )

    def load_batch(txn: Transaction, batch: DataFrame) -> None:
        loader.create_star_tables(txn)
        txn.create("fact_sales", _VERSION_SCHEMA)
        # Dimension loading uses these temporary IDs only for ordering, so gaps are fine.
        incoming = _build_keyed_sales(batch, rules).withColumn(
            "sale_id", F.monotonically_increasing_id()
        )
        incoming = materialize(incoming, "sales")
        upserts, replaced, has_stale = _find_upserts(
            incoming, txn, "fact_sales", "sale_id", "created_at"
        )
        # Duplicates of stored sales cannot add dimension rows, but stale versions could.
        loader.extend_dimensions(txn, upserts if has_stale else incoming)
        # Assign surrogate keys after filtering, so stale versions do not consume any.
        last_sale_id = txn.marks.get(SALE_ID_MARKER, 0)
        upserts = upserts.withColumn("sale_id", F.col("held.sale_id"))
        facts = loader.build_fact_rows(
            txn, upserts, _VERSION_SCHEMA.names, F.col("held.created_at")
        )
        observation = Observation()
        facts = number_rows(
            facts.observe(observation, F.count("*").alias("keys")),
            [],
            "free_id",
            last_sale_id,
        )
        txn.marks[SALE_ID_MARKER] = last_sale_id + observation.get["keys"]
        facts = facts.withColumn("sale_id", F.coalesce("sale_id", "free_id")).drop(
            "free_id"
        )
        txn.upsert("fact_sales", facts, "sale_key", displacing=replaced)

    return create_warehouse_writer(raw, warehouse, "fact_sales", load_batch)


def track_balances(
    raw: DataFrame, warehouse: Warehouse, rules: CleaningRules = DEFAULT_RULES
) -> DataStreamWriter:
    """Maintain ``pending_by_customer``, the balance of each customer with unpaid invoices.

    Each new invoice version adds its outstanding amount and reverses that of the previous version.
    """

    def update_balances(txn: Transaction, batch: DataFrame) -> None:
        txn.create(DEBTS_TABLE, _DEBT_SCHEMA)
        txn.create(BALANCES_TABLE, _BALANCE_SCHEMA)
        amount_owed = F.when(F.col("status") != "paid", F.coalesce("total", F.lit(0)))
        sales = materialize(_build_keyed_sales(batch, rules), "sales")
        upserts, replaced, _ = _find_upserts(
            sales, txn, DEBTS_TABLE, "customer_id", "owed"
        )
        debts = materialize(
            upserts.withColumn("owed", amount_owed).select(*_DEBT_SCHEMA.names, "held"),
            "debts",
        )
        deltas = (
            debts.selectExpr(
                "stack(2, customer_id, 1, owed, held.customer_id, -1, -held.owed)"
            )
            .toDF(*_BALANCE_SCHEMA.names)
            .filter("pending_total IS NOT NULL")
        )
        net_deltas = _aggregate_balances(deltas)
        candidates = txn.read_near(BALANCES_TABLE, deltas, "customer_id")
        affected_balances = candidates.join(net_deltas, "customer_id", "left_semi")
        balances = materialize(
            _aggregate_balances(affected_balances.unionByName(net_deltas)), "balances"
        )
        txn.upsert(DEBTS_TABLE, debts, "sale_key", displacing=replaced)
        txn.upsert(
            BALANCES_TABLE, balances, "customer_id", F.col("unpaid_invoices") == 0
        )

    return create_warehouse_writer(raw, warehouse, BALANCES_TABLE, update_balances)


def _aggregate_balances(entries: DataFrame) -> DataFrame:
    return entries.groupBy("customer_id").agg(
        F.sum("unpaid_invoices").alias("unpaid_invoices"),
        sum_amounts("pending_total").alias("pending_total"),
    )


def track_payments(
    raw: DataFrame, warehouse: Warehouse, term: datetime.timedelta = PAYMENT_TERM
) -> DataStreamWriter:
    """Maintain ``payment_outcomes``, which records whether and when each pending invoice was paid.

    A paid invoice is ``paid_in_time`` or ``paid_late``, depending on ``term``. An unpaid one is
    ``open`` until any row's ``sent_at`` passes its deadline, then ``overdue``. All payments are
    retained in ``payment_events``, because a late row can move ``pending_at`` before any of them.

    Open invoices also store their deadline as a string in ``open_until``. Parquet statistics on
    that column let the scan skip files with no newly expired deadlines.
    """

    def update_outcomes(txn: Transaction, batch: DataFrame) -> None:
        prev_watermark = F.lit(txn.marks.get(PAYMENT_WATERMARK_MARKER)).cast(
            "timestamp_ntz"
        )
        watermark = batch.agg(
            F.greatest(F.max("sent_at"), prev_watermark).cast("string")
        ).first()[0]
        txn.marks[PAYMENT_WATERMARK_MARKER] = watermark
        payments = _find_first_payments(_append_events(txn, batch))
        if txn.has(OUTCOMES_TABLE):
            expired = txn.read(OUTCOMES_TABLE).filter(F.col("open_until") < watermark)
            expired = expired.join(payments, "invoice_id", "left_anti")
            payments = payments.union(expired.select(payments.columns))

        deadline = F.col("pending_at") + F.lit(term)
        outcome = (
            F.when(F.col("paid_at") <= deadline, "paid_in_time")
            .when(F.isnotnull("paid_at"), "paid_late")
            .when(deadline < F.lit(watermark).cast("timestamp_ntz"), "overdue")
            .otherwise("open")
        )
        open_until = F.when(outcome == "open", deadline.cast("string"))
        outcomes = payments.withColumns({"outcome": outcome, "open_until": open_until})
        txn.upsert(OUTCOMES_TABLE, materialize(outcomes, "outcomes"), "invoice_id")

    return create_warehouse_writer(raw, warehouse, OUTCOMES_TABLE, update_outcomes)


def _append_events(txn: Transaction, batch: DataFrame) -> DataFrame:
    """Store a micro-batch's events and return the full event history of the affected invoices."""
    txn.create(EVENTS_TABLE, _EVENT_SCHEMA)
    new_events = batch.select(
        "invoice_id", normalize_status(F.col("status")).alias("state"), "sent_at"
    )
    new_events = materialize(
        new_events.filter("invoice_id IS NOT NULL AND state IN ('pending', 'paid')"),
        "new",
    )
    candidates = txn.read_near(EVENTS_TABLE, new_events, "invoice_id")
    stored_events = join_lookup(
        candidates,
        new_events.select("invoice_id").distinct(),
        "invoice_id",
        "left_semi",
    )
    events = materialize(stored_events.union(new_events).distinct(), "events")
    txn.upsert(EVENTS_TABLE, events, "invoice_id")
    return events


def _find_first_payments(events: DataFrame) -> DataFrame:
    """Return each invoice's earliest pending timestamp and its first payment at or after it."""
    pending = events.filter("state = 'pending'")
    first_pending = pending.groupBy("invoice_id").agg(
        F.min("sent_at").alias("pending_at")
    )
    payment_time = F.expr("if(state = 'paid' AND sent_at >= pending_at, sent_at, NULL)")
    return (
        join_lookup(events, first_pending, "invoice_id", "inner")
        .groupBy("invoice_id", "pending_at")
        .agg(F.min(payment_time).alias("paid_at"))
    )
