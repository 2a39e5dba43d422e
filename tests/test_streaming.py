"""Streaming jobs must produce the same tables regardless of batching, row order or crashes."""

import datetime
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tallyhouse.operators import integrity
from tallyhouse.plans import streams
from tallyhouse.plans.expected import load_expected_sql
from tallyhouse.schemas import DIM_CUSTOMER, FACT_SALES, RAW_INVOICES
from tallyhouse.session import settings
from tallyhouse.sources.filesystem import Folder
from tallyhouse.streaming import intake, invoices, metrics
from tallyhouse.streaming.runner import (
    run_until_caught_up,
    read_inbox,
    create_stateful_session,
)
from tallyhouse.warehouse import key_ranges
from tallyhouse.warehouse.store import Snapshot
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    make_df,
    collect_sorted,
    collect_tuples,
)


@pytest.fixture
def rough_replay(monkeypatch, tmp_path):
    """Replay rows in random order and crash between a micro-batch's commit and its checkpoint."""

    def replay(df, arrival, job):
        spark = df.sparkSession
        inbox = f"{tmp_path}/inbox"
        shuffled = collect_tuples(df)
        random.Random(9).shuffle(shuffled)
        for batch in (shuffled[:150], shuffled[150:300], shuffled[300:]):
            make_df(spark, df.schema, batch).coalesce(1).write.mode("append").parquet(
                inbox
            )
        writer = job(read_inbox(spark, inbox, df.schema, max_files=1))
        with pytest.raises(StreamingQueryException, match="power cut"):
            run_until_caught_up(writer)
        run_until_caught_up(writer)

    original_publish_text = Folder.publish_text
    commits = []

    def crash_after_second_commit(folder, name, text):
        original_publish_text(folder, name, text)
        commits.append(name)
        if len(commits) == 2:
            raise OSError("power cut")

    monkeypatch.setattr(Folder, "publish_text", crash_after_second_commit)
    monkeypatch.setattr(streams, "replay", replay)
    yield
    assert len(commits) == 3


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_clean_and_route,
        streams.stream_sales_by_month,
        streams.stream_top_customers,
        streams.stream_pending_by_customer,
        streams.stream_intake_quality,
        streams.stream_payment_tracking,
    ],
)
def test_result_is_independent_of_batching_and_arrival_order(
    spark, odd_dir, rough_replay, job
):
    assert_matches_sql(job(spark, odd_dir), load_expected_sql(job.__name__), odd_dir)


def test_drop_resends_emits_each_message_exactly_once(spark, odd_dir, rough_replay):
    messages = streams.stream_drop_resends(spark, odd_dir).drop("row_id")
    expected_sql = "SELECT DISTINCT * EXCLUDE (row_id, batch_no) FROM raw_invoices"
    assert_matches_sql(messages, expected_sql, odd_dir)


def test_streamed_star_schema_matches_clean_sales(
    spark, odd_dir, rough_replay, tmp_path, warehouse
):
    facts = streams.stream_load_star(spark, odd_dir, output=str(tmp_path))
    stable_columns = [
        "row_id",
        "invoice_id",
        "customer_id",
        "item_description",
        "qty",
        "total",
        "status",
    ]
    sales_sql = load_expected_sql("clean_sales")
    expected_sql = f"SELECT {', '.join(stable_columns)}, issue_date AS full_date FROM ({sales_sql})"
    assert_matches_sql(
        facts.select(*stable_columns, "full_date"), expected_sql, odd_dir
    )

    star = warehouse.star()
    assert integrity.find_orphan_keys(star).isEmpty()
    assert collect_sorted(integrity.uniqueness(star).filter("NOT passed")) == []
    source_names_sql = f"SELECT customer_id, customer_name FROM ({load_expected_sql('normalize_customers')})"
    names = set(collect_tuples(facts, "customer_id", "customer_name"))
    assert names <= set(connect_duckdb(odd_dir).sql(source_names_sql).fetchall())


def test_fact_upsert_preserves_sale_id_and_created_at_and_ignores_stale_versions(
    spark, warehouse, tmp_path
):
    inbox = f"{tmp_path}/inbox"

    def ingest_batch(row_id, status):
        row = {"row_id": row_id, "invoice_id": "A-1", "status": status}
        make_df(spark, RAW_INVOICES, [row]).write.mode("append").parquet(inbox)
        run_until_caught_up(
            invoices.load_star(read_inbox(spark, inbox, RAW_INVOICES), warehouse)
        )
        return collect_tuples(
            warehouse.read("fact_sales"), "sale_id", "created_at", "status"
        )

    [(sale_id, created_at, _)] = ingest_batch(5, "pending")
    assert (
        ingest_batch(9, "paid")
        == ingest_batch(7, "cancelled")
        == [(sale_id, created_at, "paid")]
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (invoices.load_star, "fact_sales"),
        (invoices.track_balances, invoices.DEBTS_TABLE),
        (invoices.track_payments, invoices.EVENTS_TABLE),
        (intake.drop_resends, intake.SEEN_TABLE),
    ],
)
def test_rows_scanned_for_small_batch_do_not_grow_with_history(
    spark, warehouse, tmp_path, monkeypatch, job, table
):
    inbox = f"{tmp_path}/inbox"
    original_scan = Snapshot._scan
    scanned_files = set()

    def spy_scan(snapshot, paths, schema):
        df = original_scan(snapshot, paths, schema)
        scanned_files.update(file for file in df.inputFiles() if f"/{table}/" in file)
        return df

    def ingest_and_count_scanned(invoice_numbers, version):
        rows = [
            (
                10_000 * version + n,
                1,
                datetime.datetime(2026, 1, 1, microsecond=n),
                f"A-{n:04}",
            )
            for n in invoice_numbers
        ]
        make_df(spark, RAW_INVOICES, rows).write.mode("append").parquet(inbox)
        scanned_files.clear()
        run_until_caught_up(job(read_inbox(spark, inbox, RAW_INVOICES), warehouse))
        return sum(pq.read_metadata(file).num_rows for file in scanned_files)

    monkeypatch.setattr(key_ranges, "FILE_ROWS", 50)
    monkeypatch.setattr(Snapshot, "_scan", spy_scan)
    ingest_and_count_scanned(range(200), 0)
    baseline = ingest_and_count_scanned([3, 4], 1)
    ingest_and_count_scanned(range(200, 2000), 0)
    assert 0 < ingest_and_count_scanned([3, 4], 2) <= baseline <= 100
    assert warehouse.read(table).count() == 2000


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (invoices.load_star, "fact_sales"),
        (invoices.track_balances, invoices.DEBTS_TABLE),
        (invoices.track_payments, invoices.OUTCOMES_TABLE),
        (intake.drop_resends, intake.MESSAGES_TABLE),
    ],
)
def test_resend_batched_with_new_min_invoice_id_is_not_duplicated(
    spark, warehouse, tmp_path, monkeypatch, job, table
):
    inbox = f"{tmp_path}/inbox"

    def ingest_batch(invoice_numbers, version):
        rows = [
            {
                "row_id": 100 * version + n,
                "sent_at": datetime.datetime(2026, 1, 1, minute=n),
                "invoice_id": f"A-{n}",
                "status": "pending",
            }
            for n in invoice_numbers
        ]
        make_df(spark, RAW_INVOICES, rows).write.mode("append").parquet(inbox)
        run_until_caught_up(job(read_inbox(spark, inbox, RAW_INVOICES), warehouse))
        return warehouse.read(table).count()

    monkeypatch.setattr(key_ranges, "FILE_ROWS", 10)
    assert ingest_batch(range(20, 40), 0) == 20
    assert ingest_batch([10, 25], 1) == 21


def test_customer_batched_with_new_min_customer_id_is_ranked_once(
    spark, warehouse, tmp_path, monkeypatch
):
    inbox = f"{tmp_path}/inbox"
    session = create_stateful_session(spark, partitions=2)
    customers = make_df(spark, DIM_CUSTOMER, [(key, key) for key in "abcde"])
    monkeypatch.setattr(key_ranges, "FILE_ROWS", 2)
    for totals in ({"b": 9, "c": 5, "d": 3, "e": 2}, {"a": 1, "b": 1}):
        facts = [{"customer_id": key, "total": total} for key, total in totals.items()]
        make_df(spark, FACT_SALES, facts).write.mode("append").parquet(inbox)
        stream_df = read_inbox(session, inbox, FACT_SALES)
        run_until_caught_up(
            metrics.track_top_customers(stream_df, warehouse, customers, limit=2)
        )
    ranking = collect_sorted(
        warehouse.read(metrics.RANKING_TABLE), "position", "customer_id", "total"
    )
    assert ranking == [(1, "b", 10), (2, "c", 5)]


def test_refund_promotes_unchanged_customer_into_ranking(spark, warehouse, tmp_path):
    inbox = f"{tmp_path}/inbox"
    session = create_stateful_session(spark, partitions=3)
    customers = make_df(spark, DIM_CUSTOMER, [(key, key) for key in "abc"])

    def ingest_batch(**totals):
        facts = [{"customer_id": key, "total": total} for key, total in totals.items()]
        make_df(spark, FACT_SALES, facts).write.mode("append").parquet(inbox)
        stream_df = read_inbox(session, inbox, FACT_SALES)
        run_until_caught_up(
            metrics.track_top_customers(stream_df, warehouse, customers, limit=2)
        )
        return collect_sorted(
            warehouse.read(metrics.RANKING_TABLE), "position", "customer_id", "total"
        )

    assert ingest_batch(a=9, b=5, c=3, unknown=99) == [(1, "a", 9), (2, "b", 5)]
    assert ingest_batch(a=-7) == [(1, "b", 5), (2, "c", 3)]
    assert len(list(tmp_path.glob("warehouse/_streams/*/state/0/*/2.changelog"))) == 3


@pytest.mark.parametrize(("threshold", "sales_written"), [("10m", 103), ("-1", 105)])
def test_sales_are_rewritten_only_if_matches_cannot_be_broadcast(
    spark, warehouse, tmp_path, written, threshold, sales_written
):
    inbox = f"{tmp_path}/inbox"

    def ingest_batch(versions):
        rows = [
            {"row_id": row_id, "invoice_id": f"A-{n}"} for n, row_id in versions.items()
        ]
        make_df(spark, RAW_INVOICES, rows).write.mode("append").save(inbox)
        run_until_caught_up(
            invoices.load_star(read_inbox(spark, inbox, RAW_INVOICES), warehouse)
        )

    initial_versions = {n: 100 + n for n in range(100)}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        ingest_batch(initial_versions)
        ingest_batch({1: 5, 2: 500, 100: 600})
    expected = sorted(
        (f"A-{n}", row_id)
        for n, row_id in (initial_versions | {2: 500, 100: 600}).items()
    )
    assert (
        collect_sorted(warehouse.read("fact_sales"), "invoice_id", "row_id") == expected
    )
    assert written["issue_date"] == sales_written
    assert warehouse.snapshot().marks[invoices.SALE_ID_MARKER] == 102


@pytest.fixture(params=["10m", "-1"])
def stream_in(request, spark, warehouse, tmp_path):
    """Load a micro-batch into the star schema, with and without broadcast joins."""
    inbox = f"{tmp_path}/inbox"
    columns = ["row_id", "invoice_id", "customer_id", "item_description", "issue_date"]

    def ingest_batch(*rows):
        batch_df = make_df(
            spark, RAW_INVOICES, [dict(zip(columns, row)) for row in rows]
        )
        batch_df.write.mode("append").save(inbox)
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
            run_until_caught_up(
                invoices.load_star(read_inbox(spark, inbox, RAW_INVOICES), warehouse)
            )

    return ingest_batch


def test_sales_without_stale_versions_are_written_once(warehouse, stream_in, written):
    stream_in((1, "A-1", "K1", "Rope"), (2, None, "K2", "Nail"), (3,))
    stream_in(
        (4, "A-1", "K3", "Glue"), (5, None, "K2", "Nail"), (6,), (7, "A-2"), (7, "A-2")
    )
    facts = collect_sorted(warehouse.star().flatten(), "row_id", "item_description")
    assert facts == [(2, "Nail"), (3, None), (4, "Glue"), (7, None)]
    assert integrity.find_orphan_keys(warehouse.star()).isEmpty()
    assert warehouse.snapshot().marks[invoices.SALE_ID_MARKER] == 5
    assert written["issue_date"] == 7


def test_stale_versions_and_empty_batches_add_no_dimension_rows_or_keys(
    warehouse, stream_in
):
    stream_in((9, "A-1", "K1", "Rope", "2026-01-02"))
    before = [collect_sorted(table) for table in warehouse.star()]
    stream_in((5, "A-1", "K2", "Nail", "2026-01-01"))
    stream_in()
    assert [collect_sorted(table) for table in warehouse.star()] == before
    assert warehouse.snapshot().marks[invoices.SALE_ID_MARKER] == 1


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_payloads_are_written_once_when_a_timestamp_spans_files(
    spark, warehouse, tmp_path, monkeypatch, written, threshold
):
    inbox = f"{tmp_path}/inbox"
    noon = datetime.datetime(2026, 1, 1, 12)

    def ingest_batch(timestamps, count):
        rows = [
            (n, 1, sent_at, f"A-{n}") for sent_at in timestamps for n in range(count)
        ]
        make_df(spark, RAW_INVOICES, rows).write.mode("append").save(inbox)
        run_until_caught_up(
            intake.drop_resends(read_inbox(spark, inbox, RAW_INVOICES), warehouse)
        )
        return {row[2:] for row in rows}

    monkeypatch.setattr(key_ranges, "FILE_ROWS", 4)
    timestamps = [noon, noon.replace(microsecond=500)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        sent = (
            ingest_batch([None, *timestamps], 10)
            | ingest_batch(timestamps, 11)
            | ingest_batch([None], 11)
        )
    emitted = collect_tuples(
        warehouse.read(intake.MESSAGES_TABLE), "sent_at", "invoice_id"
    )
    assert set(emitted) == sent and len(emitted) == written["remarks"] == 33
