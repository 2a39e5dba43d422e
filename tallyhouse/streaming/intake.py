"""Streaming ingestion jobs: CSV parsing, cleaning and routing, and deduplication."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.etl import REJECTED_TABLE
from tallyhouse.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_fields
from tallyhouse.operators.dedup import deduplicate_with_counts
from tallyhouse.operators.integrity import with_rejection_reasons
from tallyhouse.operators.joins import broadcast_if_fits
from tallyhouse.schemas import EXPORTED_ROWS, INVOICE_FIELDS
from tallyhouse.sources.csv_folders import check_input
from tallyhouse.sources.csv_records import read_lines
from tallyhouse.sources.legacy_csv import parse_exports
from tallyhouse.streaming.runner import (
    create_file_stream_reader,
    create_warehouse_writer,
)
from tallyhouse.warehouse.loader import QUARANTINE_TABLE
from tallyhouse.warehouse.store import Transaction, Warehouse
from tallyhouse.workspace import run_concurrently, map_concurrently, materialize

EXPORTED_TABLE = "exported_rows"
CLEAN_TABLE = "clean_rows"
MESSAGES_TABLE = "messages"
SEEN_TABLE = "seen_messages"

MESSAGE_FIELDS = ("sent_at", *INVOICE_FIELDS)

_DIGEST_BITS = 256
# Zstandard halves the size of hex digests, whereas Snappy does not compress them.
_DIGEST_PARQUET_OPTIONS = {"compression": "zstd"}


def ingest_csv(input_dir: str, warehouse: Warehouse) -> DataStreamWriter:
    """Append the records of each incoming CSV file to ``exported_rows`` or ``rejected_records``.

    Files must appear atomically and never be modified. Each is read once, using its own header.
    """
    spark = warehouse.spark

    def ingest_batch(txn: Transaction, lines: DataFrame) -> None:
        exports = parse_exports(lines, input_dir)
        tables = {EXPORTED_TABLE: exports.rows(), REJECTED_TABLE: exports.rejected()}
        map_concurrently(spark, tables, lambda name: txn.append(name, tables[name]))

    check_input(spark, input_dir)
    with warehouse.change() as txn:
        txn.create(EXPORTED_TABLE, EXPORTED_ROWS)
    return create_warehouse_writer(
        read_lines(create_file_stream_reader(spark), input_dir),
        warehouse,
        EXPORTED_TABLE,
        ingest_batch,
    )


def clean_and_route(
    raw: DataFrame, warehouse: Warehouse, rules: CleaningRules = DEFAULT_RULES
) -> DataStreamWriter:
    """Clean rows, appending valid ones to ``clean_rows`` and invalid ones to ``quarantine``."""

    def route_batch(txn: Transaction, batch: DataFrame) -> None:
        target_table = F.when(F.col("reasons") == "", CLEAN_TABLE).otherwise(
            QUARANTINE_TABLE
        )
        routed = batch.withColumn("route", target_table)
        txn.append_routed(routed, "route", [CLEAN_TABLE, QUARANTINE_TABLE])

    validated = with_rejection_reasons(clean_fields(raw, rules))
    return create_warehouse_writer(validated, warehouse, CLEAN_TABLE, route_batch)


def drop_resends(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Deduplicate rows on ``sent_at`` and the invoice fields, and append them to ``messages``.

    Duplicates can arrive arbitrarily late, so ``seen_messages`` retains every message's timestamp
    and digest indefinitely. That table is sorted by timestamp, so a micro-batch reads only the
    files covering its timestamps. It is then compared only against messages with exactly those
    timestamps, which are usually few.
    """

    def append_new_messages(txn: Transaction, batch: DataFrame) -> None:
        digest = F.sha2(F.to_json(F.struct(*INVOICE_FIELDS)), _DIGEST_BITS)
        dedup_key = F.concat_ws(" ", "sent_at", digest).alias("key")
        txn.create(SEEN_TABLE, batch.select(dedup_key).schema)
        new_messages = deduplicate_with_counts(batch, MESSAGE_FIELDS)
        if txn.was_written(SEEN_TABLE):
            seen_keys = broadcast_if_fits(_read_seen_keys_for_batch(txn, batch))
            new_messages = (
                new_messages.select("*", dedup_key)
                .join(seen_keys, "key", "left_anti")
                .drop("key")
            )
        appended = txn.append(MESSAGES_TABLE, new_messages)
        new_keys = materialize(
            appended.select(dedup_key), "keys", **_DIGEST_PARQUET_OPTIONS
        )
        txn.upsert(
            SEEN_TABLE,
            new_keys,
            "key",
            displacing=new_keys.limit(0),
            **_DIGEST_PARQUET_OPTIONS
        )

    return create_warehouse_writer(raw, warehouse, MESSAGES_TABLE, append_new_messages)


def _read_seen_keys_for_batch(txn: Transaction, batch: DataFrame) -> DataFrame:
    """Read and materialize the previously seen keys whose timestamp occurs in the micro-batch."""
    # A key is "<timestamp> <digest>", or just the digest when the timestamp is null.
    prefix = F.concat_ws(" ", "sent_at", F.lit("")).alias("start")
    batch_prefixes = materialize(
        batch.select("sent_at").distinct().select(prefix), "times"
    )
    candidates = txn.read_starting_with(SEEN_TABLE, batch_prefixes.toDF("key"), "key")
    stored_prefix = F.left("key", F.length("key") - _DIGEST_BITS // 4)
    seen_keys = candidates.join(
        broadcast_if_fits(batch_prefixes), stored_prefix == F.col("start"), "left_semi"
    )
    return materialize(seen_keys, "seen", **_DIGEST_PARQUET_OPTIONS)
