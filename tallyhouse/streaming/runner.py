"""File-based streaming with exactly-once micro-batch writes to a warehouse."""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from tallyhouse.sources.csv_folders import NAMES_TABLE, write_records
from tallyhouse.sources.filesystem import Folder
from tallyhouse.warehouse.store import Transaction, Warehouse
from tallyhouse.workspace import run_concurrently, create_scratch_folder, scratch_scope

REPLAY_BATCHES = 3
MIN_ROWS_PER_FILE = 10_000

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_stateful_session(
    spark: SparkSession, partitions: int | None = None
) -> SparkSession:
    """Create a session with the same configuration and an off-heap RocksDB state store.

    Each micro-batch checkpoints only the state it changed. ``partitions`` sets the number of state
    partitions and defaults to the session's shuffle partitions. The number is fixed when a query
    first starts, so size it for the expected growth of the state.
    """
    session = spark.newSession()
    base_conf = {
        k: value for k, value in spark.conf.getAll.items() if spark.conf.isModifiable(k)
    }
    for name, value in (base_conf | _ROCKSDB_STATE_CONF).items():
        session.conf.set(name, value)
    if partitions is not None:
        session.conf.set("spark.sql.shuffle.partitions", partitions)
    return session


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that accepts late-arriving files of any age.

    By default, Spark skips files more than a week older than the newest one.
    """
    return spark.readStream.option("maxFileAge", "36500d")


def read_inbox(
    spark: SparkSession,
    inbox_path: str,
    schema: StructType,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory, at most ``max_files`` per micro-batch."""
    options = {"maxFilesPerTrigger": max_files} if max_files else {}
    return (
        create_file_stream_reader(spark)
        .schema(schema)
        .options(**options)
        .parquet(inbox_path)
    )


def create_warehouse_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Create a writer that passes each micro-batch to ``process_batch``.

    The caller sets a trigger and starts the query. The batch ID is committed atomically with the
    batch's writes, so a batch that Spark retries after a failure is skipped if already committed.
    The checkpoint is stored in the warehouse under ``stream_name``, so a stream with the same name
    resumes where it stopped.
    """
    marker_key = f"last_piece_of_{stream_name}"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(), warehouse.change() as txn:
            if batch_id > txn.marks.get(marker_key, -1):
                process_batch(txn, batch_df)
                txn.marks[marker_key] = batch_id
            else:
                # Spark commits streaming state only if the micro-batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()

    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{stream_name}")
        .foreachBatch(process_batch_once)
    )


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Start a query from its checkpoint, process all available data, and stop it."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    df: DataFrame,
    arrival_col: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Replay a stored table through a streaming query, for example to run a backfill.

    Rows are delivered as files in roughly equal batches, ordered by ``arrival_col``, which must be
    numeric and non-null. The query is started and stopped once per batch.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "replay")
    fractions = [i / num_batches for i in range(1, num_batches + 1)]
    count, quantiles = df.agg(
        F.count("*"), F.percentile_approx(arrival_col, fractions, 100)
    ).first()
    boundaries = sorted(set(quantiles[:-1] if quantiles else []))
    # Aim for one file per core so that each batch is processed with full parallelism.
    rows_per_file = max(
        count // (num_batches * spark.sparkContext.defaultParallelism),
        MIN_ROWS_PER_FILE,
    )

    def stage_batch(index: int, start: float | None, end: float | None) -> None:
        batch_df = df if start is None else df.filter(F.col(arrival_col) > start)
        batch_df = (
            batch_df if end is None else batch_df.filter(F.col(arrival_col) <= end)
        )
        batch_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{folder}/waiting-{index}"
        )

    ranges = list(pairwise([None, *boundaries, None]))
    run_concurrently(
        spark,
        *(partial(stage_batch, index, *bounds) for index, bounds in enumerate(ranges)),
    )
    writer = build_writer(read_inbox(spark, f"{folder}/arrived-*", df.schema))
    for index in range(len(ranges)):
        Folder(spark, folder).move(f"waiting-{index}", f"arrived-{index}")
        run_until_caught_up(writer)


def replay_files(
    records: DataFrame,
    build_writer: Callable[[str], DataStreamWriter],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Replay archived CSV files through a streaming query.

    ``build_writer`` receives the inbox path. Files are delivered in batches and are never split.
    The query is started and stopped once per batch.
    """
    spark = records.sparkSession
    folder = Folder(spark, create_scratch_folder(spark, "replay"))
    write_records(records, f"{folder.location}/waiting", num_batches)
    folder.move(f"waiting/{NAMES_TABLE}", f"inbox/{NAMES_TABLE}")
    writer = build_writer(f"{folder.location}/inbox")
    for batch_dir in Folder(spark, f"{folder.location}/waiting").names():
        if not batch_dir.startswith("_"):
            folder.move(f"waiting/{batch_dir}", f"inbox/{batch_dir}")
            run_until_caught_up(writer)
