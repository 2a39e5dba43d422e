"""Reading and writing web pages as sharded WARC archives.

Output is deterministic: it depends only on the pages and arguments, not on partitioning or retries.
Pages are range-partitioned by id, one task writes each range, and a manifest of the finished files
commits them all. Readers follow the manifest, so they never see files from a failed attempt.
"""

import itertools
from collections.abc import Iterator
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import stage_to_parquet, text_bytes, text_digest
from tallyhouse.llm.tasks import make_batch_builder, prepare_workers
from tallyhouse.llm.warc_files import read_file, write_shard
from tallyhouse.llm.warc_records import Page, build_page_record
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordering import number_rows
from tallyhouse.sources.filesystem import Folder
from tallyhouse.workspace import scratch_scope

MANIFEST = "manifest"
SHARD_BYTES = 64 << 20
FILE_BYTES = 16 << 20
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)

_MANIFEST_SCHEMA = (
    "file_name string, shard int, n_records long, n_bytes long, sha256 string, "
    "first_page_id long, last_page_id long"
)
_CAPTURE_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary, file_name string"
)
_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 64
_BATCH_ROWS = 256


def write_archives(
    pages: DataFrame,
    folder: str,
    crawled_at: datetime = UNKNOWN_TIME,
    shard_bytes: int = SHARD_BYTES,
    file_bytes: int = FILE_BYTES,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write a WARC record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest
    id is written as a response, and the others as revisits of it. Rows tied for that id are all
    responses, and null ids sort first. A null ``html`` becomes an empty payload, a missing URL
    becomes ``about:blank``, and other columns are ignored. Empty input produces an empty manifest.

    Each shard holds about ``shard_bytes`` uncompressed, in files of at most ``file_bytes``
    compressed. Tasks access the folder through PyArrow, so it must be on a shared mount, HDFS or
    an object store.

    Raises:
        FileExistsError: The folder already contains a manifest.
    """
    spark = pages.sparkSession
    target = Folder(spark, folder)
    if target.has(MANIFEST):
        raise FileExistsError(f"{folder} holds committed archives already")
    staging_dir = target.new_subfolder(f"{MANIFEST}-draft")
    prepare_workers(spark)
    location = target.location
    date = f"{crawled_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    build_batch = make_batch_builder(_MANIFEST_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in itertools.groupby(
            _iter_rows(batches), lambda row: row["shard"]
        ):
            entries = write_shard(
                _iter_warc_records(rows, date), location, shard, file_bytes, date
            )
            yield build_batch(*zip(*entries))

    records = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        text_digest("html").alias("digest"),
        text_bytes("html").alias("payload"),
    )
    with scratch_scope():
        page_index = stage_to_parquet(
            records.withColumn("size", F.length("payload")).drop("payload"), "pages"
        )
        bounds = _compute_shard_bounds(page_index, shard_bytes)
        # A revisit marker sorts right before its page, so payloads need one shuffle and no join.
        sorted_records = (
            records.unionByName(
                _find_revisit_originals(page_index, min_revisit_bytes), True
            )
            .withColumn("shard", _assign_shard(bounds))
            .repartitionById(len(bounds) + 1, "shard")
            .sortWithinPartitions("page_id", "digest", F.isnull("original"), "url")
        )
        manifest = sorted_records.mapInArrow(write_partition, _MANIFEST_SCHEMA)
        manifest.write.mode("append").parquet(f"{location}/{staging_dir}")
    target.move(staging_dir, MANIFEST)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per committed file, with its record count, size, SHA-256 and page id range."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/{MANIFEST}")


def read_archives(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read one row per page from the committed files.

    A digest mismatch or a missing record fails the job. For revisits, ``payload`` is null and
    ``refers_to`` is the id of the page that holds the payload.
    """
    prepare_workers(spark)
    location = Folder(spark, folder).location
    build_batch = make_batch_builder(_CAPTURE_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in _iter_rows(batches):
            captures = read_file(location, entry["file_name"], entry["n_records"])
            if not with_payloads:
                captures = (capture._replace(payload=None) for capture in captures)
            for chunk in itertools.batched(captures, _BATCH_ROWS):
                yield build_batch(*zip(*chunk), [entry["file_name"]] * len(chunk))

    manifest = read_manifest(spark, folder)
    n_shards = 1 + (manifest.agg(F.max("shard")).first()[0] or 0)
    return manifest.repartitionById(n_shards, "shard").mapInArrow(
        read_partition, _CAPTURE_SCHEMA
    )


def _compute_shard_bounds(page_index: DataFrame, shard_bytes: int) -> np.ndarray:
    """Return the lowest page id of every shard except the first.

    Spark's built-in range partitioning samples differently on each run. Instead, sample pages
    deterministically by id hash, weighted by size, and start a new shard every
    ``_SAMPLES_PER_SHARD`` samples.
    """
    bytes_per_sample = max(shard_bytes // _SAMPLES_PER_SHARD, 1)
    n_samples_expr = f"(pmod(xxhash64(page_id), {bytes_per_sample}) + size + {_HEADER_BYTES}) div {bytes_per_sample}"
    samples = page_index.selectExpr(
        f"explode(array_repeat(page_id, int({n_samples_expr}))) AS page_id"
    ).dropna()
    shard_starts = number_rows(samples, ["page_id"], "mark").filter(
        F.col("mark") % _SAMPLES_PER_SHARD == 0
    )
    return np.unique(shard_starts.toArrow()["page_id"].to_numpy())


def _assign_shard(bounds: np.ndarray) -> Column:
    def lookup_shards(page_ids: pa.Array) -> pa.Array:
        sort_keys = page_ids.fill_null(np.iinfo(np.int64).min).to_numpy()
        return pa.array(bounds.searchsorted(sort_keys, "right"), "int32")

    return F.arrow_udf(lookup_shards, "int")("page_id")


def _find_revisit_originals(page_index: DataFrame, min_bytes: int) -> DataFrame:
    """Return a revisit marker for each page that shares its payload with a higher-id page.

    The marker's ``original`` column identifies the highest-id page with that payload.
    """
    originals = (
        page_index.filter(F.col("size") >= min_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    markers = join_lookup(
        page_index.select("page_id", "digest"), originals, "digest", "inner"
    )
    return markers.filter("NOT page_id <=> original.page_id").drop("copies")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _iter_warc_records(
    rows: Iterator[dict], date: str
) -> Iterator[tuple[int | None, bytes]]:
    """Yield each page's id and WARC record from a sorted stream of pages and revisit markers."""
    for (page_id, _), group in itertools.groupby(
        rows, lambda row: (row["page_id"], row["digest"])
    ):
        original, occurrences = None, itertools.count()
        for row in group:
            if row["original"]:
                original = Page(**row["original"])
            else:
                page = Page(page_id, row["url"])
                yield page_id, build_page_record(
                    page, row["payload"], date, next(occurrences), original
                )
