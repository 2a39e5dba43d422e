"""Split texts into content-defined pieces and find the pieces with duplicate anchors.

Each window of a text has an anchor, a hash that depends only on the window's content. A piece is
a run of windows with the same anchor. Identical windows therefore belong to pieces with the same
anchor, so a piece whose anchor occurs only once contains no duplicates. This is true of most
pieces, and they are filtered out here without shuffling any text.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    combine_hashes,
    run_lengths,
    run_starts,
    duplicate_masks,
)
from tallyhouse.llm.tasks import (
    make_batch_builder,
    prepare_workers,
    release_unused_memory,
    text_block_slices,
)
from tallyhouse.llm.texts import Texts

# Long runs of one anchor (e.g. in periodic text) start a new piece after this many bytes.
_PIECE_STRIDE = 256
# Corpus bytes per anchor hash bucket, and the number of anchors a task sorts per batch.
_BUCKET_BYTES = 4 << 20
_SHUFFLE_BATCH_RECORDS = 500_000

_RECORD_DTYPE = np.dtype(
    [
        ("anchor", "<i8"),
        ("text_no", "<i8"),
        ("start", "<i4"),
        ("length", "<i4"),
        ("recurs", "?"),
        ("shared", "?"),
    ]
)
_SHARED_PIECES_SCHEMA = (
    "anchor long, text_no long, start int, length int, recurs boolean"
)


class Pieces(NamedTuple):
    """Byte ranges in a block of texts. ``recurs`` flags pieces that may have internal repeats."""

    anchors: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    recurs: np.ndarray

    @classmethod
    def joining(
        cls,
        anchors: np.ndarray,
        text_indices: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> "Pieces":
        """Merge consecutive window ranges that have the same anchor and belong to the same text."""
        runs = run_starts(anchors, text_indices)
        run_offsets = starts[runs].repeat(run_lengths(runs, len(starts)))
        first_idx = run_starts(run_offsets, (starts - run_offsets) // _PIECE_STRIDE)
        counts = run_lengths(first_idx, len(starts))
        last_idx = first_idx + counts - 1
        return cls(
            anchors[first_idx],
            text_indices[first_idx],
            starts[first_idx],
            ends[last_idx],
            counts > 1,
        )


def find_shared_pieces(
    texts: DataFrame, split_fn: Callable[[Texts], Pieces]
) -> DataFrame:
    """Return the pieces that share an anchor or may have internal repeats.

    ``texts`` must have ``text_no``, ``size`` and ``text`` columns. Anchors are shuffled to hash
    buckets as packed binary records. Each task flags its local duplicates before the shuffle and
    spreads them across buckets, so frequent anchors do not cause skew.
    """
    prepare_workers(texts.sparkSession)
    n_buckets = 1 + (texts.agg(F.sum("size")).first()[0] or 0) // _BUCKET_BYTES
    make_bucket_batch = make_batch_builder("bucket long, records binary")
    make_piece_batch = make_batch_builder(_SHARED_PIECES_SCHEMA)

    def partition_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _coalesce_blocks(_iter_piece_records(batches, split_fn)):
            yield make_bucket_batch(*_pack_by_bucket(records, n_buckets))
        release_unused_memory()

    def filter_shared_pieces(bucket: pa.Table) -> pa.Table:
        records = np.frombuffer(
            Texts.of(bucket["records"].combine_chunks()).data, _RECORD_DTYPE
        )
        has_duplicate, _ = duplicate_masks(records["anchor"])
        shared = records[records["shared"] | records["recurs"] | has_duplicate]
        return pa.table(
            make_piece_batch(
                *(shared[name].copy() for name in _RECORD_DTYPE.names[:-1])
            )
        )

    bucketed = texts.select("text_no", "text").mapInArrow(
        partition_pieces, "bucket long, records binary"
    )
    return bucketed.groupBy("bucket").applyInArrow(
        filter_shared_pieces, _SHARED_PIECES_SCHEMA
    )


def _iter_piece_records(
    batches: Iterator[pa.RecordBatch], split_fn: Callable[[Texts], Pieces]
) -> Iterator[np.ndarray]:
    for batch in batches:
        for block in text_block_slices(batch["text"]):
            texts = Texts.of(batch["text"][block])
            pieces = split_fn(texts)
            records = np.zeros(len(pieces.anchors), _RECORD_DTYPE)
            records["anchor"] = pieces.anchors.view(np.int64)
            records["text_no"] = batch["text_no"][block].to_numpy()[pieces.owners]
            records["start"] = pieces.starts - texts.offsets[pieces.owners]
            records["length"] = pieces.ends - pieces.starts
            records["recurs"] = pieces.recurs
            yield records


def _coalesce_blocks(blocks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = []
    for records in blocks:
        buffer.append(records)
        if sum(map(len, buffer)) >= _SHUFFLE_BATCH_RECORDS:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _pack_by_bucket(records: np.ndarray, n_buckets: int) -> tuple[np.ndarray, pa.Array]:
    """Serialize records by hash bucket, salting all but the first record for each anchor."""
    records["shared"], is_first = duplicate_masks(records["anchor"])
    anchors = records["anchor"].astype(np.uint64)
    salted_keys = combine_hashes(
        combine_hashes(anchors, records["text_no"]), records["start"]
    )
    buckets = (np.where(is_first, anchors, salted_keys) % n_buckets).astype(np.int64)
    order = buckets.astype(np.min_scalar_type(n_buckets)).argsort(kind="stable")
    starts = run_starts(buckets[order])
    payloads = Texts(
        records.take(order).tobytes(),
        np.append(starts, len(order)) * _RECORD_DTYPE.itemsize,
    )
    return buckets[order[starts]], payloads.to_arrow()
