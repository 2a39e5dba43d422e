"""Find windows that have an earlier occurrence. Shared by both substring deduplicators.

1. Deduplicate identical texts, since every later copy is a duplicate in full.
2. Split each text into anchored pieces and filter out those with a unique anchor (``pieces``).
3. Shuffle the remaining pieces and their bytes by anchor, and use a scheme to find equal windows.
4. Salt frequent anchors into small buckets to limit skew. The first occurrences of windows in each
   bucket are then compared across buckets by aggregating on their digest.
5. Join the repeated spans back to their texts.

No task holds more than a few pieces of one anchor, or the spans of more than one text at a time.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import run_start_mask, min_by_label, run_lengths, run_starts
from tallyhouse.llm.frames import (
    with_lookup_fields,
    broadcast_if_small,
    doc_rank,
    stage_to_parquet,
    text_bytes,
    text_digest,
)
from tallyhouse.llm.pieces import Pieces, find_shared_pieces
from tallyhouse.llm.spans import Span, merge_spans
from tallyhouse.llm.tasks import (
    make_batch_builder,
    apply_block_udf,
    release_unused_memory,
)
from tallyhouse.llm.texts import Texts, distinct
from tallyhouse.operators.joins import join_lookup
from tallyhouse.workspace import release

# Target number of pieces per salt bucket, and target size in bytes of each comparison block.
PIECES_PER_SALT = 32
_COMPARE_BLOCK_BYTES = 3 << 20

# A null digest marks a confirmed duplicate span. Other rows are first occurrences in a salt bucket.
_MATCHES_SCHEMA = "text_no long, rank long, start int, end int, digest binary"


class Windows(NamedTuple):
    """Ordered byte ranges in a block of pieces. Windows with the same label have equal content."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    labels: np.ndarray


class WindowScheme(Protocol):
    """Strategy for defining, anchoring and matching windows."""

    # Whether an earlier occurrence in the same document also makes a window a duplicate.
    within_document: bool

    def pieces(self, texts: Texts) -> Pieces:
        """Split texts so that each window is in exactly one piece, with a content-defined anchor."""

    def windows(self, pieces: Texts, group_ids: np.ndarray) -> Windows:
        """Return all windows in the pieces, giving equal windows within a group the same label."""

    def content(self, window: bytes) -> bytes:
        """Return the canonical bytes used to compare windows for equality."""


def remove_repeated_spans(
    docs_df: DataFrame,
    scheme: WindowScheme,
    remove_spans: Callable[[bytes, list[Span] | None], tuple],
    output_schema: str,
) -> DataFrame:
    """Apply ``remove_spans`` to each text and its merged repeated byte spans.

    The results are added as the columns in ``output_schema``. If a text is an exact duplicate of an
    earlier document's, ``remove_spans`` receives ``None`` instead of the spans.
    """

    def process_block(texts: pa.Array, starts: pa.Array, ends: pa.Array):
        rows = zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist())
        results = [
            remove_spans(
                text,
                (
                    None
                    if span_starts is None
                    else merge_spans(zip(span_starts, span_ends))
                ),
            )
            for text, span_starts, span_ends in rows
        ]
        return list(zip(*results))

    def build_outputs(lookup_row: Column) -> Column:
        span_bounds = lookup_row["spans"]["start"], lookup_row["spans"]["end"]
        return apply_block_udf(
            docs_df.sparkSession,
            process_block,
            output_schema,
            text_bytes(),
            *span_bounds,
        )

    join_key = F.struct(doc_rank().alias("rank"), text_digest().alias("digest"))
    return with_lookup_fields(
        docs_df, join_key, _find_spans_by_text(docs_df, scheme), build_outputs
    )


def _find_spans_by_text(docs_df: DataFrame, scheme: WindowScheme) -> DataFrame:
    """Return the repeated ``spans`` of each distinct text, keyed by its lowest rank and digest."""
    texts_df = stage_to_parquet(_deduplicate_texts(docs_df), "texts")
    pieces_df = stage_to_parquet(find_shared_pieces(texts_df, scheme.pieces), "pieces")
    frequent_df = stage_to_parquet(
        pieces_df.groupBy("anchor").count().filter(f"count > {PIECES_PER_SALT}"),
        "frequent",
    )
    matches_df = stage_to_parquet(
        _compare_pieces(
            _with_piece_content(
                _salt_frequent_anchors(pieces_df, frequent_df), texts_df
            ),
            scheme,
        ),
        "findings",
    )
    spans_df = (
        _resolve_repeated_spans(matches_df, scheme.within_document)
        .groupBy("text_no")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    lookup_df = texts_df.join(spans_df, "text_no", "left").select(
        F.struct("rank", "digest").alias("key"),
        F.coalesce("spans", F.array()).alias("spans"),
    )
    lookup_df = stage_to_parquet(lookup_df, "spans")
    release(texts_df, pieces_df, frequent_df, matches_df)
    return lookup_df


def _deduplicate_texts(docs_df: DataFrame) -> DataFrame:
    return (
        docs_df.groupBy(text_bytes().alias("text"))
        .agg(F.min(doc_rank()).alias("rank"))
        .withColumns(
            {
                "text_no": F.monotonically_increasing_id(),
                "digest": text_digest(),
                "size": F.length("text"),
            }
        )
    )


def _salt_frequent_anchors(pieces_df: DataFrame, frequent_df: DataFrame) -> DataFrame:
    """Add the salt column ``part``, which is -1 for anchors that are not salted."""
    salt = F.pmod(
        F.xxhash64("text_no", "start"), F.ceil(F.col("count") / PIECES_PER_SALT)
    )
    joined_df = pieces_df.join(broadcast_if_small(frequent_df), "anchor", "left")
    return joined_df.withColumn("part", F.coalesce(salt, F.lit(-1)))


def _with_piece_content(pieces_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    # A sort-merge join reads each text once for all its pieces; a hash join would copy it per piece.
    joined_df = texts_df.hint("merge").join(pieces_df, "text_no")
    content = F.substring("text", F.col("start") + 1, F.col("length")).alias("bytes")
    return joined_df.select(
        "anchor", "part", "text_no", "rank", "start", "recurs", content
    )


def _compare_pieces(pieces_df: DataFrame, scheme: WindowScheme) -> DataFrame:
    build_batch = make_batch_builder(_MATCHES_SCHEMA)

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _rebatch_by_group(batches):
            for columns in _compare_block(block, scheme):
                yield build_batch(*columns)
        release_unused_memory()

    partitioned_df = pieces_df.repartition("anchor", "part").sortWithinPartitions(
        "anchor", "part"
    )
    return partitioned_df.mapInArrow(compare_partition, _MATCHES_SCHEMA)


def _compute_group_ids(pieces: pa.RecordBatch) -> np.ndarray:
    return run_start_mask(
        pieces["anchor"].to_numpy(), pieces["part"].to_numpy()
    ).cumsum()


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted pieces so that no ``(anchor, part)`` group is split across blocks."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= _COMPARE_BLOCK_BYTES:
            block = pa.concat_batches(buffer)
            last_group_start = run_starts(_compute_group_ids(block))[-1]
            yield block[:last_group_start]
            buffer = [block[last_group_start:]]
    if buffer:
        yield pa.concat_batches(buffer)


def _compare_block(block: pa.RecordBatch, scheme: WindowScheme) -> Iterator[tuple]:
    """Yield the matches for a block of complete groups, as tuples of columns."""
    text_no, rank, start = (
        block[name].to_numpy() for name in ("text_no", "rank", "start")
    )
    group_ids = _compute_group_ids(block)
    is_salted = block["part"].to_numpy() >= 0

    def build_columns(
        rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, digests=None
    ) -> tuple:
        return text_no[rows], rank[rows], starts, ends, digests or [None] * len(rows)

    # A piece identical to an earlier one is a full duplicate and cannot affect the other results.
    _, content_ids = distinct(block["bytes"])
    _, piece_labels = np.unique(
        group_ids * len(block) + content_ids, return_inverse=True
    )
    is_duplicate_piece = _has_earlier_occurrence(
        piece_labels, rank, start, scheme.within_document
    )
    duplicate_rows = np.flatnonzero(is_duplicate_piece)
    yield build_columns(
        duplicate_rows,
        start[duplicate_rows],
        (start + Texts.of(block["bytes"]).lengths)[duplicate_rows],
    )

    has_multiple_pieces = np.bincount(group_ids, ~is_duplicate_piece)[group_ids] > 1
    recurs = block["recurs"].to_numpy(zero_copy_only=False)
    candidate_rows = np.flatnonzero(
        ~is_duplicate_piece & (has_multiple_pieces | recurs | is_salted)
    )
    pieces = Texts.of(block["bytes"].take(candidate_rows))
    windows = scheme.windows(pieces, group_ids[candidate_rows])
    rows = candidate_rows[windows.owners]
    offset_deltas = start[rows] - pieces.offsets[windows.owners]
    starts = windows.starts + offset_deltas
    ends = windows.ends + offset_deltas
    is_repeat = _has_earlier_occurrence(
        windows.labels, rank[rows], starts, scheme.within_document
    )

    runs = run_starts(rows, is_repeat)
    first_windows = runs[is_repeat[runs]]
    last_windows = (runs + run_lengths(runs, len(rows)) - 1)[is_repeat[runs]]
    yield build_columns(rows[first_windows], starts[first_windows], ends[last_windows])

    unresolved = np.flatnonzero(~is_repeat & is_salted[rows])
    bounds = zip(windows.starts[unresolved].tolist(), windows.ends[unresolved].tolist())
    digests = [
        xxhash.xxh3_128_digest(scheme.content(pieces.data[lo:hi])) for lo, hi in bounds
    ]
    yield build_columns(rows[unresolved], starts[unresolved], ends[unresolved], digests)


def _has_earlier_occurrence(
    labels: np.ndarray, ranks: np.ndarray, starts: np.ndarray, within_document: bool
) -> np.ndarray:
    """Return a mask of the elements whose label has an earlier occurrence."""
    is_repeat = ranks > min_by_label(labels, ranks)
    if within_document:
        is_repeat |= starts > min_by_label(
            labels, np.where(is_repeat, np.iinfo(starts.dtype).max, starts)
        )
    return is_repeat


def _resolve_repeated_spans(matches_df: DataFrame, within_document: bool) -> DataFrame:
    unresolved_df = matches_df.filter(F.col("digest").isNotNull())
    order_key = F.col("rank")
    if within_document:
        # Pack (rank, start) into one number; aggregating a struct would require a sort.
        order_key = F.expr(f"rank * {2**31}BD + start")
    earliest_df = unresolved_df.groupBy("digest").agg(
        F.min(order_key).alias("first"), F.count("*").alias("n")
    )
    candidates_df = join_lookup(
        unresolved_df, earliest_df.filter("n > 1"), "digest", "inner"
    )
    repeats_df = candidates_df.filter(order_key > F.col("first"))
    confirmed_df = matches_df.filter(F.col("digest").isNull())
    return confirmed_df.select("text_no", "start", "end").union(
        repeats_df.select("text_no", "start", "end")
    )
