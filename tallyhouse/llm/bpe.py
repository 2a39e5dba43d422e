"""Rank-based byte-level BPE with a two-tier lookup.

Text is split into pre-tokens. Those already in the vocabulary are resolved by a minimal perfect
hash, vectorized over each block. The rest are merged from bytes using a heap over a linked list.
"""

from array import array
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import counts_to_offsets
from tallyhouse.llm.frames import with_struct_fields, text_bytes
from tallyhouse.llm.perfect_hash import PerfectHash
from tallyhouse.llm.tasks import BoundedCache, apply_block_udf, prepare_workers
from tallyhouse.llm.texts import Texts, distinct
from tallyhouse.llm.vocabularies import read_ranks

# The pre-tokenization regex that GPT-2 and derived models were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def encode_documents(
    docs: DataFrame,
    ranks_file: str | Path,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, plus the ``decoded`` bytes if ``round_trip`` is set.

    No special tokens are used. Null or empty text produces no tokens, and invalid UTF-8 bytes
    are encoded as the replacement character. No shuffle is required.
    """
    codec = docs.sparkSession.sparkContext.broadcast(
        ByteCodec(read_ranks(ranks_file), pattern)
    )

    def encode(texts: pa.Array) -> list:
        ids = codec.value.encode(
            [text.decode(errors="replace") for text in texts.to_pylist()]
        )
        return [
            ids,
            ids.value_lengths(),
            *([codec.value.decode(ids)] if round_trip else []),
        ]

    schema = "token_ids array<int>, n_tokens long" + (
        ", decoded binary" if round_trip else ""
    )
    return with_struct_fields(
        docs, apply_block_udf(docs.sparkSession, encode, schema, text_bytes())
    )


def decode_documents(encoded_df: DataFrame, ranks_file: str | Path) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. A null array decodes to empty bytes.

    A null or out-of-vocabulary token id fails the job.
    """
    prepare_workers(encoded_df.sparkSession)
    codec = encoded_df.sparkSession.sparkContext.broadcast(
        ByteCodec(read_ranks(ranks_file))
    )

    def decode(ids: pa.Array) -> pa.Array:
        return codec.value.decode(ids).cast(pa.binary())

    return encoded_df.withColumn("decoded", F.arrow_udf(decode, "binary")("token_ids"))


class ByteCodec:
    """BPE encoder and decoder for one vocabulary. Broadcast size is bounded by vocabulary size."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self._ranks = dict(ranks)
        self._splitter = regex.compile(pattern)
        self._merged = BoundedCache()

        tokens = pa.array(ranks, pa.large_binary())
        ids = np.array(list(ranks.values()), np.int32)
        self._hash = PerfectHash(_hash_strings(tokens))
        self._id_in_slot = ids[self._hash.slots(_hash_strings(tokens)).argsort()]
        self._token_of_id = tokens.take(
            pc.index_in(np.arange(ids.max() + 1), pa.array(ids))
        )

    def encode(self, texts: list[str]) -> pa.LargeListArray:
        """Encode each text as a list of token ids."""
        splits = [
            pa.array(self._splitter.findall(text), pa.large_binary()) for text in texts
        ]
        pre_tokens, indices = distinct(
            pa.chunked_array(splits, pa.large_binary()).combine_chunks()
        )
        packed = Texts.of(self._packed_ids(pre_tokens).take(indices))
        offsets = (
            packed.offsets[counts_to_offsets([len(split) for split in splits])] // 4
        )
        return pa.LargeListArray.from_arrays(
            offsets, np.frombuffer(packed.data, np.int32)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten()
        in_range = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(self._token_of_id))
        )
        tokens = self._token_of_id.take(pc.if_else(in_range, ids, None))
        if tokens.null_count:
            raise ValueError(f"No token has the id {ids.filter(tokens.is_null())[0]}")
        token_buffer = Texts.of(tokens)
        list_offsets = counts_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        return Texts(token_buffer.data, token_buffer.offsets[list_offsets]).to_arrow()

    def _packed_ids(self, pre_tokens: pa.Array) -> pa.Array:
        """Return each pre-token's ids as 32-bit integers packed into a byte string."""
        candidate_ids = self._id_in_slot[self._hash.slots(_hash_strings(pre_tokens))]
        is_miss = pc.not_equal(self._token_of_id.take(candidate_ids), pre_tokens)
        merged_ids = self._merged.resolve(
            pre_tokens.filter(is_miss).to_pylist(), self._merge
        )
        packed = Texts(
            candidate_ids.tobytes(), 4 * np.arange(len(candidate_ids) + 1)
        ).to_arrow()
        return pc.replace_with_mask(
            packed, is_miss, pa.array(merged_ids, pa.large_binary())
        )

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        return [
            array("i", merge_bytes(piece, self._ranks)).tobytes() for piece in pieces
        ]


def _hash_strings(strings: pa.Array) -> np.ndarray:
    texts = Texts.of(strings)
    return texts.hashes(texts.offsets[:-1], texts.offsets[1:])


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges in O(n log n), lowest rank first and leftmost on ties; return token ids.

    Symbols form a doubly linked list indexed by start offset. ``next_pos`` points to the next
    symbol, or is -1 once a symbol is merged into its predecessor, and ``prev_pos`` points to the
    previous one. Stale pairs are skipped when popped from the heap.
    """
    size, get_rank = len(piece), ranks.get
    next_pos = [*range(1, size + 1), -1]
    prev_pos = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_pos[start]
        if middle < 0 or next_pos[middle] != end:
            continue
        next_pos[start], next_pos[middle], prev_pos[end] = end, -1, start
        left, right = prev_pos[start], next_pos[end]
        if left >= 0 and (rank := get_rank(piece[left:end])) is not None:
            heappush(heap, (rank, left, end))
        if right >= 0 and (rank := get_rank(piece[start:right])) is not None:
            heappush(heap, (rank, start, right))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids
