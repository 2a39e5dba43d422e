import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from tallyhouse.llm.bpe import (
    ByteCodec,
    decode_documents,
    encode_documents,
    merge_bytes,
)
from tallyhouse.llm.perfect_hash import PerfectHash
from tallyhouse.llm.queries import COUNTING_TOKENIZER
from tallyhouse.llm.tasks import BoundedCache
from tallyhouse.llm.token_counters import load_counter
from tallyhouse.llm.token_counts import TokenCountCache, count_tokens
from tallyhouse.llm.vocabularies import read_ranks, tokenizer_file
from tests.llm.brute_force import utf8
from tests.llm.corpora import documents
from tests.support import sort_rows, collect_sorted

FRAGMENTS = [
    *" " * 6,
    *"\n\t\r\v\x1c\x85\xa0 　\0'é語😀.,7²́",
    "'s",
    "'LL",
    "the",
    "aa",
]


def make_edge_case_texts() -> list[str]:
    rng = random.Random(0)
    fragments = [*FRAGMENTS, "<|endoftext|>"]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]


def reference_token_counts(name: str, texts: list[str]) -> list[int]:
    path = str(tokenizer_file(name))
    if name.endswith(".model"):
        return list(
            map(
                len, sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
            )
        )
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize("size", [1, 2, 3, 100, 60_000])
def test_hash_is_minimal_and_perfect(size):
    keys = np.random.default_rng(size).integers(2**64, size=size, dtype=np.uint64)
    assert sorted(PerfectHash(keys).slots(keys)) == list(range(size))


def test_bpe_merges_lowest_rank_first_then_leftmost():
    ranks = {b"a": 0, b"b": 1, b"ab": 2, b"aa": 3}
    assert merge_bytes(b"aab", ranks) == [0, 2]
    assert merge_bytes(b"aaa", ranks) == [3, 0]


def test_encoding_matches_reference_library(ranks_file, library_encoder):
    texts = [*make_edge_case_texts(), "ab" * 20_000, " " * 5000]
    codec = ByteCodec(read_ranks(ranks_file))
    token_ids = codec.encode(texts)
    assert token_ids.to_pylist() == list(map(library_encoder.encode_ordinary, texts))
    assert codec.decode(token_ids).to_pylist() == list(map(utf8, texts))


@pytest.mark.parametrize("unknown", [-1, 50_256, None])
def test_decode_rejects_unknown_token_ids(ranks_file, unknown):
    with pytest.raises(ValueError, match=f"id {unknown}"):
        ByteCodec(read_ranks(ranks_file)).decode(
            pa.array([[5, unknown]], pa.list_(pa.int32()))
        )


def test_edge_case_rows_round_trip(awkward, awkward_rows, ranks_file, library_encoder):
    decoded_df = decode_documents(encode_documents(awkward, ranks_file), ranks_file)
    assert collect_sorted(decoded_df, "doc_id", "decoded", "token_ids") == sort_rows(
        (doc_id, utf8(text), library_encoder.encode_ordinary(text or ""))
        for doc_id, text in awkward_rows
    )


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference_library(name):
    texts = make_edge_case_texts()
    counts = load_counter(tokenizer_file(name)).count(pa.array(texts, pa.binary()))
    assert list(counts) == reference_token_counts(name, texts)


def test_cache_appends_only_distinct_misses(spark, awkward, awkward_rows, tmp_path):
    tokenizer_path = tokenizer_file(COUNTING_TOKENIZER)
    cache_dir = str(tmp_path)
    cache = TokenCountCache(spark, cache_dir, load_counter(tokenizer_path).version)
    texts = [text or "" for _, text in awkward_rows]
    counts = reference_token_counts(COUNTING_TOKENIZER, texts)
    expected = [
        (row[0], len(utf8(row[1])), count) for row, count in zip(awkward_rows, counts)
    ]

    count_tokens(awkward.filter("doc_id < 100"), tokenizer_path, cache_dir)
    counts_df = count_tokens(awkward, tokenizer_path, cache_dir)
    assert collect_sorted(counts_df, "doc_id", "n_bytes", "n_tokens") == sort_rows(
        expected
    )
    assert cache.read().count() == len(set(texts))
    assert not any(cache_dir in file for file in counts_df.inputFiles())


def test_cached_counts_are_scoped_to_tokenizer(spark, tmp_path):
    tokenizer_path = tokenizer_file(COUNTING_TOKENIZER)
    cache_dir = str(tmp_path)
    # Seed the cache with a fake count to verify that the text is not re-encoded.
    cached_df = spark.sql(
        "SELECT unhex(sha2('one', 256)) AS digest, 3L AS n_bytes, 99L AS n_tokens"
    )
    TokenCountCache(spark, cache_dir, load_counter(tokenizer_path).version).append(
        cached_df.union(cached_df)
    )
    docs_df = documents(spark, [(1, "one")])
    assert collect_sorted(
        count_tokens(docs_df, tokenizer_path, cache_dir), "n_tokens"
    ) == [(99,)]
    other_path = tokenizer_file("piece_bpe_32k.model")
    assert collect_sorted(count_tokens(docs_df, other_path, cache_dir), "n_tokens") == [
        (1,)
    ]


def test_bounded_cache_respects_capacity(monkeypatch):
    monkeypatch.setattr(BoundedCache, "CAPACITY", 2)
    cache, computed_keys = BoundedCache(), []

    def compute_lengths(keys):
        computed_keys.extend(keys)
        return list(map(len, keys))

    for keys in [b"a"], [b"a", b"bb", b"ccc"], [b"a", b"bb"]:
        assert cache.resolve(keys, compute_lengths) == list(map(len, keys))
    assert computed_keys == [b"a", b"bb", b"ccc", b"bb"]
