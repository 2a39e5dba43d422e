"""Tests for the built-in corpus jobs on the sample tables."""

import hashlib
import zlib

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tests.llm import brute_force
from tests.llm.brute_force import utf8
from tests.llm.test_tokens import reference_token_counts
from tests.llm.test_warc import digest
from tests.support import assert_matches_sql, collect_sorted, collect_tuples


def read(data_dir, table, *columns):
    values = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return sorted(zip(*(values[column] for column in columns)))


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def docs(small_dir):
    return read(small_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    "job",
    [
        queries.near_duplicate_groups,
        queries.benchmark_contamination,
        queries.repeated_passages,
        queries.quality_verdicts,
    ],
)
def test_job_matches_reference_sql(spark, medium_dir, job):
    assert_matches_sql(
        job(spark, medium_dir), queries.expected_sql(job.__name__), medium_dir
    )


def test_measure_repeated_bytes(spark, small_dir, docs):
    expected = [
        (*counts, sha256(kept_bytes))
        for *counts, kept_bytes in brute_force.repeated_bytes(docs, 100)
    ]
    assert collect_sorted(queries.measure_repeated_bytes(spark, small_dir)) == expected


def test_assign_balanced_shards(spark, small_dir, docs):
    shards_df = queries.assign_balanced_shards(spark, small_dir)
    expected = [
        (doc_id, len(utf8(text)) + 1, zlib.crc32(utf8(text))) for doc_id, text in docs
    ]
    assert collect_sorted(shards_df, "doc_id", "size", "text_crc32") == expected
    assert collect_sorted(shards_df.filter("slot = 0"), "shard") == list(zip(range(16)))


def test_quality_classifier_accuracy_on_held_out_labels(spark, large_dir):
    labels = dict(read(large_dir, "labels", "doc_id", "quality"))
    predictions = collect_tuples(
        queries.compute_quality_scores(spark, large_dir),
        "doc_id",
        "held_out",
        "predicted",
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out, _ in predictions
    )
    is_correct = [
        labels[id_] == predicted
        for id_, held_out, predicted in predictions
        if held_out and id_ in labels
    ]
    assert len(is_correct) > 500 and sum(is_correct) > 0.98 * len(is_correct)


def test_token_round_trip(spark, small_dir, docs, library_encoder):
    encoded = [library_encoder.encode_ordinary(text or "") for _, text in docs]
    assert collect_sorted(queries.token_round_trip(spark, small_dir)) == [
        (
            doc_id,
            len(token_ids),
            sha256(",".join(map(str, token_ids)).encode()),
            sha256(utf8(text)),
        )
        for (doc_id, text), token_ids in zip(docs, encoded)
    ]


def test_token_counts(spark, small_dir, docs):
    counts = reference_token_counts(
        queries.COUNTING_TOKENIZER, [text or "" for _, text in docs]
    )
    assert collect_sorted(queries.token_counts(spark, small_dir)) == [
        (doc_id, len(utf8(text)), count, count > 1024)
        for (doc_id, text), count in zip(docs, counts)
    ]


def test_archive_pages(spark, small_dir):
    pages = read(small_dir, "pages", "page_id", "html")
    archived_df = queries.archive_pages(spark, small_dir)
    assert collect_sorted(
        archived_df, "page_id", "payload_bytes", "payload_digest"
    ) == [(page_id, len(utf8(html)), digest(html)) for page_id, html in pages]
