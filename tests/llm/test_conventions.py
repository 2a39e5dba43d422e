"""Contract tests for all document operators and pipeline stages."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm import sharding
from tallyhouse.llm.bpe import encode_documents
from tallyhouse.llm.byte_dedup import remove_repeated_bytes
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.near_duplicates import group_near_duplicates
from tallyhouse.llm.quality_classifier import score_documents, train_classifier
from tallyhouse.llm.quality_rules import apply_policy, compute_quality_metrics
from tallyhouse.llm.queries import COUNTING_TOKENIZER, ENCODING_RANKS
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.vocabularies import tokenizer_file
from tallyhouse.llm.word_dedup import remove_repeated_passages
from tests.llm.corpora import documents, generate_text
from tests.support import collect_sorted, collect_tuples

INTERNAL_COLUMN_NAMES = [
    "_outputs",
    "_KEY",
    "_match",
    "_found",
    "_their__key",
    "_slice",
    "row",
    "rank",
]
INTERNAL_COLUMN_NAMES += [
    "digest",
    "key",
    "node",
    "start",
    "label",
    "count",
    "with.dot",
]


def shard(docs, folder):
    slot_map = sharding.plan_shards(
        docs, 2, sharding.SlotMapStore(docs.sparkSession, folder)
    )
    return sharding.number_within_shards(sharding.assign_shards(docs, slot_map))


def classify(docs, _):
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    return score_documents(docs, train_classifier(docs, labels, steps=10))


def decontaminate(docs, _):
    return find_contamination(
        docs, docs.select(F.col("doc_id").alias("item_id"), "text")
    )


# Operators, keyed by the name of one of their output columns.
OPERATORS = {
    "component_id": lambda docs, _: group_near_duplicates(docs),
    "n_hit": decontaminate,
    "shard": shard,
    "score": classify,
    "kept_bytes": lambda docs, _: remove_repeated_bytes(docs),
    "n_removed": lambda docs, _: remove_repeated_passages(docs),
    "n_words": lambda docs, _: apply_policy(compute_quality_metrics(docs)),
    "token_ids": lambda docs, _: encode_documents(docs, tokenizer_file(ENCODING_RANKS)),
    "n_tokens": lambda docs, folder: count_tokens(
        docs, tokenizer_file(COUNTING_TOKENIZER), folder
    ),
}


def with_extra_columns(docs, column_names):
    return docs.select("*", *(F.lit("mine").alias(name) for name in column_names))


@pytest.mark.parametrize("output", OPERATORS)
def test_preserves_extra_columns_and_overwrites_output_columns(spark, tmp_path, output):
    docs = with_extra_columns(
        documents(spark, [(1, None), (2, "")]), [*INTERNAL_COLUMN_NAMES, output]
    )
    result = OPERATORS[output](docs, str(tmp_path))
    assert result.columns.count(output) == 1 and dict(result.dtypes)[output] != "string"
    assert result.columns[: len(docs.columns)] == docs.columns
    assert [
        row[: 2 + len(INTERNAL_COLUMN_NAMES)] for row in collect_sorted(result)
    ] == [row[:-1] for row in collect_sorted(docs)]


@pytest.mark.parametrize("output", OPERATORS)
def test_empty_input_returns_no_rows(spark, tmp_path, output):
    assert (
        collect_tuples(OPERATORS[output](documents(spark, []), str(tmp_path)), output)
        == []
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_preserve_clean_documents_and_schema(spark, small_dir, name, stage):
    column_names = [
        *INTERNAL_COLUMN_NAMES,
        "kept",
        "n_words",
        "kept_text",
        "contaminated",
    ]
    docs = with_extra_columns(
        documents(spark, [(1, generate_text(1, 80)), (None, generate_text(2, 80))]),
        column_names,
    )
    result = stage(spark, docs, small_dir)
    assert result.dtypes == docs.dtypes and collect_sorted(result) == collect_sorted(
        docs
    )
