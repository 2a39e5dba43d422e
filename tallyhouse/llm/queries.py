"""Predefined corpus jobs. Each reads a directory of ``<table>.parquet`` files without modifying it.

Jobs return one row per document or page. Text returned by the operators is replaced with digests,
so results are cheap to store and compare.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import quality_rules, sharding, warc
from tallyhouse.llm.bpe import encode_documents
from tallyhouse.llm.byte_dedup import remove_repeated_bytes
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.frames import stage_to_parquet, text_bytes, split_words
from tallyhouse.llm.near_duplicates import group_near_duplicates
from tallyhouse.llm.quality_classifier import score_documents, train_classifier
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.vocabularies import tokenizer_file
from tallyhouse.llm.word_dedup import remove_repeated_passages
from tallyhouse.workspace import create_scratch_folder

ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def expected_sql(job_name: str) -> str:
    """Load the brute-force DuckDB query that computes a job's expected result."""
    return (
        files(__package__)
        .joinpath("sql", f"{job_name}.sql")
        .read_text(encoding="utf-8")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% similarity threshold."""
    groups_df = group_near_duplicates(
        _read_texts(spark, data_dir), shingle_words=3, similarity_percent=85
    )
    return groups_df.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matched items."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_texts(spark, data_dir), benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def assign_balanced_shards(
    spark: SparkSession, data_dir: str, slot_map_dir: str | None = None
) -> DataFrame:
    """Assign documents to 16 size-balanced shards. ``slot`` is the position within the shard."""
    docs_df = _read_texts(spark, data_dir)
    store = sharding.SlotMapStore(
        spark, slot_map_dir or create_scratch_folder(spark, "slot-maps")
    )
    assigned_df = sharding.assign_shards(
        docs_df, sharding.plan_shards(docs_df, 16, store)
    )
    checksum_df = assigned_df.withColumn("text_crc32", F.crc32(text_bytes())).drop(
        "text"
    )
    return sharding.number_within_shards(checksum_df).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier and score documents, holding out 25% of labels for evaluation."""
    docs_df = _read_texts(spark, data_dir)
    labels_df = read_corpus_table(spark, data_dir, "labels")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = train_classifier(docs_df, labels_df.filter(~is_held_out))
    scored_df = score_documents(docs_df, model, threshold=0.7)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def measure_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed from each document by deduplicating 100-byte substrings."""
    return remove_repeated_bytes(_read_texts(spark, data_dir), window_bytes=100).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words removed per document by dropping 13-grams found in earlier documents."""
    normalized_text = F.array_join(split_words(F.col("kept_text")), " ")
    return remove_repeated_passages(
        _read_texts(spark, data_dir), window_words=13
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its results under the base and current policies."""
    return quality_rules.apply_policy(_stage_quality_metrics(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (quality_rules.BASE_POLICY.failures() != 0).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def quality_rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the documents rejected by each rule of each policy, in total and by that rule alone."""
    policies = quality_rules.BASE_POLICY, quality_rules.CURRENT_POLICY
    return quality_rules.compute_rule_ablation(
        _stage_quality_metrics(spark, data_dir), policies
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token IDs and decoded bytes."""
    ranks_file = tokenizer_file(ENCODING_RANKS)
    token_ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encode_documents(
        _read_texts(spark, data_dir), ranks_file, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, then read them back and return each record's metadata."""
    output_dir = output_dir or create_scratch_folder(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), output_dir)
    return warc.read_archives(spark, output_dir, with_payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count tokens and flag documents over the context limit. Pass ``cache_dir`` to reuse counts."""
    cache_dir = cache_dir or create_scratch_folder(spark, "token-counts")
    counts_df = count_tokens(
        _read_texts(spark, data_dir), tokenizer_file(COUNTING_TOKENIZER), cache_dir
    )
    is_over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", is_over_limit.alias("over_limit")
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text")


def _stage_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_to_parquet(
        quality_rules.compute_quality_metrics(_read_texts(spark, data_dir)).drop(
            "text"
        ),
        "ledger",
    )


def _array_size(col_name: str) -> Column:
    return F.size(col_name).cast("long")
