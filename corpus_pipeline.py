"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve the input schema. The first stage filters out null, blank and very
short texts, and the second removes duplicate rows. Null ids sort last, and nulls in other columns
pass through. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import encode_documents
from tallyhouse.llm.decontamination import decontaminate
from tallyhouse.llm.frames import stage_to_parquet
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.quality_rules import drop_low_quality
from tallyhouse.llm.queries import ENCODING_RANKS, read_corpus_table
from tallyhouse.llm.vocabularies import tokenizer_file
from tallyhouse.llm.word_dedup import drop_repeated_passages
from tallyhouse.workspace import release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy."""
    return drop_low_quality(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, similarity_percent=80)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages seen in an earlier document, and drop documents left empty."""
    return _refresh_char_count(drop_repeated_passages(docs, window_words=50))


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at a 5% benchmark overlap threshold; remove the overlap from the rest."""
    return _refresh_char_count(
        decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents with BPE, adding ``token_ids`` and ``n_tokens``."""
    return encode_documents(docs, tokenizer_file(ENCODING_RANKS))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", remove_benchmark),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    staged_dfs = []
    for name, stage in STAGES:
        docs = stage_to_parquet(stage(spark, docs, sf_dir), name)
        release(*staged_dfs)
        staged_dfs = [docs]
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute non-null ``n_chars`` values if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    n_chars = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), n_chars))
