"""Train a quality classifier on a bounded sample of labelled documents and score the corpus."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import with_struct_fields, text_bytes
from tallyhouse.llm.subword_model import HashedFeatures, SubwordModel
from tallyhouse.llm.tasks import apply_block_udf, text_block_slices

SAMPLE_ROWS = 4_000
SAMPLE_BYTES = 16 << 20


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    steps: int = 12_000,
    learning_rate: float = 0.1,
) -> SubwordModel:
    """Train a text-only classifier on a binary column of ``labels``, joined on ``doc_id``.

    Training uses at most ``sample_rows`` untruncated texts, totalling at most ``sample_bytes``.
    Sampling by id hash makes training deterministic. Null ids and labels other than 0 and 1 are
    ignored, and rows are deduplicated. With no training examples, every score is 0.5.
    """
    sample = _sample_training_data(
        docs, labels, label_col, sample_rows, sample_bytes
    ).toArrow()
    texts = sample["text"].combine_chunks()
    feature_bags = [
        bag
        for block in text_block_slices(texts)
        for bag in HashedFeatures(texts[block]).bags()
    ]
    return SubwordModel.fit(
        feature_bags, sample["label"].to_pylist(), steps, learning_rate
    )


def score_documents(
    docs: DataFrame, model: SubwordModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Null or blank texts are scored using only the model's bias terms. The broadcast model has a
    fixed size, and no shuffle is needed.
    """
    scorer = docs.sparkSession.sparkContext.broadcast(model.scorer())

    def score_block(texts: pa.Array) -> tuple:
        scores = scorer.value.probabilities(texts)[:, 1]
        return scores, (scores >= threshold).astype("int32")

    schema = "score double, predicted int"
    return with_struct_fields(
        docs, apply_block_udf(docs.sparkSession, score_block, schema, text_bytes())
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col(label_col).alias("label")).filter(
        F.col("label").isin(0, 1)
    )
    matched_labels = valid_labels.distinct().join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sort_keys = [F.xxhash64("doc_id"), "doc_id", "label"]
    sampled_labels = matched_labels.orderBy(*sort_keys).limit(max_rows)
    examples = docs.select("doc_id", text_bytes().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = examples.filter(F.length("text") <= max_bytes).distinct()
    examples = examples.orderBy(*sort_keys, "text").limit(max_rows)
    cumulative_bytes = F.sum(F.length("text")).over(Window.orderBy(*sort_keys, "text"))
    return examples.withColumn("so_far", cumulative_bytes).filter(
        F.col("so_far") <= max_bytes
    )
