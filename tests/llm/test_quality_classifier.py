import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import quality_classifier
from tallyhouse.llm.quality_classifier import score_documents, train_classifier
from tallyhouse.llm.subword_model import NUM_BUCKETS, HashedFeatures
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text
from tests.support import make_df, collect_sorted, collect_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def example(number: int) -> tuple[int, str]:
    """Build a document with clean text for odd IDs, or one of two kinds of spam for even IDs."""
    spam = (
        (generate_text(number, 4) + " ") * 10
        if number % 4
        else generate_text(number, 40).replace(" ", "$$ ")
    )
    return number, generate_text(number, 40) if number % 2 else spam


def test_scoring_features_match_training_features(awkward_rows):
    texts = pa.array([brute_force.utf8(text) for _, text in awkward_rows])
    weights = np.random.default_rng(0).normal(size=NUM_BUCKETS)
    expected = [
        weights[buckets] @ freqs for buckets, freqs in HashedFeatures(texts).bags()
    ]
    assert HashedFeatures(texts).means(weights) == pytest.approx(expected, abs=1e-6)
    unbatched = [
        HashedFeatures(texts[row : row + 1]).means(weights)[0]
        for row in range(len(texts))
    ]
    assert unbatched == pytest.approx(expected, abs=1e-6)


def test_classifies_unseen_documents(spark, awkward, awkward_rows):
    docs = documents(
        spark, [*map(example, range(200)), (200, None), (None, "no id"), example(1)]
    )
    labels = [(doc_id, doc_id % 2) for doc_id in range(100)] * 2
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [*labels, (None, 1), (101, None), (102, 7), (200, 0), (999, 1)],
    )
    model = train_classifier(docs, labels, steps=2000)
    scored_df = score_documents(docs.filter("doc_id BETWEEN 100 AND 199"), model)
    assert collect_sorted(scored_df, "doc_id", "predicted") == [
        (n, n % 2) for n in range(100, 200)
    ]

    retrained_model = train_classifier(docs.repartition(5), labels, steps=2000)
    assert np.array_equal(retrained_model.vectors, model.vectors)
    scores = collect_tuples(score_documents(awkward, model), "score")
    assert len(scores) == len(awkward_rows) and all(
        0 <= score <= 1 for (score,) in scores
    )


def test_training_sample_respects_row_and_size_limits(spark):
    docs = documents(spark, [(i % 50, f"{i:010}") for i in range(100)])
    labels = make_df(spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id in range(100)])
    assert (
        quality_classifier._sample_training_data(
            docs, labels, "quality", 20, 10_000
        ).count()
        == 20
    )
    assert (
        quality_classifier._sample_training_data(
            docs, labels, "quality", 20, 75
        ).count()
        == 7
    )


def test_empty_training_set_yields_neutral_scores(spark, awkward):
    model = train_classifier(awkward, make_df(spark, LABELS_SCHEMA, []))
    assert set(
        collect_tuples(score_documents(awkward, model), "score", "predicted")
    ) == {(0.5, 0)}
