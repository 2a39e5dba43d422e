import pytest

import corpus_pipeline
from tests.llm.corpora import apply_random_edits, generate_text
from tests.support import make_df, collect_sorted

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text("item", 30)


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(rows):
        docs = [
            (doc_id, text, None, "web", text and len(text) or 0)
            for doc_id, text in rows
        ]
        make_df(spark, DOCUMENTS_SCHEMA, docs).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        benchmark = make_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)])
        benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
        return corpus_pipeline.run(spark, str(tmp_path))

    return run_pipeline


def test_pipeline_applies_every_stage(run, library_encoder):
    clean_text = generate_text(1, 200)
    passage = generate_text("passage", 51)
    long_text = generate_text("long", 40_000)
    rows = [
        (1, clean_text),
        (1, clean_text),
        (2, clean_text),
        (3, apply_random_edits(clean_text, 1, 2)),
        (None, clean_text),
    ]
    rows += [(4, None), (5, ""), (6, "too short"), (7, "buy now " * 50)]
    rows += [
        (8, f"{passage} {generate_text(8, 90)}"),
        (9, f"{passage} {generate_text(9, 90)}"),
        (10, passage),
    ]
    rows += [
        (11, f"{BENCHMARK_ITEM} {generate_text(11, 90)}"),
        (12, f"{BENCHMARK_ITEM} {long_text}"),
        (None, generate_text(13, 40)),
    ]
    expected = [
        rows[-1],
        (1, clean_text),
        rows[9],
        (9, generate_text(9, 90)),
        (12, long_text),
    ]
    assert collect_sorted(
        run(rows), "doc_id", "text", "lang", "n_chars", "token_ids"
    ) == [
        (doc_id, text, None, len(text), library_encoder.encode_ordinary(text))
        for doc_id, text in expected
    ]


def test_empty_input_returns_no_tokens(run):
    assert collect_sorted(run([]), "token_ids") == []
