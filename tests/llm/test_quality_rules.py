import pytest

from tallyhouse.llm import quality_rules
from tallyhouse.llm.quality_rules import (
    BASE_POLICY,
    QualityPolicy,
    compute_rule_ablation,
    apply_policy,
    compute_quality_metrics,
)
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text
from tests.support import make_df, sort_rows, collect_sorted

METRIC_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
RULE_RESULTS_SCHEMA = "failure_bits long, n_words long"


def test_quality_metrics_match_brute_force(awkward, awkward_rows):
    expected = [
        (doc_id, *brute_force.measurements(text)) for doc_id, text in awkward_rows
    ]
    assert collect_sorted(
        compute_quality_metrics(awkward), "doc_id", *METRIC_COLUMNS
    ) == sort_rows(expected)


def test_each_rule_sets_its_own_failure_bit(spark):
    five_gram = "one two three four five"
    failing_texts = {
        "too_few_words": generate_text(1, 9),
        "repeated_passages": f"{five_gram} {generate_text(1, 39)} {five_gram}",
        "many_symbols": f"{generate_text(1, 18)} #|",
        "repeated_lines": generate_text(1, 30) + "\nmenu" * 4,
        "odd_word_length": " ".join("abcdefghijkl"),
        "mostly_capitals": generate_text(1, 30).upper(),
        "few_letters": " ".join(map(str, range(100, 130))),
    }
    passing_texts = [
        generate_text(1, 10),
        f"{five_gram} {generate_text(1, 40)} {five_gram}",
        f"{generate_text(1, 19)} #|",
    ]
    expected = {
        text: quality_rules.rule_bit(rule) for rule, text in failing_texts.items()
    }
    expected |= dict.fromkeys(passing_texts, 0) | dict.fromkeys([None, "", " \n"], 1)
    docs = documents(spark, enumerate(expected))
    assert (
        dict(collect_sorted(compute_quality_metrics(docs), "text", "failure_bits"))
        == expected
    )
    assert collect_sorted(quality_rules.drop_low_quality(docs), "text") == sort_rows(
        zip(passing_texts)
    )


def test_policies_and_ablations_require_only_rule_results(spark):
    rule_results = make_df(
        spark,
        RULE_RESULTS_SCHEMA,
        [(0, 50), (1, 3), (3, 8), (4, 70), (6, 90), (2, 20), (2, 30)],
    )
    accepted_df = apply_policy(rule_results, BASE_POLICY).filter("kept")
    assert collect_sorted(accepted_df, "n_words", "policy_version") == [
        (50, 1),
        (70, 1),
    ]
    assert collect_sorted(apply_policy(rule_results).filter("kept"), "n_words") == [
        (50,)
    ]
    assert collect_sorted(compute_rule_ablation(rule_results, [BASE_POLICY])) == [
        (1, "repeated_passages", 4, 3, 140, 1, 0),
        (1, "too_few_words", 2, 1, 3, 2, 0),
    ]
    assert set(
        collect_sorted(
            compute_rule_ablation(make_df(spark, RULE_RESULTS_SCHEMA, [])),
            "n_failed",
            "implies",
        )
    ) == {(0, 0)}


def test_policy_rejects_unknown_rules():
    with pytest.raises(ValueError, match="too_long"):
        QualityPolicy(3, ("too_long",))


def test_filter_computes_metrics_once_without_python_udfs_or_shuffle(
    spark, small_dir, capsys
):
    quality_rules.drop_low_quality(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("regexp_extract_all(coalesce(text") <= 4
    assert "Python" not in plan and "Exchange" not in plan
