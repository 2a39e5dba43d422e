"""Rule-based quality filtering using per-document metrics and a bitmask of failed rules.

Texts are read once to compute the metrics. Policies and ablations then work from the bitmask, so
they can be changed and compared without rescanning the corpus. Everything runs in Spark SQL, and
computing the metrics requires no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import (
    with_struct_fields,
    has_words,
    pack_documents,
    unpack_documents,
    split_words,
)

REPEAT_WINDOW = 5
SYMBOL_PATTERN = "[#*$%&|<>]"

# Rule names and failure conditions. Append only: a rule's position is its bit in stored bitmasks.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words",
    "mostly_capitals": "2 * n_capitals > word_chars",
    "few_letters": "2 * n_non_letters > word_chars",
}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules. A document is kept if it passes all of them."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - RULES.keys():
            raise ValueError(f"Unknown rules: {', '.join(sorted(unknown))}")

    def failures(self) -> Column:
        """Return ``failure_bits`` masked to this policy's rules."""
        return F.col("failure_bits").bitwiseAND(sum(map(rule_bit, set(self.rules))))


BASE_POLICY = QualityPolicy(1, ("too_few_words", "repeated_passages"))
CURRENT_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "mostly_capitals",
        "few_letters",
    ),
)


def rule_bit(name: str) -> int:
    """Return the rule's bit flag in ``failure_bits``."""
    return 1 << list(RULES).index(name)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add per-document quality metrics and ``failure_bits``, a bitmask of failed rules.

    - ``n_words`` and ``word_chars``: the number of words and of code points in them;
    - ``n_symbols``, ``n_capitals`` and ``n_non_letters``: code point counts by character class;
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line;
    - ``n_repeat_words``: words covered by five-word windows that occur more than once in the text.

    For null or blank texts, all metrics are zero and only ``too_few_words`` fails.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), has_words)
    tokenized = F.struct(split_words(text).alias("words"), lines.alias("lines"))
    # Wrap the metrics in a generator so downstream filters and projections cannot re-evaluate them.
    metrics = F.explode(
        F.transform(F.array(tokenized), lambda x: _compute_text_metrics(text, x))
    )
    bits = (
        F.when(F.expr(condition), rule_bit(name)).otherwise(0)
        for name, condition in RULES.items()
    )
    failure_bits = reduce(lambda mask, bit: mask.bitwiseOR(bit), bits).cast("long")
    return with_struct_fields(docs, metrics).withColumn("failure_bits", failure_bits)


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Evaluate a policy against quality metrics, adding ``kept`` and ``policy_version``."""
    policy_cols = {
        "kept": policy.failures() == 0,
        "policy_version": F.lit(policy.version),
    }
    return metrics.withColumns(policy_cols)


def drop_low_quality(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the documents that pass the policy, unchanged."""
    return unpack_documents(
        apply_policy(compute_quality_metrics(pack_documents(docs)), policy).filter(
            "kept"
        )
    )


def compute_rule_ablation(
    metrics: DataFrame, policies: Sequence[QualityPolicy] = (CURRENT_POLICY,)
) -> DataFrame:
    """Compute ablation statistics per ``policy_version`` and ``rule`` in one pass over the metrics.

    ``n_failed`` counts the documents that fail the rule. ``n_regained`` counts those that fail no
    other rule and would be kept without it, and ``words_regained`` is their total word count.
    ``fails_with`` and ``implies`` are bitmasks of the other rules that fail on any and on all of
    the failing documents, respectively. Empty input produces zeros.
    """
    failure_counts = metrics.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )

    def build_rule_stats(policy: QualityPolicy, rule: str) -> Column:
        failed = F.col("failure_bits").bitwiseAND(rule_bit(rule)) != 0
        other_failures = F.when(failed, policy.failures().bitwiseXOR(rule_bit(rule)))
        aggregations = {
            "n_failed": F.sum(F.when(failed, F.col("docs"))),
            "n_regained": F.sum(F.when(other_failures == 0, F.col("docs"))),
            "words_regained": F.sum(F.when(other_failures == 0, F.col("words"))),
            "fails_with": F.bit_or(other_failures),
            "implies": F.bit_and(other_failures),
        }
        return F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule).alias("rule"),
            *(
                F.coalesce(agg, F.lit(0)).alias(name)
                for name, agg in aggregations.items()
            ),
        )

    rule_stats = F.array(
        *(
            build_rule_stats(policy, rule)
            for policy in policies
            for rule in policy.rules
        )
    )
    return failure_counts.agg(rule_stats.alias("effects")).select(F.inline("effects"))


def _compute_text_metrics(text: Column, tokenized: Column) -> Column:
    words = tokenized["words"]
    lines = tokenized["lines"]
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.char_length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(
            _has_duplicate_window_hash(words), _count_repeated_words(words)
        ).otherwise(0),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\s]")),
    }
    return F.struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )


def _window_starts(words: Column) -> Column:
    return F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)


def _has_duplicate_window_hash(words: Column) -> Column:
    """Check for duplicate window hashes. Most texts have none and can skip the sort."""
    hashes = F.transform(
        _window_starts(words),
        lambda start: F.xxhash64(
            *(words[start + offset] for offset in range(REPEAT_WINDOW))
        ),
    )
    n_windows = F.size(words) - REPEAT_WINDOW + 1
    return F.when(n_windows > 1, F.size(F.array_distinct(hashes)) < n_windows)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows, sorting to make duplicates adjacent."""

    def build_window(start: Column) -> Column:
        ngram = F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return F.struct(ngram.alias("words"), start.alias("start"))

    def get_duplicate_starts(windows: Column) -> Column:
        def has_duplicate(window: Column, idx: Column) -> Column:
            neighbours = (F.get(windows, idx + offset)["words"] for offset in (-1, 1))
            return window["words"].isin(*neighbours)

        return F.sort_array(F.filter(windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, idx: Column) -> Column:
            return F.least(start - F.get(starts, idx - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
        )

    # Each step transforms a single-element array so that its input is evaluated only once.
    windows = F.array(F.sort_array(F.transform(_window_starts(words), build_window)))
    return F.transform(F.transform(windows, get_duplicate_starts), count_covered_words)[
        0
    ]
