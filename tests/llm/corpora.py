"""Small synthetic corpora for tests."""

import random

from tests.support import make_df

DOCS_SCHEMA = "doc_id long, text string"
_SYLLABLES = ["ka", "lo", "Mi", "né", "su", "tra", "ві", "on", "pe", "ré", "du", "語"]


def generate_text(seed, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


def make_edge_case_docs() -> list[tuple]:
    """Build docs with nulls, blanks, duplicates, ID ties, periodic/long text, a shared passage."""
    base = generate_text("base", 150)
    passage = generate_text("passage", 70)
    texts = [
        None,
        "",
        " \n\t ",
        None,
        "",
        "one",
        "ONE",
        "two words",
        "a\0b \x1c c d 😀",
    ]
    texts += [base, base, base.upper(), base.replace(" ", "\r\n\v ")]
    texts += [f" {base}\n", f"{base} {base}"]
    texts += [apply_random_edits(base, seed, seed) for seed in range(1, 9)]
    texts += [
        "a" * 900,
        "a" * 300,
        "ab " * 400,
        "ab " * 60 + "cd " * 60,
        "x y z\n" * 90,
    ]
    texts += [
        f"{generate_text(seed, seed % 20)} {passage} {generate_text(-seed, seed % 7)}"
        for seed in range(80)
    ]
    texts += [f"{generate_text('long', 30_000)} {passage}"]
    random.Random(1).shuffle(texts)
    docs = [(3 * i - 50, text) for i, text in enumerate(texts)]
    duplicate_text = generate_text("twice", 60)
    same_id_text = generate_text("tied", 60)
    docs += [
        (1000, duplicate_text),
        (1000, duplicate_text),
        (1001, same_id_text),
        (1001, f"{generate_text(0, 30)} {same_id_text}"),
    ]
    return docs + [(None, base), (None, generate_text("nameless", 60)), (None, None)]


def documents(spark, rows, num_partitions: int = 3):
    return make_df(spark, DOCS_SCHEMA, rows).repartition(num_partitions)
