import itertools
import random

import pyarrow.parquet as pq
import pytest

from tallyhouse import workspace
from tallyhouse.operators.graphs import connected_components, follow_links
from tallyhouse.operators.identity import find_one_edit_pairs, find_similar_names
from tallyhouse.sources.filesystem import Folder
from tests.support import make_df, sort_rows, collect_sorted


@pytest.mark.parametrize("algorithm", [follow_links, connected_components])
def test_retains_only_final_iteration_output(spark, tmp_path, monkeypatch, algorithm):
    chain_df = make_df(spark, "node long, target long", [(n + 1, n) for n in range(12)])
    # Use an isolated directory: other applications may write to the shared one concurrently.
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    algorithm(chain_df)
    assert len(Folder(spark, str(tmp_path)).names()) == 1


def test_follow_links_resolves_terminal_nodes_and_detects_cycles(spark):
    rng = random.Random(2)
    links = {n: rng.randrange(105) for n in range(100)}
    links |= {n: n + 1 for n in range(200, 330)}
    links |= {400: 400, 401: 400, 402: 403, 403: 402}

    def find_terminal(node):
        for hops in range(len(links) + 1):
            if node not in links:
                return node, hops
            node = links[node]
        return None, None

    resolved_df = follow_links(make_df(spark, "node long, target long", links.items()))
    assert collect_sorted(resolved_df) == sort_rows(
        (node, *find_terminal(node)) for node in links
    )


@pytest.mark.parametrize("shape", ["path", "hub", "random"])
def test_connected_components_match_set_union_reference(spark, shape):
    rng = random.Random(4)
    edges = {
        "path": list(itertools.pairwise(rng.sample(range(200), 200))),
        "hub": [(150, n) for n in range(200)],
        "random": [(rng.randrange(300), rng.randrange(300)) for _ in range(200)],
    }[shape]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    ]
    assert collect_sorted(
        connected_components(make_df(spark, "a long, b long", edges))
    ) == sorted(expected)


def test_one_edit_pairs_match_brute_force(spark):
    rng = random.Random(6)
    texts = {"".join(rng.choices("ab ñ📦", k=rng.randint(1, 5))) for _ in range(400)}
    long_text = "".join(rng.choices("abc", k=700))
    for position, edit in itertools.product(
        [0, 63, 64, 349, 350, 699], ["", "z", "zz"]
    ):
        texts |= {long_text, long_text[:position] + edit + long_text[position + 1 :]}
    texts |= {"a" * n for n in range(60, 70)}

    def is_one_edit_apart(a, b):
        prefix_len = next(
            (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
        )
        a, b = a[prefix_len:], b[prefix_len:]
        return a[1:] == b[1:] or a[1:] == b or a == b[1:]

    pairs_df = find_one_edit_pairs(make_df(spark, "text string", zip(texts)), "text")
    expected = [
        pair
        for pair in itertools.combinations(sorted(texts), 2)
        if is_one_edit_apart(*pair)
    ]
    assert collect_sorted(pairs_df.selectExpr("a.text AS a", "b.text AS b")) == expected


def test_detects_single_edit_at_every_position_and_length(spark):
    chars = map(chr, itertools.count(0x4E00))
    expected = []
    for length in range(20):
        for position, num_replaced in [
            (length, 0),
            *itertools.product(range(length), [0, 1]),
        ]:
            # Pairs use disjoint characters, so each must be detected independently.
            text = "".join(itertools.islice(chars, length))
            edited = text[:position] + next(chars) + text[position + num_replaced :]
            expected.append((min(text, edited), max(text, edited)))
    texts = sorted(itertools.chain(*expected))
    expected += itertools.combinations([text for text in texts if len(text) <= 1], 2)
    pairs_df = find_one_edit_pairs(make_df(spark, "text string", zip(texts)), "text")
    assert collect_sorted(pairs_df.selectExpr("a.text AS a", "b.text AS b")) == sorted(
        set(expected)
    )


def test_skips_signatures_for_strings_sharing_only_one_half(spark):
    rng = random.Random(3)
    texts = [
        "hardware and tools " + "".join(rng.choices("abcdefgh", k=16))
        for _ in range(300)
    ]
    pairs_df = find_one_edit_pairs(
        make_df(spark, "text string", zip([*texts, texts[0] + "s"])), "text"
    )
    assert collect_sorted(pairs_df.selectExpr("a.text AS a", "b.text AS b")) == [
        (texts[0], texts[0] + "s")
    ]
    assert sum(pq.read_metadata(file).num_rows for file in pairs_df.inputFiles()) == 2


def test_similar_names_count_duplicates_and_exclude_missing_names(spark):
    names = [
        None,
        "",
        " ",
        "unknown",
        "unknowns",
        "a",
        "b",
        " Acme",
        "acme",
        "acme",
        "acne",
    ]
    customers_df = make_df(spark, "customer_name string", zip(names))
    assert collect_sorted(find_similar_names(customers_df)) == [
        ("a", "b", 1, 1),
        ("acme", "acne", 3, 1),
    ]
    assert collect_sorted(find_similar_names(customers_df.limit(0))) == []
