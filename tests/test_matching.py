"""Tests for fuzzy text matching and connected components against brute-force reference implementations."""

import random
from itertools import combinations

import pytest

from ledgerflow.operators import similarity
from ledgerflow.operators.components import connected_components
from tests.support import assert_rows


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def generate_misspellings(seed: int) -> list[str]:
    rng = random.Random(seed)
    texts = {"", "a", "ab", "ana velmont", "zoë 🙂 dovathorp-calendale"}
    while len(texts) < 150:
        text = rng.choice(sorted(texts))
        pos = rng.randint(0, len(text))
        texts.add(
            text[:pos]
            + rng.choice(["", "a", "é", "🙂"])
            + text[pos + rng.randint(0, 1) :]
        )
    return sorted(texts, key=lambda text: (len(text), text))


def check_near_texts(frame, texts):
    df = frame(
        [(1, text) for text in texts * 2] + [(2, "a"), (None, "a"), (None, "b")],
        "block int, name string",
    )
    expected = [
        (1, *pair, distance)
        for pair in combinations(texts, 2)
        if (distance := edit_distance(*pair)) <= 2
    ]
    assert_rows(similarity.find_similar_text_pairs(df, "block", "name"), expected)


@pytest.mark.parametrize("pieces", similarity.PIECES_BY_BLOCK_SIZE.values())
def test_finds_all_similar_pairs_for_each_segment_count(frame, monkeypatch, pieces):
    monkeypatch.setattr(similarity, "PIECES_BY_BLOCK_SIZE", {0: 3, 10: pieces})
    check_near_texts(frame, generate_misspellings(seed=pieces))


def test_finds_all_similar_pairs_with_skewed_signatures(frame, as_if_large):
    check_near_texts(frame, [f"customer {i:03}" for i in range(120)])


def compute_reference_roots(edges):
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(nodes))
        for node, nodes in component_by_node.items()
        if node != min(nodes)
    ]


@pytest.mark.parametrize("edges_per_chunk", [4, 1000])
def test_component_root_is_minimum_node_for_chains_stars_and_cycles(
    frame, edges_per_chunk
):
    rng = random.Random(3)
    chain = rng.sample([f"c{i}" for i in range(120)], 120)
    edges = [*zip(chain, chain[1:], strict=False), *(("z", f"s{i}") for i in range(60))]
    edges += [
        ("🙂", "￮"),
        ("￮", "🙂"),
        ("x", "y"),
        ("y", "w"),
        ("w", "x"),
        ("alone", "alone"),
    ]
    rng.shuffle(edges)
    actual = connected_components(
        frame([*edges, ("x", None)], "one string, other string"), edges_per_chunk
    )
    assert_rows(actual, compute_reference_roots(edges))
