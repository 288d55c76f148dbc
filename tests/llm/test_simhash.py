"""Tests for SimHash clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations_with_replacement

import pytest
import xxhash

from ledgerflow.llm import simhash
from ledgerflow.llm.simhash import (
    drop_near_duplicates,
    assign_grid_axes,
    link_fingerprints,
    cluster_by_simhash,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    has_conflicting_columns_intact,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
    split,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_rows


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def compute_reference_fingerprint(text):
    words = split(lower_ascii(text))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % (1 << 64)).bit_count() <= max_distance
    ]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


@pytest.fixture(scope="module")
def documents():
    words = generate_text("drift", 1500).split()
    near_duplicates = []
    for step in range(25):
        words[step * 50] = f"CHANGE{step}"
        near_duplicates.append((100 - step, " ".join(words)))
    return [
        *near_duplicates,
        (None, near_duplicates[0][1]),
        *make_edge_case_documents(),
    ]


@pytest.fixture(scope="module")
def expected(documents):
    fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in documents
    ]
    distinct = {fp for _, fp in fingerprints}
    clusters = find_connected_components(
        distinct, find_pairs_within_distance(distinct, 3)
    )
    assert max(map(len, clusters.values())) > 3
    rows_with_id = [(doc_id, fp) for doc_id, fp in fingerprints if doc_id is not None]
    return [
        (
            doc_id,
            fp,
            min((k for k, v in rows_with_id if v in clusters[fp]), default=None),
        )
        for doc_id, fp in fingerprints
    ]


def test_clusters_match_brute_force_reference(frame, documents, expected, as_if_large):
    assert_rows(
        cluster_by_simhash(with_conflicting_columns(frame(documents, DOCUMENT_SCHEMA))),
        expected,
    )


def test_keeps_exactly_one_row_per_cluster(frame, documents, expected):
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(frame(documents, DOCUMENT_SCHEMA))
    ).collect()
    assert_rows(
        [(row.doc_id, compute_reference_fingerprint(row.text)) for row in deduplicated],
        {r[:2] for r in expected if r[0] == r[2]},
    )
    assert has_conflicting_columns_intact(deduplicated)


def test_tie_break_for_equal_id_and_text_is_independent_of_row_order(frame):
    rows = [(1, "the same text", source) for source in ("a", None, "null", "b")]
    input_dfs = (
        frame(ordered_rows, f"{DOCUMENT_SCHEMA}, source string")
        for ordered_rows in (rows, rows[::-1])
    )
    forward_result, reversed_result = (
        drop_near_duplicates(df.selectExpr("*", "map(1, 2) AS m")).collect()
        for df in input_dfs
    )
    assert len(forward_result) == 1 and forward_result == reversed_result


@pytest.mark.parametrize(
    ("fingerprints", "count"), [(10**8, 2), (10**9, 6), (10**11, 12)]
)
def test_some_grid_covers_at_most_one_of_any_three_bit_flips(fingerprints, count):
    grids = assign_grid_axes(3, fingerprints)
    assert len(grids) == count
    for changed_axes in combinations_with_replacement(range(32), 3):
        assert any(sum(axis in axes for axis in changed_axes) <= 1 for axes in grids)


@pytest.mark.parametrize(
    ("distance", "block_rows", "strangers"),
    [(1, 512, 16), (3, 8, 16), (3, 512, 1e-7), (6, 512, 16)],
)
def test_grid_preserves_connected_components_for_any_flipped_bits(
    frame, monkeypatch, distance, block_rows, strangers
):
    monkeypatch.setattr(simhash, "STRANGERS_PER_CELL", strangers)
    rng, fingerprints = random.Random(distance), set()
    for centre, n_variants in [
        (0, 30),
        (2**64 - 1, 30),
        (12345, 200),
        *((rng.getrandbits(64), 1) for _ in range(300)),
    ]:
        fingerprints.add(to_signed_int64(centre))
        for _ in range(n_variants):
            flipped_bits = rng.sample(
                rng.choice([range(64), range(56, 64)]),
                rng.choice([distance, distance + 1]),
            )
            fingerprints.add(
                to_signed_int64(centre ^ sum(1 << bit for bit in flipped_bits))
            )
    edges = collect_rows(
        link_fingerprints(
            frame([(fp,) for fp in fingerprints], "fingerprint long"),
            distance,
            block_rows,
        )
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_empty_input_returns_no_clusters(frame):
    assert_rows(cluster_by_simhash(frame([], DOCUMENT_SCHEMA)), [])
