"""Test near-duplicate embedding detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from ledgerflow.llm.embedding_dedup import (
    CellOptions,
    cluster_embeddings,
    fit_centroids,
)
from tests.support import assert_rows, collect_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(
    "sample_rows", [8192, 320], ids=["one level", "several levels"]
)
def test_finds_edges_with_high_recall_and_no_overcounting(frame, sample_rows):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(1200, 64)))
    near_threshold = base_vectors[:600] + rng.normal(size=(600, 64)) * 0.024
    dense_cluster = base_vectors[0] + rng.normal(size=(900, 64)) * 0.005
    vectors = np.concatenate(
        [
            base_vectors,
            near_threshold,
            dense_cluster,
            dense_cluster[:50],
            dense_cluster[:50],
        ]
    )
    labels = (np.arange(len(vectors)) % 10 == 0).astype(int)
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    true_components = np.arange(len(vectors))
    for _ in range(6):
        true_components = np.where(adjacency, true_components, len(vectors)).min(axis=1)

    embeddings_df = frame(
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)),
        EMBEDDING_SCHEMA,
    )
    result_df = cluster_embeddings(
        embeddings_df,
        label="label",
        options=CellOptions(40, sample_rows=sample_rows, block_rows=200),
    )
    ids, degrees, components, is_kept = np.array(sorted(collect_rows(result_df))).T
    true_degrees = adjacency.sum(axis=1) - 1
    assert (
        (degrees <= true_degrees).all()
        and (true_components[components] == true_components).all()
        and (is_kept == (ids == components)).all()
    )
    assert degrees[true_degrees == 1].mean() > 0.98
    assert (
        components[1800:] == true_components[1800:]
    ).all() and degrees.sum() > 0.999 * true_degrees.sum()


def test_invalid_or_unlabeled_vectors_have_no_edges(frame, as_if_large):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singletons = [
        *((vector, 1) for vector in invalid_vectors * 2),
        ([1.0, 2.0], None),
        ([1.0, 2.0], None),
        ([1.0, 2.0], 2),
    ]
    singleton_rows = [
        (10 + index, *row)
        for index, row in enumerate([*singletons, ([1.0, 2.0, 0.0], 1)])
    ]
    duplicate_rows = [
        (2, [1.0, 2.0], 1),
        (2, [1.0, 2.0], 1),
        (3, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    embeddings_df = frame(
        [*singleton_rows, *duplicate_rows], EMBEDDING_SCHEMA
    ).selectExpr("*", "0 AS node", "0 AS kept", "0 AS id")
    expected = [(2, 3, 2, True), (2, 3, 2, True), (3, 3, 2, False), (None, 3, 2, False)]
    assert_rows(
        cluster_embeddings(embeddings_df, label="label"),
        [*expected, *((row[0], 0, row[0], True) for row in singleton_rows)],
    )


def test_transitively_similar_vectors_form_one_component(frame):
    rows = [
        (9 - step, [math.cos(0.15 * step), math.sin(0.15 * step)], None)
        for step in range(10)
    ]
    expected = [
        (vec_id, 1 if vec_id in (0, 9) else 2, 0, vec_id == 0) for vec_id in range(10)
    ]
    assert_rows(cluster_embeddings(frame(rows, EMBEDDING_SCHEMA)), expected)


def test_near_duplicates_yield_single_centroid():
    dense_cluster = l2_normalize(
        np.ones(32) + np.random.default_rng(2).normal(size=(200, 32)) * 0.05
    )
    assert len(fit_centroids(dense_cluster, 20, 0.98, 3)) == 1


def test_empty_input_returns_no_clusters(frame):
    assert_rows(cluster_embeddings(frame([], EMBEDDING_SCHEMA), label="label"), [])
