"""Tests that source mixing is deterministic and approximates each source's target size."""

import random
import re
from collections import Counter
from dataclasses import replace

import pytest

from ledgerflow.llm.mixing import (
    MixConfig,
    cycling_weights,
    fixed_weights,
    mix_sources,
    plan_mix,
)
from tests.llm.corpora import (
    has_conflicting_columns_intact,
    make_edge_case_documents,
    split,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
CYCLING_RECIPE = MixConfig(cycling_weights([1, 2, 3]))


@pytest.fixture(scope="module")
def documents():
    """Return rows heavily skewed toward source B. In code point order, the sources are B, a, empty, é and null."""
    rng = random.Random(1)
    sources = ["B"] * 20_000 + ["a"] * 50 + ["é"] * 4000 + [None] * 1500
    rows = [
        (doc_id, "w " * rng.randint(1, 9), source)
        for doc_id, source in enumerate(sources)
    ]
    return [*rows, (-1, None, "empty"), (-2, "", "B")]


@pytest.fixture(scope="module")
def plan(frame, documents):
    return plan_mix(frame(documents, SOURCE_DOCUMENT_SCHEMA), CYCLING_RECIPE).collect()


def test_redistributes_excess_budget_from_capped_sources_by_weight(documents, plan):
    sizes = Counter()
    for _, text, source in documents:
        sizes[source] += len(split(text))
    remaining = sizes.total() - 3 * sizes["a"] - 3 * sizes[None]
    targets = {
        "B": remaining / 2,
        "a": 3.0 * sizes["a"],
        "empty": 0.0,
        "é": remaining / 2,
        None: 3.0 * sizes[None],
    }
    assert_rows(
        {(row.source, row.source_size, row.target) for row in plan},
        [(s, sizes[s], targets[s]) for s in sizes],
    )


def test_each_source_is_within_half_a_document_of_target(plan):
    for source, target in {(row.source, row.target) for row in plan}:
        rows = [row for row in plan if row.source == source]
        assert abs(sum(row.taken for row in rows) - target) <= 4.5
        assert max(row.copies for row in rows) <= min(
            3, min(row.copies for row in rows) + 1
        )


def test_smaller_mix_is_subset_of_larger_regardless_of_order_and_partitioning(
    frame, documents, plan
):
    smaller_plan_df = plan_mix(
        frame(documents[::-1], SOURCE_DOCUMENT_SCHEMA).repartition(3),
        replace(CYCLING_RECIPE, share=0.4),
    )
    copies_by_id = {row.doc_id: row.copies for row in plan}
    assert all(
        row.copies <= copies_by_id[row.doc_id] for row in smaller_plan_df.collect()
    )
    assert not re.search("Python|Arrow|Sort", get_physical_plan(smaller_plan_df))


def test_mix_contains_planned_copies_of_each_row(frame, as_if_large):
    rows = [
        (*row, [None, "long", "unweighted"][(row[0] or 0) % 3])
        for row in make_edge_case_documents()
    ]
    config = MixConfig(fixed_weights({None: 5, "long": 1}))
    input_df = with_conflicting_columns(frame(rows, SOURCE_DOCUMENT_SCHEMA))
    planned = plan_mix(input_df, config).collect()
    mixed = mix_sources(input_df, config).collect()
    assert len(planned) == len(rows) and {
        row.copies for row in planned if row.source == "unweighted"
    } == {0}
    assert Counter(row.doc_id for row in mixed) == Counter(
        row.doc_id for row in planned for _ in range(row.copies)
    )
    assert {tuple(row[:3]) for row in mixed} <= set(
        rows
    ) and has_conflicting_columns_intact(mixed)


def test_samples_nothing_from_input_without_words(frame):
    assert_rows(plan_mix(frame([], SOURCE_DOCUMENT_SCHEMA), CYCLING_RECIPE), [])
    assert_rows(
        plan_mix(frame([(1, None, None)], SOURCE_DOCUMENT_SCHEMA), CYCLING_RECIPE),
        [(1, 0, 0, 0.0, 0, 0, None)],
    )
