"""Test that corpus queries with shuffles return the same rows when tasks are retried."""

import pytest

from ledgerflow.llm import queries
from tests.lost_output import losing_shuffle_output
from tests.support import assert_rows, collect_rows

SHUFFLE_QUERIES = [
    queries.embedding_duplicates,
    queries.token_file_round_trip,
    queries.repeated_passages,
    queries.simhash_duplicates,
    queries.language_model_scores,
    queries.source_mix,
]


@pytest.mark.parametrize("query", SHUFFLE_QUERIES)
def test_results_are_unchanged_after_shuffle_output_loss(spark, bank, query):
    expected = collect_rows(query(spark, bank))
    with losing_shuffle_output(spark):
        assert_rows(query(spark, bank), expected)
