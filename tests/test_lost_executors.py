"""Tests that salted joins and aggregations return the same rows when tasks are retried."""

import pytest

from ledgerflow.queries import gold
from tests.lost_output import losing_shuffle_output
from tests.support import LARGE_INPUT_CONF, assert_rows, collect_rows, session_settings


@pytest.mark.parametrize(
    "query", [gold.gold_account_totals, gold.gold_balance_snapshot]
)
def test_task_retries_do_not_drop_or_duplicate_hot_key_rows(spark, bank, query):
    expected = collect_rows(query(spark, bank).drop("last_updated"))
    with session_settings(spark, LARGE_INPUT_CONF), losing_shuffle_output(spark):
        assert_rows(query(spark, bank).drop("last_updated"), expected)
