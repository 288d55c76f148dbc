"""Tests that approximate queries stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from ledgerflow.queries import quality, reports, sql_parts
from tests.support import connect_duckdb, collect_rows


@pytest.fixture(params=["large_bank", "awkward_bank", "empty_bank"])
def tables(request):
    return request.getfixturevalue(request.param)


def query_exact_results(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_distinct_counts_per_column(spark, tables):
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(quality.approx_distinct_profile(spark, tables))
    }
    counts_sql = sql_parts.union_all(
        f"SELECT 'raw_{table}', '{name}', count({name}), count(DISTINCT {name}) FROM raw_{table}"
        for table, names in sql_parts.RAW_COLUMNS.items()
        for name in names
    )
    assert estimates == {
        (table, name): (non_null_count, approx_count(distinct_count))
        for table, name, non_null_count, distinct_count in query_exact_results(
            tables, counts_sql
        )
    }


def test_approx_active_accounts_per_day_and_trailing_30_days(spark, tables):
    counts_sql = f"""
        WITH active AS (SELECT transaction_date::DATE AS day, account_id FROM {sql_parts.VALID_TRANSACTIONS})
        SELECT d.day, count(*) FILTER (a.day = d.day), count(DISTINCT account_id) FILTER (a.day = d.day),
            count(DISTINCT account_id)
        FROM (SELECT DISTINCT day FROM active) d JOIN active a ON a.day BETWEEN d.day - 29 AND d.day GROUP BY ALL"""
    expected = [
        (day, row_count, approx_count(daily_active), approx_count(trailing_active))
        for day, row_count, daily_active, trailing_active in query_exact_results(
            tables, counts_sql
        )
    ]
    assert sorted(
        collect_rows(reports.approx_active_accounts(spark, tables))
    ) == sorted(expected)


def test_approx_balance_percentiles(spark, tables):
    balances = defaultdict(list)
    balances_sql = f"SELECT {sql_parts.normalize_text_sql('account_type')}, balance FROM {sql_parts.ACCOUNTS} ORDER BY balance"
    for account_type, balance in query_exact_results(tables, balances_sql):
        balances[account_type].append(balance)

    estimates = collect_rows(reports.approx_balance_quantiles(spark, tables))
    assert {row[:2] for row in estimates} == {
        (account_type, percentile)
        for account_type in balances
        for percentile in (1, 25, 50, 75, 99)
    }
    for account_type, percentile, row_count, balance in estimates:
        sorted_balances = balances[account_type]
        min_rank = bisect_left(sorted_balances, balance) + 1
        max_rank = bisect_right(sorted_balances, balance)
        tolerance = row_count / 1000 + 1
        assert row_count == len(sorted_balances) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= percentile * row_count / 100 <= max_rank + tolerance
        )


def test_approx_busiest_accounts(spark, tables):
    counts_sql = "SELECT account_id, count(*) FROM raw_transactions WHERE account_id IS NOT NULL GROUP BY ALL"
    counts = dict(query_exact_results(tables, counts_sql))
    total = sum(counts.values())
    heavy_hitters = collect_rows(reports.approx_busiest_accounts(spark, tables))
    assert {row[0] for row in heavy_hitters} >= {
        account for account, count in counts.items() if count >= 0.002 * total
    }
    for account, estimate, total_rows in heavy_hitters:
        assert total_rows == total
        assert abs(estimate - counts[account]) <= 0.001 * total <= counts[account]
