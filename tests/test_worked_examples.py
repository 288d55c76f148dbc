"""Test query edge cases on small synthetic datasets against hand-calculated results."""

import math
from datetime import date, datetime

import pytest

from ledgerflow.queries import cleaning, gold, quality, reports, warehouse
from tests.awkward_bank import write_bank
from tests.small_bank import make_balance_row
from tests.support import assert_rows, collect_rows


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_bank(tmp_path, **tables))


def customer(key, email="someone@mail.example"):
    return key, None, None, email


def make_staged_row(key, batch, day=1):
    return *make_balance_row(key, 0.0), batch, datetime(2025, 1, day)


def test_incremental_refresh_removes_customer_with_no_remaining_accounts(run):
    def make_update(account_id, customer_id, balance, day):
        return account_id, customer_id, balance, None, None, date(2025, 1, day)

    refreshed_df = run(
        gold.gold_incremental_refresh,
        raw_customers=[customer("C1"), customer("C2"), customer("C3")],
        raw_accounts=[("A1", "C1", 10.0), ("A2", "C2", 1.0), ("A3", "C3", 5.0)],
        account_updates=[
            make_update("A1", "C2", 20.0, 1),
            make_update("A1", "C1", 30.0, 2),
            make_update("A1", "C1", 31.0, 2),
        ],
    )
    assert_rows(
        refreshed_df.drop("email"),
        [("C2", "A1", 20.0, 21.0), ("C2", "A2", 1.0, 21.0), ("C3", "A3", 5.0, 5.0)],
    )


def test_late_batch_detection_uses_latest_row_and_excludes_ties(run):
    rows = [
        make_staged_row("C1", "old", 1),
        make_staged_row(None, "old", 3),
        make_staged_row("C1", "prompt", 2),
    ]
    rows += [
        make_staged_row("C2", "old", 1),
        make_staged_row("C2", "tied", 3),
        make_staged_row(None, "prompt", 2),
    ]
    assert_rows(
        run(warehouse.late_batch_overwrites, balance_staging=rows),
        [("C1", "prompt", "old")],
    )


def test_totals_match_within_half_cent_tolerance(run):
    target_balances = [
        ("C1", 1.004),
        ("C2", 1.006),
        ("C3", math.nan),
        ("C4", 2.0),
        ("C1", 0.5),
        (None, 1.0),
    ]
    drift_df = run(
        gold.target_gold_drift,
        balance_target=[make_balance_row(*row) for row in target_balances],
        raw_accounts=[
            ("A", customer_id, 1.0) for customer_id in ("C1", "C2", "C3", "C5")
        ],
    )
    differing_rows = [("C2", 1.006, 1.0, "different"), ("C3", None, 1.0, "different")]
    unmatched_rows = [
        ("C4", 2.0, None, "only_target"),
        ("C5", None, 1.0, "only_accounts"),
    ]
    assert_rows(
        drift_df, [("C1", 1.004, 1.0, "equal"), *differing_rows, *unmatched_rows]
    )


def test_reconciliation_reports_only_totals_affected_by_duplicates(run):
    report_df = run(
        gold.gold_total_reconciliation,
        raw_customers=[
            customer("C1"),
            customer("C1"),
            customer("C2"),
            customer("C3"),
            customer("C3", None),
        ],
        raw_accounts=[
            ("A1", "C1", 3.0),
            ("A2", "C2", 1.0),
            ("A2", "C2", 2.0),
            ("A3", "C3", 1.0),
            ("A4", "C3", 1.0),
        ],
    )
    assert_rows(report_df, [("C1", 2, 1, 1, 3.0, 6.0), ("C2", 1, 2, 1, 3.0, 3.0)])


def test_duplicate_key_blocks_merge_only_when_matched_in_target(run):
    rows = [
        make_staged_row(key, "first")
        for key in ("C1", "C1", "C2", "C2", None, None, "C3", "c3")
    ] + [make_staged_row("C3", "second")]
    duplicates_df = run(
        warehouse.merge_cardinality_check,
        balance_staging=rows,
        balance_target=[make_balance_row("C1", 0.0)],
    )
    assert_rows(
        duplicates_df, [("first", "C1", 2, 1, True), ("first", "C2", 2, 0, False)]
    )


def test_orphan_count_includes_padded_foreign_keys_but_not_nulls(run):
    account_rows = [
        ("A", customer_id) for customer_id in ("C1", None, "C1 ", "C1 ", "NULL")
    ]
    report_df = run(
        quality.orphan_reference_report,
        raw_accounts=account_rows,
        raw_customers=[("C1",), ("C1",), (None,)],
    )
    empty_table_rows = [
        (table, 0, 0, 0, 0)
        for table in ("raw_loans", "raw_transactions", "raw_loan_payments")
    ]
    assert_rows(report_df, [("raw_accounts", 5, 1, 3, 2), *empty_table_rows])


def test_duplicate_key_report_distinguishes_exact_duplicates_from_conflicts(run):
    account_rows = [("A1", None, math.nan)] * 2 + [
        ("A2", "C1"),
        ("A2", "c1"),
        ("A3",),
        (None,),
        (None,),
    ]
    report_df = run(quality.duplicate_key_report, raw_accounts=account_rows)
    assert_rows(report_df, [("raw_accounts", "A1", 2, 1), ("raw_accounts", "A2", 2, 2)])


def test_invalid_calendar_date_is_rejected_despite_valid_format(run):
    date_strings = ["2024-02-29", "2023-02-30", "2023-02-29", "2024-3-5", None]
    report_df = run(
        quality.unparseable_dates_report,
        raw_accounts=[(None, None, None, None, value) for value in date_strings],
    )
    pattern_rows = [("9999-99-99", 2, "2023-02-29"), ("9999-9-9", 1, "2024-3-5")]
    assert_rows(
        report_df, [("raw_accounts", "opened_date", *row) for row in pattern_rows]
    )


def test_transaction_at_quarter_start_keeps_account_active(run):
    transaction_rows = [
        ("A1", "2024-10-01 00:00:00", 1.0),
        ("A2", "2024-09-30 23:59:59", 1.0),
        ("A3", "2024-12-01", 1.0),
    ]
    dormant_df = run(
        reports.dormant_accounts,
        raw_accounts=[
            (account_id, "C1", 0.0) for account_id in ("A1", "A2", "A2", "A3")
        ],
        raw_transactions=[
            ("T", *row)
            for row in (*transaction_rows, ("A2", "2024-11-01 00:00:00", math.inf))
        ],
    )
    assert_rows(dormant_df, [("A2", datetime(2024, 9, 30, 23, 59, 59)), ("A3", None)])


def test_statement_carries_running_net_across_inactive_month(run):
    duplicate_row = ("T1", "A1", "2024-01-31 23:59:59", 10.0)
    rows = [
        duplicate_row,
        duplicate_row,
        ("T1", "A1", "2024-01-02 00:00:00", -4.0),
        ("T2", "A1", "2024-03-01 00:00:00", -1.5),
    ]
    expected = [
        ("A1", date(2024, 1, 1), 2, 10.0, 4.0, 6.0),
        ("A1", date(2024, 3, 1), 1, 0.0, 1.5, 4.5),
    ]
    assert_rows(run(reports.account_monthly_statement, raw_transactions=rows), expected)


def test_top_customers_breaks_tie_at_cutoff_by_lowest_id(run):
    customer_ids = [f"C{i:03d}" for i in range(101)]
    account_rows = [("A", key, 1.0, " Savings") for key in customer_ids] + [
        ("B", "C100", 0.004, "savings"),
        ("B", "C?", 9.0),
    ]
    ranked_df = run(
        reports.top_customers_by_balance,
        raw_accounts=account_rows,
        raw_customers=list(map(customer, customer_ids)),
    )
    assert_rows(
        ranked_df,
        [
            ("savings", rank, key, 1.0)
            for rank, key in enumerate(customer_ids[:100], start=1)
        ],
    )


def test_repayment_status_counts_only_completed_payments_through_reporting_date(run):
    payments = [("2024-12-31", " Completed")] * 2 + [
        ("2025-01-01", "completed"),
        ("2024-05-01", "x"),
    ]
    status_df = run(
        reports.loan_repayment_status,
        raw_loans=[
            ("L1", "C1", None, 100.0),
            ("L1", "C1", None, 120.0),
            ("L2", "C1", None, 50.0),
        ],
        raw_loan_payments=[
            ("P", "L1", payment_date, 7.0, payment_status)
            for payment_date, payment_status in payments
        ],
    )
    assert_rows(
        status_df,
        [
            ("L1", 120.0, 1, 7.0, date(2024, 12, 31), 0),
            ("L2", 50.0, 0, 0.0, None, None),
        ],
    )


def test_loan_without_rate_counts_toward_principal_but_not_average_rate(run):
    loans = [
        ("Auto", 100.0, 2.0),
        ("auto ", 300.0, 6.0),
        ("auto", 600.0, math.nan),
        ("auto", 0.0, 9.0),
    ]
    summary_df = run(
        reports.loan_portfolio_summary, raw_loans=[("L", "C1", *loan) for loan in loans]
    )
    rollup_levels = [("detail", "auto"), ("type", "auto"), ("all", None)]
    assert_rows(summary_df, [(*level, None, 3, 1000.0, 5.0) for level in rollup_levels])


@pytest.mark.parametrize("count", [2, 9])
def test_preview_returns_at_most_five_untruncated_rows(run, count):
    rows = [(f"T{i}", None, "soon", None, None, "long " * 900) for i in range(count)]
    preview_rows = collect_rows(run(cleaning.preview_rows, raw_transactions=rows))
    assert len(preview_rows) == len(set(preview_rows) & set(rows)) == min(count, 5)
