"""Test report edge cases against hand-calculated results. All customer data is synthetic."""

from datetime import date, datetime

from ledgerflow.analytics import balances, identity, loans, transactions
from ledgerflow.analytics.positions import build_customer_positions
from ledgerflow.layouts import (
    ACCOUNTS,
    B_LOANS,
    CUSTOMERS,
    LOAN_PAYMENTS,
    LOANS,
    TRANSACTIONS,
)
from ledgerflow.operators.profiling import compute_distribution_drift
from tests.support import assert_rows, collect_rows


def make_account(account_id, customer_id, balance):
    return account_id, customer_id, balance, None, None


def customer(customer_id, email="none", phone=None):
    return customer_id, None, None, email, phone, None, None


def make_transaction(transaction_id, booked_at, amount=-5.0, account_id="A1"):
    return transaction_id, account_id, f"2024-{booked_at}", amount, None, None


def make_loan(loan_id, amount, rate, start_month_day, status="active"):
    return loan_id, "C1", None, amount, rate, f"2024-{start_month_day}", None, status


def make_payment(payment_id, loan_id, month_day, amount):
    return payment_id, loan_id, f"2024-{month_day}", amount, "completed"


def test_gold_total_variants_differ_on_duplicate_rows(frame):
    accounts_df = frame(
        [
            make_account("A1", "C1", 10.0),
            make_account("A1", "C1", 12.0),
            make_account("A2", "C1", 1.0),
        ],
        ACCOUNTS.schema,
    )
    customers_df = frame([customer("C1")] * 2, CUSTOMERS.schema)
    assert_rows(
        balances.account_totals(accounts_df, customers_df).select("total_balance"),
        [(23.0,)] * 6,
    )
    assert_rows(
        balances.balance_snapshot(accounts_df, customers_df).select("total_balance"),
        [(46.0,)] * 2,
    )
    assert_rows(
        balances.compute_distinct_account_totals(accounts_df, customers_df).select(
            "total_balance"
        ),
        [(11.0,)] * 2,
    )


def test_transfer_between_own_accounts_counts_as_one_transaction(frame):
    account_rows = [
        make_account("A1", "C1", 1.0),
        make_account("A2", "C1", 2.0),
        make_account("A2", "C2", 2.0),
    ]
    transfer_rows = [
        make_transaction("T1", "03-05 10:00:00", -5.0, "A1"),
        make_transaction("T1", "03-05 10:00:00", 5.0, "A2"),
    ]
    positions_df = build_customer_positions(
        frame(map(customer, ["C1", "C2", "C3"]), CUSTOMERS.schema),
        frame(account_rows, ACCOUNTS.schema),
        frame([], LOANS.schema),
        frame(transfer_rows, TRANSACTIONS.schema),
    )
    expected = [("C1", 3.0, 1), ("C2", 2.0, 1), ("C3", 0.0, 0)]
    assert_rows(
        positions_df.select("customer_id", "balance_total", "transaction_count"),
        expected,
    )


def test_identity_clusters_ignore_placeholder_contacts(frame, either_size):
    linked_rows = [
        customer("C2", "a@mail.example"),
        customer("C1", " A@mail.example", "1-2"),
        customer("C3", phone="(12)"),
    ]
    placeholder_rows = [
        customer(f"X{i}", phone="000") for i in range(identity.MAX_CONTACT_HOLDERS + 1)
    ]
    clusters_df = identity.build_identity_clusters(
        frame((linked_rows + placeholder_rows) * 20, CUSTOMERS.schema)
    )
    assert_rows(
        clusters_df,
        [(row[0], "C1", 3) for row in linked_rows]
        + [(row[0], row[0], 1) for row in placeholder_rows],
    )


def test_duplicate_charge_window_includes_ten_minute_boundary(frame):
    rows = [
        make_transaction("T1", "03-05 10:00:00"),
        make_transaction("T2", "03-05 10:10:00"),
        make_transaction("T3", "03-05 10:20:01"),
    ]
    assert_rows(
        transactions.find_duplicate_charges(frame(rows * 2, TRANSACTIONS.schema)),
        [("A1", "T2", "T1", -5.0, 600)],
    )


def test_peak_period_window_excludes_one_day_boundary(frame, either_size):
    timestamps = [
        "03-05 10:00:00",
        "03-06 09:59:59",
        "03-06 10:00:00",
        "03-08 10:00:00",
    ]
    df = frame(
        [make_transaction(f"T{i}", booked_at) for i, booked_at in enumerate(timestamps)]
        * 20,
        TRANSACTIONS.schema,
    )
    assert_rows(
        transactions.find_peak_periods(df),
        [("A1", 2, datetime(2024, 3, 6, 9, 59, 59), 4)],
    )


def test_average_balance_includes_deposit_from_booking_date(frame):
    deposit_df = frame(
        [make_transaction("T1", "11-21 09:00:00", 90.0)], TRANSACTIONS.schema
    )
    monthly_df = transactions.compute_average_balances(
        frame([make_account("A1", "C1", 100.0)], ACCOUNTS.schema), deposit_df, 2024
    )
    expected = [(10.0, 10.0)] * 10 + [(100.0, 40.0), (100.0, 100.0)]
    assert_rows(
        monthly_df,
        [
            ("A1", date(2024, month, 1), *amounts)
            for month, amounts in enumerate(expected, start=1)
        ],
    )


def test_amortization_has_equal_instalments_and_zero_final_balance(frame):
    loans_df = frame(
        [("L1", "C1", 2010.0, 12.0, 2), ("L2", "C1", 30.0, 0.0, 2)], B_LOANS.schema
    )
    with_interest = [("L1", 1, 1020.1, 20.1, 1010.0), ("L1", 2, 1020.1, 10.1, 0.0)]
    without_interest = [("L2", 1, 15.0, 0.0, 15.0), ("L2", 2, 15.0, 0.0, 0.0)]
    assert_rows(
        loans.build_amortization_schedule(loans_df), with_interest + without_interest
    )


def test_negative_payment_does_not_reopen_repaid_loan(frame):
    loans_df = frame(
        [make_loan("L1", 100.0, 12.0, "10-31"), make_loan("L2", 100.0, 12.0, "10-31")],
        LOANS.schema,
    )
    payment_rows = [
        make_payment("P1", "L1", "11-30", 51.0),
        make_payment("P2", "L2", "11-01", 100.5),
        make_payment("P3", "L2", "12-01", -9.0),
    ]
    rollforward_df = loans.compute_interest_rollforward(
        loans_df, frame(payment_rows, LOAN_PAYMENTS.schema), date(2024, 12, 31)
    )
    assert_rows(
        rollforward_df.select("loan_id", "owed", "repaid_month"),
        [("L1", 50.5, None), ("L2", 0.0, date(2024, 11, 1))],
    )


def test_closed_loan_does_not_become_delinquent(frame):
    loans_df = frame(
        [
            make_loan("L1", 100.0, 5.0, "10-15"),
            make_loan("L2", 70.0, 5.0, "10-15", "closed"),
        ],
        LOANS.schema,
    )
    payments_df = frame([make_payment("P1", "L2", "11-15", 70.0)], LOAN_PAYMENTS.schema)
    november = date(2024, 11, 1)
    december = date(2024, 12, 1)
    expected = [
        (november, 0, 0, 1, 70.0, 0.5),
        (november, 0, 1, 1, 100.0, 0.5),
        (december, 1, 2, 1, 100.0, 1.0),
    ]
    assert_rows(
        loans.compute_roll_rates(loans_df, payments_df, date(2024, 12, 31)), expected
    )


def test_distribution_drift_detects_batch_in_cents(frame):
    baseline_rows = [("usual", float(value)) for value in range(1, 200)]
    df = frame(
        baseline_rows + [("cents", 100 * value) for _, value in baseline_rows],
        "day string, value double",
    )
    report_df = compute_distribution_drift(
        df, df.filter("day = 'usual'"), "day", "value", [10, 100, 1000]
    )
    drift_by_day = dict(collect_rows(report_df.select("day", "drift")))
    assert drift_by_day["usual"] == 0 and drift_by_day["cents"] > 1
