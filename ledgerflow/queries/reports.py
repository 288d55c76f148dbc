"""Business reports on customers, accounts, loans and transactions, as of the end of 2024."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.analytics import balances, identity, loans, transactions
from ledgerflow.analytics.positions import build_customer_positions
from ledgerflow.functions.text import normalize_text
from ledgerflow.layouts import (
    ACCOUNTS,
    B_LOANS,
    CUSTOMERS,
    LOAN_PAYMENTS,
    LOANS,
    TRANSACTIONS,
)
from ledgerflow.operators.sketches import approx_frequent_values, approx_percentiles
from ledgerflow.sources.bank import BankTables
from ledgerflow.sources.landing import read_feed

REPORTING_DAY = date(2024, 12, 31)
LAST_QUARTER_START = datetime(2024, 10, 1, tzinfo=UTC)


def customer_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize accounts, balances, loans and transaction activity in one row per customer."""
    bank = BankTables(spark, data_dir)
    return build_customer_positions(
        bank.curated(CUSTOMERS),
        bank.raw(ACCOUNTS),
        bank.raw(LOANS),
        bank.raw(TRANSACTIONS),
    )


def top_customers_by_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers by balance for each account type."""
    bank = BankTables(spark, data_dir)
    return balances.get_top_customers(bank.raw(ACCOUNTS), bank.curated(CUSTOMERS), 100)


def similar_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicate customers: different IDs with the same date of birth and a fuzzy name match."""
    return identity.find_fuzzy_matches(BankTables(spark, data_dir).raw(CUSTOMERS))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs linked directly or transitively by a shared email or phone number."""
    return identity.build_identity_clusters(BankTables(spark, data_dir).raw(CUSTOMERS))


def loan_repayment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the amount paid on each loan and how long it has gone without a payment."""
    bank = BankTables(spark, data_dir)
    return loans.compute_repayment_status(
        bank.raw(LOANS), bank.raw(LOAN_PAYMENTS), REPORTING_DAY
    )


def loan_portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the loan portfolio by type and status, with subtotals and the principal-weighted interest rate."""
    return loans.summarize_portfolio(BankTables(spark, data_dir).raw(LOANS))


def loan_amortization_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an amortization schedule of equal monthly installments for each layout B loan."""
    lines = BankTables(spark, data_dir).landing_lines()
    return loans.build_amortization_schedule(
        read_feed(lines, "b_loans", B_LOANS.schema)
    )


def loan_interest_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll each loan's outstanding balance forward monthly, accruing interest and subtracting payments."""
    bank = BankTables(spark, data_dir)
    return loans.compute_interest_rollforward(
        bank.raw(LOANS), bank.raw(LOAN_PAYMENTS), REPORTING_DAY
    )


def loan_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly roll rates between delinquency buckets, an early indicator of defaults."""
    bank = BankTables(spark, data_dir)
    return loans.compute_roll_rates(
        bank.raw(LOANS), bank.raw(LOAN_PAYMENTS), REPORTING_DAY
    )


def account_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly statements for each account with credits, debits and cumulative net movement."""
    return transactions.build_monthly_statements(
        BankTables(spark, data_dir).raw(TRANSACTIONS)
    )


def account_average_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's closing and average daily balance per month, the basis for interest and fees."""
    bank = BankTables(spark, data_dir)
    return transactions.compute_average_balances(
        bank.curated(ACCOUNTS), bank.raw(TRANSACTIONS), REPORTING_DAY.year
    )


def account_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its account's running total."""
    return transactions.compute_running_totals(
        BankTables(spark, data_dir).raw(TRANSACTIONS)
    )


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with no transactions since the start of the last quarter."""
    bank = BankTables(spark, data_dir)
    return transactions.find_dormant_accounts(
        bank.curated(ACCOUNTS), bank.raw(TRANSACTIONS), LAST_QUARTER_START
    )


def repeated_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate charges: equal debits with different transaction IDs within ten minutes."""
    return transactions.find_duplicate_charges(
        BankTables(spark, data_dir).raw(TRANSACTIONS)
    )


def transaction_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's peak 24-hour window to detect bursts of activity."""
    return transactions.find_peak_periods(BankTables(spark, data_dir).raw(TRANSACTIONS))


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate balance quartiles and 1st and 99th percentiles for each account type."""
    accounts = (
        BankTables(spark, data_dir)
        .curated(ACCOUNTS)
        .withColumn("account_type", normalize_text("account_type"))
    )
    return approx_percentiles(
        accounts, ["account_type"], "balance", [1, 25, 50, 75, 99]
    )


def approx_busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate transaction counts for accounts with at least 0.2% of all transactions."""
    return approx_frequent_values(
        BankTables(spark, data_dir).raw(TRANSACTIONS), "account_id", share=0.002
    )


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active accounts for each day and its trailing 30-day window."""
    return transactions.estimate_active_accounts(
        BankTables(spark, data_dir).raw(TRANSACTIONS), days=30
    )
