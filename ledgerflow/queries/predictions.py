"""Scoring and prediction queries. Models are trained on older rows, with newer rows held out for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.layouts import ACCOUNTS, LOANS, TRANSACTIONS
from ledgerflow.models import anomalies, loans, segments, transaction_types
from ledgerflow.queries.reports import LAST_QUARTER_START
from ledgerflow.sources.bank import BankTables

LAST_YEAR_START = date(2024, 1, 1)


def loan_default_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the default probability of each loan from the last year using its terms and the borrower's balances."""
    bank = BankTables(spark, data_dir)
    return loans.predict_default_probabilities(
        bank.raw(LOANS), bank.raw(ACCOUNTS), LAST_YEAR_START
    )


def interest_rate_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict interest rates for loans with a missing rate and for loans from the last year."""
    return loans.predict_interest_rates(
        BankTables(spark, data_dir).raw(LOANS), LAST_YEAR_START
    )


def transaction_type_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict types for transactions with a missing type and for transactions from the last quarter."""
    return transaction_types.predict_types(
        BankTables(spark, data_dir).raw(TRANSACTIONS), LAST_QUARTER_START
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster account holders into five segments by account count, assets and debt."""
    return segments.segment_customers(
        BankTables(spark, data_dir).raw(ACCOUNTS), segments=5
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction for anomalies in amount, time, velocity and merchant relative to its account."""
    bank = BankTables(spark, data_dir)
    return anomalies.compute_anomaly_scores(bank.raw(TRANSACTIONS), bank.raw(ACCOUNTS))
