"""Standalone queries for each data cleaning step."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import temporal
from ledgerflow.functions.predicates import is_positive, not_null, null_flag
from ledgerflow.functions.temporal import DATE_PATTERN
from ledgerflow.layouts import (
    ACCOUNTS,
    BY_ACCOUNT,
    CUSTOMERS,
    LOAN_PAYMENTS,
    LOANS,
    TRANSACTIONS,
)
from ledgerflow.operators import cleaning
from ledgerflow.operators.dedupe import deduplicate_by_key
from ledgerflow.operators.rows import (
    derive_columns,
    filter_valid_rows,
    filter_null_rows,
    preview,
    project,
    require,
    with_load_timestamp,
)
from ledgerflow.sources.bank import BankTables
from ledgerflow.specs import Conversion

# The raw tables are a snapshot as of the end of 2024.
EXTRACTED_AT = datetime(2025, 1, 1, tzinfo=UTC)


def drop_null_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw customers with a non-null ID."""
    return require(BankTables(spark, data_dir).raw(CUSTOMERS), [CUSTOMERS.key])


def drop_missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw accounts with no null or NaN in any required column."""
    return require(BankTables(spark, data_dir).raw(ACCOUNTS), ACCOUNTS.required)


def filter_is_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw accounts with a null ID so they can be fixed upstream."""
    return filter_null_rows(BankTables(spark, data_dir).raw(ACCOUNTS), ACCOUNTS.key)


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw loans with a non-null interest rate. NaN values are kept."""
    return filter_valid_rows(
        BankTables(spark, data_dir).raw(LOANS), [not_null("interest_rate")]
    )


def filter_positive_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw loan payments with a positive amount. NaN values are kept."""
    return filter_valid_rows(
        BankTables(spark, data_dir).raw(LOAN_PAYMENTS), [is_positive("amount")]
    )


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select customer IDs and stored totals from the target, aliased to the gold column names."""
    columns = {"customer_id": "customer_id", "total_balance": "total_account_balance"}
    return project(BankTables(spark, data_dir).target(), columns)


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw loans with the start date parsed in place and the term in days appended."""
    start = temporal.parse_date("start_date")
    end = temporal.parse_date("end_date")
    return derive_columns(
        BankTables(spark, data_dir).raw(LOANS),
        {"start_date": start, "term_days": F.datediff(end, start)},
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw customer's date of birth as both the original string and a parsed date."""
    columns = {
        "customer_id": "customer_id",
        "dob_text": "dob",
        "dob": temporal.parse_date("dob"),
    }
    return project(BankTables(spark, data_dir).raw(CUSTOMERS), columns)


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw transaction's booking time as both the original string and a parsed timestamp."""
    booked_at = temporal.parse_timestamp("transaction_date")
    columns = {
        "transaction_id": "transaction_id",
        "booked_text": "transaction_date",
        "booked_at": booked_at,
    }
    return project(BankTables(spark, data_dir).raw(TRANSACTIONS), columns)


def convert_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply temporal conversions to raw loans, including an unsupported one that only produces a warning."""
    conversions = [
        Conversion("start_date", DATE_PATTERN, "date"),
        Conversion("end_date", DATE_PATTERN, "timestamp"),
        Conversion("status", DATE_PATTERN, "integer"),
    ]
    return cleaning.parse_temporal_columns(
        BankTables(spark, data_dir).raw(LOANS), conversions
    )


def stamp_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return curated accounts with the extraction time added as the load timestamp."""
    return with_load_timestamp(
        BankTables(spark, data_dir).curated(ACCOUNTS), EXTRACTED_AT
    )


def null_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw account's ID and the names of its null columns."""
    accounts = BankTables(spark, data_dir).raw(ACCOUNTS)
    null_columns = F.concat_ws(",", *map(null_flag, accounts.columns))
    return project(accounts, {"account_id": "account_id", "null_columns": null_columns})


def dedupe_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate curated transactions to one intact row per ID, dropping re-sent and corrected copies."""
    return BankTables(spark, data_dir).curated(replace(TRANSACTIONS, unique=True))


def dedupe_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate curated accounts to one intact row per customer and account."""
    return deduplicate_by_key(BankTables(spark, data_dir).curated(ACCOUNTS), BY_ACCOUNT)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary raw transactions for inspection."""
    return preview(BankTables(spark, data_dir).raw(TRANSACTIONS))
