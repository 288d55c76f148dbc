"""Data quality reports for incoming feeds, raw tables and curated tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.layouts import (
    ACCOUNTS,
    CUSTOMERS,
    FEEDS,
    LAYOUT_A,
    LOAN_PAYMENTS,
    LOANS,
    TRANSACTIONS,
)
from ledgerflow.operators import dedupe, profiling
from ledgerflow.operators.cleaning import compute_curation_metrics
from ledgerflow.operators.deliveries import check_headers, find_malformed_lines
from ledgerflow.operators.profiling import union_reports
from ledgerflow.operators.sketches import distinct_profile
from ledgerflow.plans.quality import inspect_table
from ledgerflow.queries.workspace import Workspace
from ledgerflow.session import run_concurrently
from ledgerflow.sources.bank import BankTables, raw_name

# Each child table's foreign key has the same name as its parent's primary key.
CHILD_PARENT_TABLES = (
    (ACCOUNTS, CUSTOMERS),
    (LOANS, CUSTOMERS),
    (TRANSACTIONS, ACCOUNTS),
    (LOAN_PAYMENTS, LOANS),
)
BALANCE_BUCKET_EDGES = (-1_000, 0, 100, 1_000, 10_000, 100_000)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, null key count and per-column null counts of the stored curated accounts."""
    workspace = Workspace(spark, data_dir)
    workspace.store_curated([ACCOUNTS])
    return inspect_table(workspace.curated.table(ACCOUNTS.name), ACCOUNTS.key)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the curated transactions."""
    return profiling.count_rows(BankTables(spark, data_dir).curated(TRANSACTIONS))


def null_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw accounts with a null account ID."""
    return profiling.count_nulls(
        BankTables(spark, data_dir).raw(ACCOUNTS), [ACCOUNTS.key]
    ).toDF("null_key_rows")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the raw transactions."""
    return profiling.count_nulls(BankTables(spark, data_dir).raw(TRANSACTIONS))


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct customer IDs in the staging table."""
    return dedupe.distinct_keys(BankTables(spark, data_dir).staging(), ["customer_id"])


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position, data type, row count and null count of each stored column in the five raw tables."""
    return _profile_stored_tables(BankTables(spark, data_dir), profiling.column_profile)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the non-null count and approximate distinct count of each stored column in the five raw tables."""
    return _profile_stored_tables(BankTables(spark, data_dir), distinct_profile)


def curation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report curation metrics for each table: rows read, dropped and kept, and unparseable dates."""
    bank = BankTables(spark, data_dir)
    return union_reports(
        {spec.name: compute_curation_metrics(bank.raw(spec), spec) for spec in LAYOUT_A}
    )


def unparseable_dates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dates that the declared patterns cannot parse, grouped by table, column and format."""
    bank = BankTables(spark, data_dir)
    return union_reports(
        {
            raw_name(spec): profiling.profile_invalid_date_formats(
                bank.raw(spec), spec.conversions
            )
            for spec in LAYOUT_A
        }
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate primary keys in the five raw tables, distinguishing exact duplicates from conflicting rows."""
    bank = BankTables(spark, data_dir)
    reports = run_concurrently(
        spark,
        [
            partial(profiling.duplicate_keys, bank.raw(spec), spec.key)
            for spec in LAYOUT_A
        ],
    )
    return union_reports(dict(zip(map(raw_name, LAYOUT_A), reports, strict=True)))


def orphan_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw child table whose foreign key has no match in the parent table."""
    bank = BankTables(spark, data_dir)
    orphan_counts = {
        raw_name(child): profiling.count_orphans(
            bank.raw(child), bank.raw(parent), parent.key
        )
        for child, parent in CHILD_PARENT_TABLES
    }
    return union_reports(orphan_counts, "child_table")


def delivery_balance_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each daily batch's drift from the year-end balance distribution, e.g. to detect a change of unit."""
    bank = BankTables(spark, data_dir)
    updates_df = bank.account_updates()
    baseline_df = bank.raw(ACCOUNTS)
    return profiling.compute_distribution_drift(
        updates_df, baseline_df, "batch_date", "balance", BALANCE_BUCKET_EDGES
    )


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each landing file's header matches the schema of its feed."""
    schemas = {feed: spec.schema for feed, spec in FEEDS.items()}
    return check_headers(BankTables(spark, data_dir).landing_lines(), schemas)


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find layout B transaction lines that a permissive read would silently pad, truncate or parse to null."""
    feed = "b_transactions"
    return find_malformed_lines(
        BankTables(spark, data_dir).landing_lines(), feed, FEEDS[feed].schema
    )


def _profile_stored_tables(
    bank: BankTables, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    table_names = [raw_name(spec) for spec in LAYOUT_A]
    dfs = run_concurrently(
        bank.spark, [partial(bank.stored, name) for name in table_names]
    )
    return union_reports(
        {name: profile_fn(df) for name, df in zip(table_names, dfs, strict=True)}
    )
