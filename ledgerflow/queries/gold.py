"""Queries for the gold customer balance tables, including their joins, aggregations and reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.analytics import balances
from ledgerflow.layouts import ACCOUNTS, B_ACCOUNTS, B_CUSTOMERS, BY_CUSTOMER, CUSTOMERS
from ledgerflow.operators.batches import PendingBatches
from ledgerflow.operators.joins import lookup, pair
from ledgerflow.operators.rows import require
from ledgerflow.operators.totals import with_group_total
from ledgerflow.plans import gold
from ledgerflow.plans.curation import load_layout
from ledgerflow.queries.workspace import Workspace
from ledgerflow.sources.bank import BankTables


def gold_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of accounts with customer details and each customer's total balance."""
    workspace = _create_curated_workspace(spark, data_dir)
    return gold.build_account_totals(workspace.curated, workspace.gold)


def gold_balance_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold snapshot: one row per customer and account, with the customer's total and the load time."""
    workspace = _create_curated_workspace(spark, data_dir)
    return gold.build_balance_snapshot(workspace.curated, workspace.gold)


def gold_snapshot_dedupe_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer totals after deduplicating accounts, keeping the lowest balance for each account."""
    workspace = _create_curated_workspace(spark, data_dir)
    return gold.build_distinct_account_totals(workspace.curated, workspace.gold)


def gold_account_totals_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table from the layout B account and customer files, keeping null and NaN balances."""
    workspace = Workspace(spark, data_dir)
    specs = [B_ACCOUNTS, B_CUSTOMERS]
    workspace.deliver_feeds("b", specs)
    load_layout(spark, workspace.raw, workspace.curated.path, specs)
    return gold.build_account_totals(workspace.curated, workspace.gold)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the year-end gold totals, then incrementally refresh the customers affected by account updates."""
    workspace = Workspace(spark, data_dir)
    accounts = workspace.bank.curated(ACCOUNTS).select(*ACCOUNTS.required)
    customers = workspace.bank.curated(CUSTOMERS).select(*CUSTOMERS.required)
    totals_table = workspace.gold.table(gold.ACCOUNT_TOTALS)
    totals_table.replace(balances.account_totals(accounts, customers))

    updates = require(workspace.bank.account_updates(), ACCOUNTS.required).select(
        *accounts.columns, "batch_date"
    )
    latest_updates = PendingBatches(updates, [ACCOUNTS.key], ["batch_date"]).winners()
    return gold.refresh_account_totals(
        totals_table, accounts, customers, latest_updates
    )


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join curated accounts to customers on customer ID."""
    return pair(*_load_accounts_and_customers(spark, data_dir), BY_CUSTOMER)


def join_total_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the customer's total balance to each raw account; accounts with a null customer ID get a null total."""
    return with_group_total(
        BankTables(spark, data_dir).raw(ACCOUNTS),
        BY_CUSTOMER,
        "balance",
        "total_balance",
    )


def join_total_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join accounts to customers and add each customer's total balance over the joined rows."""
    accounts, customers = _load_accounts_and_customers(spark, data_dir)
    totals = balances.compute_joined_balance_totals(accounts, customers).select(
        "customer_id", "total_balance"
    )
    return pair(
        accounts,
        lookup(customers, totals, BY_CUSTOMER, "inner"),
        BY_CUSTOMER,
        right_probe=customers,
    )


def sum_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum curated balances by customer ID, including IDs missing from the customers table."""
    return balances.customer_totals(BankTables(spark, data_dir).curated(ACCOUNTS))


def sum_after_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum balances by customer over the account-customer join; duplicate customer rows multiply the total."""
    return balances.compute_joined_balance_totals(
        *_load_accounts_and_customers(spark, data_dir)
    ).select("customer_id", "total_balance")


def balance_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and balances from raw accounts to gold by outcome: dropped, in gold or orphaned."""
    bank = BankTables(spark, data_dir)
    return balances.compute_control_totals(bank.raw(ACCOUNTS), bank.curated(CUSTOMERS))


def gold_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose gold totals are inflated by duplicates, with their totals before and after the join."""
    return balances.find_inflated_totals(*_load_accounts_and_customers(spark, data_dir))


def target_gold_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare customer totals in the target table with those computed from the curated accounts."""
    bank = BankTables(spark, data_dir)
    return balances.reconcile_customer_totals(bank.target(), bank.curated(ACCOUNTS))


def _create_curated_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = Workspace(spark, data_dir)
    workspace.store_curated([ACCOUNTS, CUSTOMERS])
    return workspace


def _load_accounts_and_customers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    bank = BankTables(spark, data_dir)
    return bank.curated(ACCOUNTS), bank.curated(CUSTOMERS)
