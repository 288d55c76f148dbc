"""Build gold tables from curated accounts and customers. The tables are independent and never overwrite each other."""

from datetime import datetime

from pyspark.sql import DataFrame

from ledgerflow.analytics import balances
from ledgerflow.layouts import ACCOUNTS, BY_CUSTOMER, CUSTOMERS
from ledgerflow.operators.joins import semi_join, materialize_for_join, anti_join
from ledgerflow.operators.merge import upsert
from ledgerflow.sources.namespace import Namespace
from ledgerflow.sources.scratch import materialize
from ledgerflow.sources.tables import Table

ACCOUNT_TOTALS = "account_totals"
BALANCE_SNAPSHOT = "balance_snapshot"
DISTINCT_ACCOUNT_TOTALS = "distinct_account_totals"


def build_account_totals(curated: Namespace, gold: Namespace) -> DataFrame:
    """Write every account with its customer and that customer's total balance."""
    return gold.table(ACCOUNT_TOTALS).replace(
        balances.account_totals(*read_curated(curated))
    )


def build_balance_snapshot(
    curated: Namespace, gold: Namespace, at: datetime | None = None
) -> DataFrame:
    """Write one row per customer and account, with the customer's total balance and the load timestamp."""
    return gold.table(BALANCE_SNAPSHOT).replace(
        balances.balance_snapshot(*read_curated(curated), at)
    )


def build_distinct_account_totals(curated: Namespace, gold: Namespace) -> DataFrame:
    """Write totals that count each account once, even if the inputs contain duplicates."""
    return gold.table(DISTINCT_ACCOUNT_TOTALS).replace(
        balances.compute_distinct_account_totals(*read_curated(curated))
    )


def refresh_account_totals(
    totals: Table, accounts: DataFrame, customers: DataFrame, changes: DataFrame
) -> DataFrame:
    """Incrementally refresh account totals, recomputing only the old and new owners of changed accounts.

    ``accounts`` is the table that the totals were built from, and ``changes`` has one row per new or changed
    account. The result equals a full rebuild from the merged accounts.
    """
    owner_ids = (
        semi_join(accounts, changes, ["account_id"])
        .unionByName(changes)
        .select(*BY_CUSTOMER)
    )
    affected_customers = materialize(owner_ids.distinct(), "touched-customers")

    merged_accounts = upsert(
        semi_join(accounts, affected_customers, BY_CUSTOMER), changes, ["account_id"]
    )
    updated_totals = balances.account_totals(
        materialize_for_join(merged_accounts, "touched-accounts"), customers
    )
    return totals.replace(
        anti_join(totals.read(), affected_customers, BY_CUSTOMER).unionByName(
            updated_totals
        )
    )


def read_curated(curated: Namespace) -> tuple[DataFrame, DataFrame]:
    """Read the curated accounts and customers tables."""
    return curated.table(ACCOUNTS.name).read(), curated.table(CUSTOMERS.name).read()
