"""Account balances by customer: gold tables, staging rows and reconciliation checks.

Inputs are curated tables unless prefixed with ``raw_``. Any input may contain duplicate IDs.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import finite_or_null, round_to_cents
from ledgerflow.functions.predicates import is_complete, not_null
from ledgerflow.functions.text import normalize_text
from ledgerflow.layouts import ACCOUNTS, BY_ACCOUNT, BY_CUSTOMER, TARGET_SCHEMA
from ledgerflow.operators.dedupe import distinct_keys, deduplicate_by_key
from ledgerflow.operators.rows import require, with_load_timestamp
from ledgerflow.operators.skew import HotKeys, apply_per_key
from ledgerflow.operators.totals import join_with_group_total, sum_by
from ledgerflow.sources.scratch import materialize


def customer_totals(accounts: DataFrame) -> DataFrame:
    """Sum all account rows into a ``total_balance`` per customer ID, including IDs not in the customer table."""
    return sum_by(accounts, BY_CUSTOMER, "balance", "total_balance")


def account_totals(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Join accounts to customers and add each customer's total balance, computed before the join.

    Supports both layouts.
    """
    return join_with_group_total(
        accounts, customers, BY_CUSTOMER, "balance", "total_balance"
    )


def compute_joined_balance_totals(
    accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per customer with accounts, with ``total_balance`` summed over the account-customer join.

    Each account row matches every row of its customer, so multiplying by that row count avoids the join fan-out.
    """
    row_counts = customers.groupBy("customer_id").agg(
        F.count("*").alias("customer_rows")
    )
    return (
        customer_totals(accounts)
        .join(row_counts, "customer_id")
        .select("customer_id", _joined_total_balance())
    )


def balance_snapshot(
    accounts: DataFrame, customers: DataFrame, at: datetime | None = None
) -> DataFrame:
    """Return one row per customer and account, with the customer's total balance and the load timestamp.

    The total matches ``compute_joined_balance_totals``, so duplicates on either side inflate it.
    ``compute_distinct_account_totals`` is not affected by duplicates.
    """
    unique_customers = deduplicate_by_key(
        customers, BY_CUSTOMER, summaries={"customer_rows": F.count("*")}
    )
    joined = _deduplicate_and_join_accounts(
        accounts, unique_customers, F.sum("balance")
    )
    return with_load_timestamp(
        joined.select(
            *dict.fromkeys([*customers.columns, *accounts.columns]),
            _joined_total_balance()
        ),
        at,
    )


def compute_distinct_account_totals(
    accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Deduplicate known customers' accounts, keeping the lowest balance, and add each customer's resulting total."""
    balances = accounts.select(*BY_ACCOUNT, "balance")
    return _deduplicate_and_join_accounts(
        balances, distinct_keys(customers, BY_CUSTOMER), F.min("balance")
    )


def build_staging_rows(
    accounts: DataFrame, customers: DataFrame, keys: Sequence[str] = BY_CUSTOMER
) -> DataFrame:
    """Build the daily staging rows in the target schema, one per merge key, each with the customer's total.

    ``BY_CUSTOMER`` stages only each customer's latest account, because a merge allows only one source row per key.
    """
    unique_customers = deduplicate_by_key(customers, BY_CUSTOMER)
    latest_first = _latest_account_sort_keys()
    total = F.sum("balance")
    if ACCOUNTS.key in keys:
        return _select_target_columns(
            _deduplicate_and_join_accounts(
                accounts, unique_customers, total, latest_first
            )
        )
    latest_accounts = deduplicate_by_key(
        accounts, BY_CUSTOMER, latest_first, {"total_balance": total}
    )
    return _select_target_columns(latest_accounts.join(unique_customers, "customer_id"))


def build_staging_rows_from_gold(
    gold: DataFrame, keys: Sequence[str] = BY_CUSTOMER
) -> DataFrame:
    """Build the same rows as ``build_staging_rows`` from a stored ``account_totals`` table."""
    return _select_target_columns(
        deduplicate_by_key(gold, keys, _latest_account_sort_keys())
    )


def compute_control_totals(raw_accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Count rows and sum finite balances by outcome (the ``fate`` column).

    Always returns three rows: ``dropped`` (by curation), ``in_gold`` and ``no_owner``.
    """
    curated_customer_id = F.when(
        is_complete(raw_accounts.schema, ACCOUNTS.required), F.col("customer_id")
    )
    per_customer = raw_accounts.groupBy(curated_customer_id.alias("customer_id")).agg(
        F.count("*").alias("rows"), F.sum(finite_or_null("balance")).alias("money")
    )
    known_customers = distinct_keys(customers, BY_CUSTOMER).withColumn(
        "known", F.lit(True)
    )
    outcome_conditions = {
        "dropped": F.col("customer_id").isNull(),
        "in_gold": F.col("known"),
        "no_owner": not_null("customer_id") & F.col("known").isNull(),
    }
    totals = [
        F.struct(
            F.lit(outcome).alias("fate"),
            F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0)).alias(
                "row_count"
            ),
            F.coalesce(F.sum(F.when(condition, F.col("money"))), F.lit(0.0)).alias(
                "balance_total"
            ),
        )
        for outcome, condition in outcome_conditions.items()
    ]
    return (
        per_customer.join(known_customers, "customer_id", "left")
        .agg(F.array(*totals).alias("fates"))
        .select(F.inline("fates"))
    )


def find_inflated_totals(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Find customers with duplicate customer or account rows, with their totals before and after the join."""
    account_stats = accounts.groupBy("customer_id").agg(
        F.count("*").alias("account_rows"),
        F.count_distinct("account_id").alias("distinct_accounts"),
        F.sum("balance").alias("total_before_pairing"),
    )
    return (
        customers.groupBy("customer_id")
        .agg(F.count("*").alias("customer_rows"))
        .join(account_stats, "customer_id")
        .filter(
            (F.col("customer_rows") > 1)
            | (F.col("account_rows") > F.col("distinct_accounts"))
        )
        .withColumn(
            "total_after_pairing",
            F.col("total_before_pairing") * F.col("customer_rows"),
        )
    )


def reconcile_customer_totals(
    target: DataFrame, accounts: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Compare each customer's maximum total in the target with the sum of their accounts and add a ``verdict``."""
    target_totals = (
        target.filter(not_null("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.max(finite_or_null("total_account_balance")).alias("stated_total"),
            F.lit(True).alias("in_target"),
        )
    )
    source_totals = sum_by(
        accounts, BY_CUSTOMER, "balance", "computed_total"
    ).withColumn("in_accounts", F.lit(True))
    match_status = (
        F.when(F.col("in_accounts").isNull(), "only_target")
        .when(F.col("in_target").isNull(), "only_accounts")
        .when(
            F.abs(F.col("stated_total") - F.col("computed_total")) < tolerance, "equal"
        )
        .otherwise("different")
    )
    joined = target_totals.join(source_totals, "customer_id", "full")
    return joined.select(
        "customer_id", "stated_total", "computed_total", match_status.alias("verdict")
    )


def get_top_customers(
    raw_accounts: DataFrame, customers: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` known customers by total balance for each account type. Exact duplicates count once.

    Spark pushes rank limits of up to 1,000 below the shuffle, so each account type's window only receives the
    top rows from each task.
    """
    known_customers = distinct_keys(customers, BY_CUSTOMER)

    def aggregate_balances(accounts: DataFrame) -> DataFrame:
        by_type = accounts.distinct().groupBy(
            normalize_text("account_type").alias("account_type"), "customer_id"
        )
        return by_type.agg(
            round_to_cents(F.sum("balance")).alias("total_balance")
        ).join(known_customers, "customer_id")

    rank = F.row_number().over(
        Window.partitionBy("account_type").orderBy(
            F.desc("total_balance"), "customer_id"
        )
    )
    return (
        apply_per_key(
            require(raw_accounts, ACCOUNTS.required), BY_CUSTOMER, aggregate_balances
        )
        .select(
            "account_type", rank.alias("balance_rank"), "customer_id", "total_balance"
        )
        .filter(F.col("balance_rank") <= top_n)
    )


def _deduplicate_and_join_accounts(
    accounts: DataFrame,
    unique_customers: DataFrame,
    balance_agg: Column,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Keep the first row by ``order`` for each customer and account, then join to ``unique_customers``.

    ``unique_customers`` must have one row per customer. ``balance_agg`` aggregates an account's rows into its
    contribution to the customer's ``total_balance``.
    """

    def join_regular_keys(df: DataFrame) -> DataFrame:
        total = (
            F.sum("share")
            .over(Window.partitionBy("customer_id"))
            .alias("total_balance")
        )
        unique_accounts = deduplicate_by_key(
            df, BY_ACCOUNT, order, {"share": balance_agg}
        )
        return unique_accounts.select(*accounts.columns, total).join(
            unique_customers, "customer_id"
        )

    def join_hot_keys(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        unique_accounts = materialize(
            deduplicate_by_key(df, BY_ACCOUNT, order, {"share": balance_agg}),
            "hot-accounts",
        )
        totals = sum_by(unique_accounts, BY_CUSTOMER, "share", "total_balance")
        hot_customers = unique_customers.filter(hot_keys.holds_row()).join(
            totals, "customer_id"
        )
        # The broadcast is limited to one row per hot key.
        return unique_accounts.drop("share").join(
            F.broadcast(hot_customers), "customer_id"
        )

    return apply_per_key(
        accounts.filter(not_null("customer_id")),
        BY_CUSTOMER,
        join_regular_keys,
        join_hot_keys,
    )


def _joined_total_balance() -> Column:
    return (F.col("total_balance") * F.col("customer_rows")).alias("total_balance")


def _latest_account_sort_keys() -> list[Column]:
    return [
        F.col("opened_date").isNull(),
        -F.unix_date("opened_date"),
        F.col("account_id"),
    ]


def _select_target_columns(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("total_balance", "total_account_balance").select(
        *TARGET_SCHEMA.names
    )
