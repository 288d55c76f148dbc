"""Customer positions: accounts, loans and transaction activity summarized in one row per customer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.predicates import is_finite, not_null
from ledgerflow.functions.temporal import parse_timestamp
from ledgerflow.layouts import BY_ACCOUNT, BY_CUSTOMER
from ledgerflow.operators.dedupe import distinct_keys
from ledgerflow.operators.joins import lookup, semi_join, pair, materialize_for_join
from ledgerflow.operators.skew import HotKeys, apply_per_key
from ledgerflow.sources.scratch import materialize


def build_customer_positions(
    customers: DataFrame,
    raw_accounts: DataFrame,
    raw_loans: DataFrame,
    raw_transactions: DataFrame,
) -> DataFrame:
    """Return one row per customer with account and loan counts and totals, plus transaction activity.

    Exact duplicates count once, and a joint account counts toward each of its owners.
    """
    accounts = raw_accounts.filter(
        not_null("account_id", "customer_id") & is_finite("balance")
    )
    loans = raw_loans.filter(not_null("loan_id", "customer_id") & is_finite("amount"))
    transactions = raw_transactions.filter(
        not_null("transaction_id", "account_id") & is_finite("amount")
    )
    defaults = {
        "account_count": 0,
        "balance_total": 0.0,
        "loan_count": 0,
        "loan_total": 0.0,
        "transaction_count": 0,
    }
    return (
        distinct_keys(customers, BY_CUSTOMER)
        .join(
            _aggregate_holdings(
                accounts, "account_id", "balance", "account_count", "balance_total"
            ),
            "customer_id",
            "left",
        )
        .join(
            _aggregate_holdings(loans, "loan_id", "amount", "loan_count", "loan_total"),
            "customer_id",
            "left",
        )
        .join(
            _aggregate_customer_activity(accounts, transactions), "customer_id", "left"
        )
        .withColumns(
            {
                name: F.coalesce(name, F.lit(default))
                for name, default in defaults.items()
            }
        )
    )


def _aggregate_holdings(
    holdings: DataFrame, id_col: str, value_col: str, count_alias: str, total_alias: str
) -> DataFrame:
    def compute_totals(df: DataFrame) -> DataFrame:
        per_customer = df.distinct().groupBy("customer_id")
        return per_customer.agg(
            F.count_distinct(id_col).alias(count_alias),
            F.sum(value_col).alias(total_alias),
        )

    return apply_per_key(holdings, BY_CUSTOMER, compute_totals)


def _aggregate_customer_activity(
    accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return each customer's count of distinct transaction IDs and latest transaction timestamp.

    Transactions are aggregated per account before joining to owners, which avoids fan-out on high-volume accounts
    with many owners. This double-counts the few IDs posted to multiple accounts of the same customer, so the
    excess is subtracted.
    """
    postings = materialize(_count_transactions_per_account(transactions), "postings")
    per_account = postings.groupBy("account_id").agg(
        F.sum("ids").alias("ids"), F.max("last").alias("last")
    )
    activity = lookup(
        distinct_keys(accounts, BY_ACCOUNT),
        per_account,
        ["account_id"],
        "inner",
        probe=accounts,
    )
    shared_postings = postings.filter(not_null("transaction_id")).select(
        "transaction_id", "account_id"
    )
    if not shared_postings.isEmpty():
        activity = activity.unionByName(
            _compute_double_count_adjustments(
                accounts, materialize_for_join(shared_postings, "shared-ids")
            ),
            allowMissingColumns=True,
        )
    return activity.groupBy("customer_id").agg(
        F.sum("ids").alias("transaction_count"),
        F.max("last").alias("last_transaction_at"),
    )


def _count_transactions_per_account(transactions: DataFrame) -> DataFrame:
    """Return the distinct transaction count (``ids``) and latest timestamp (``last``) per account.

    Transaction IDs that may span multiple accounts are kept as separate rows.
    """

    def deduplicate_postings(df: DataFrame) -> DataFrame:
        latest_timestamp = F.max(parse_timestamp("transaction_date")).alias("last")
        return df.groupBy("transaction_id", "account_id").agg(latest_timestamp)

    def flag_shared_ids(df: DataFrame) -> DataFrame:
        return deduplicate_postings(df).withColumn(
            "shared", F.count("*").over(Window.partitionBy("transaction_id")) > 1
        )

    def flag_hot_ids_as_shared(df: DataFrame, _: HotKeys) -> DataFrame:
        return deduplicate_postings(df).withColumn("shared", F.lit(True))

    return (
        apply_per_key(
            transactions, ["transaction_id"], flag_shared_ids, flag_hot_ids_as_shared
        )
        .groupBy(
            "account_id",
            F.when(F.col("shared"), F.col("transaction_id")).alias("transaction_id"),
        )
        .agg(F.count("*").alias("ids"), F.max("last").alias("last"))
    )


def _compute_double_count_adjustments(
    accounts: DataFrame, shared_postings: DataFrame
) -> DataFrame:
    """Return negative (customer_id, ids) adjustments for IDs posted to multiple accounts of the same customer.

    A transaction's anchor account (``widest``) is the one with the most owners. Any affected customer must own a
    non-anchor account, so only those accounts are expanded to their owners. Anchor ownership is checked by lookup.
    """
    owners = materialize(
        distinct_keys(semi_join(accounts, shared_postings, ["account_id"]), BY_ACCOUNT),
        "owners",
    )
    owner_counts = owners.groupBy("account_id").agg(F.count("*").alias("owners"))
    shared_postings = materialize_for_join(
        lookup(shared_postings, owner_counts, ["account_id"], "inner"), "owned-postings"
    )

    anchor_accounts = shared_postings.groupBy("transaction_id").agg(
        F.max(F.struct("owners", "account_id")).alias("widest")
    )
    non_anchor_postings = lookup(
        shared_postings, anchor_accounts, ["transaction_id"], "inner"
    ).filter("account_id != widest.account_id")
    posting_counts = (
        pair(non_anchor_postings, owners, ["account_id"], left_probe=shared_postings)
        .groupBy(
            "customer_id",
            "transaction_id",
            F.col("widest.account_id").alias("account_id"),
        )
        .count()
        .groupBy(*BY_ACCOUNT)
        .agg(F.count("*").alias("distinct_ids"), F.sum("count").alias("postings"))
    )
    overcount = F.col("postings") - F.when(F.col("owns_widest"), 0).otherwise(
        F.col("distinct_ids")
    )
    with_anchor_ownership = posting_counts.join(
        owners.withColumn("owns_widest", F.lit(True)), list(BY_ACCOUNT), "left"
    )
    return with_anchor_ownership.select("customer_id", (-overcount).alias("ids"))
