"""Reports on raw transactions that tolerate heavy skew, such as one settlement account with a third of all rows.

Reports take the raw table because detecting redelivered duplicates requires comparing every source column.
"""

import calendar
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import credit, debit, round_to_cents
from ledgerflow.functions.predicates import is_finite, not_null
from ledgerflow.functions.temporal import (
    SECONDS_PER_DAY,
    run_time_literal,
    parse_timestamp,
    utc_date,
)
from ledgerflow.functions.text import normalize_text
from ledgerflow.operators.dedupe import distinct_keys
from ledgerflow.operators.ordered import with_previous_row, with_running_sum
from ledgerflow.operators.rows import parse_or_drop
from ledgerflow.operators.sketches import approx_rolling_distinct
from ledgerflow.operators.skew import HotKeys, apply_per_key
from ledgerflow.sources.scratch import materialize

_ACCOUNT_KEYS = ["account_id"]
_SORT_KEYS = ["transaction_date", "transaction_id"]


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Parse timestamps and keep rows with non-null IDs, a finite amount and a valid timestamp. Duplicates are kept."""
    valid_transactions = raw.filter(
        not_null("transaction_id", "account_id") & is_finite("amount")
    )
    return parse_or_drop(
        valid_transactions, "transaction_date", parse_timestamp("transaction_date")
    )


def daily_totals(raw: DataFrame) -> DataFrame:
    """Aggregate count, credits and debits by UTC date and type, including duplicates. Supports streaming input."""
    booking_date = utc_date("transaction_date").alias("booking_date")
    transaction_type = normalize_text("type").alias("transaction_type")
    return (
        clean_transactions(raw)
        .groupBy(booking_date, transaction_type)
        .agg(*_turnover_aggregates())
    )


def build_monthly_statements(raw: DataFrame) -> DataFrame:
    """Return the transaction count, credits, debits and cumulative net amount per account and month.

    The window runs over monthly aggregates, so its size is bounded by the number of months.
    """
    month = F.trunc(utc_date("transaction_date"), "month").alias("month_start")
    cumulative_net = F.sum("net").over(
        Window.partitionBy("account_id").orderBy("month_start")
    )

    def aggregate_by_month(df: DataFrame) -> DataFrame:
        monthly_totals = (
            clean_transactions(df)
            .distinct()
            .groupBy("account_id", month)
            .agg(*_turnover_aggregates(), F.sum("amount").alias("net"))
        )
        return monthly_totals.withColumn("carried", cumulative_net)

    return apply_per_key(
        raw.filter(not_null("account_id")), _ACCOUNT_KEYS, aggregate_by_month
    ).select(
        "account_id",
        "month_start",
        "transaction_count",
        round_to_cents("credits").alias("credits"),
        round_to_cents("debits").alias("debits"),
        round_to_cents("carried").alias("cumulative_net"),
    )


def compute_average_balances(
    accounts: DataFrame, raw: DataFrame, year: int
) -> DataFrame:
    """Compute the ``closing_balance`` and average daily closing balance for each account and month of ``year``.

    ``accounts`` holds year-end balances; if an account has several, the lowest is used. Earlier balances are
    derived by subtracting later transactions. Each amount is weighted by the number of preceding days in its
    month, which avoids generating a row per day.
    """
    month_starts = [date(year, month, 1) for month in range(1, 13)]

    def sum_later_amounts(month_start: date) -> Column:
        """Return the amounts to subtract from the year-end balance for the month's closing and average balances."""
        month_fraction = (
            F.datediff("day", F.lit(month_start))
            / calendar.monthrange(year, month_start.month)[1]
        )
        weight = F.greatest(F.lit(0.0), F.least(month_fraction, F.lit(1.0)))
        total_after_month = F.sum(F.when(month_fraction >= 1, F.col("amount")))
        return F.struct(
            total_after_month.alias("closing"),
            F.sum(F.col("amount") * weight).alias("average"),
        )

    def compute_adjustments(df: DataFrame) -> DataFrame:
        transactions = (
            clean_transactions(df)
            .distinct()
            .withColumn("day", utc_date("transaction_date"))
            .filter(F.year("day") == year)
        )
        return transactions.groupBy("account_id").agg(
            F.array(*map(sum_later_amounts, month_starts)).alias("to_come")
        )

    def derive_balance(balance_type: str) -> Column:
        adjustment = F.coalesce(
            F.col("to_come")[F.col("month")][balance_type], F.lit(0.0)
        )
        return (F.col("balance") - adjustment).alias(f"{balance_type}_balance")

    year_end_balances = (
        accounts.filter(is_finite("balance"))
        .groupBy("account_id")
        .agg(F.min("balance").alias("balance"))
    )
    return (
        year_end_balances.join(
            apply_per_key(
                raw.filter(not_null("account_id")), _ACCOUNT_KEYS, compute_adjustments
            ),
            "account_id",
            "left",
        )
        .select("*", F.posexplode(F.lit(month_starts)).alias("month", "month_start"))
        .select(
            "account_id",
            "month_start",
            derive_balance("closing"),
            derive_balance("average"),
        )
    )


def compute_running_totals(raw: DataFrame) -> DataFrame:
    """Return each transaction with its account's running total, ordered by timestamp and then ID."""
    running_total = F.sum("amount").over(
        Window.partitionBy("account_id").orderBy(*_SORT_KEYS)
    )

    def clean_and_deduplicate(df: DataFrame) -> DataFrame:
        return (
            clean_transactions(df)
            .distinct()
            .select("account_id", "transaction_id", "transaction_date", "amount")
        )

    def sum_regular_keys(df: DataFrame) -> DataFrame:
        return clean_and_deduplicate(df).withColumn("running_total", running_total)

    def sum_hot_keys(df: DataFrame, _: HotKeys) -> DataFrame:
        hot_transactions = materialize(clean_and_deduplicate(df), "busy-accounts")
        return with_running_sum(
            hot_transactions, _ACCOUNT_KEYS, _SORT_KEYS, "amount", "running_total"
        )

    with_totals = apply_per_key(
        raw.filter(not_null("account_id")),
        _ACCOUNT_KEYS,
        sum_regular_keys,
        sum_hot_keys,
    )
    return with_totals.withColumn("running_total", round_to_cents("running_total"))


def find_dormant_accounts(
    accounts: DataFrame, raw: DataFrame, since: datetime
) -> DataFrame:
    """Find accounts with no transactions at or after ``since``, with their last transaction timestamp, if any."""
    last_activity = (
        clean_transactions(raw)
        .groupBy("account_id")
        .agg(F.max("transaction_date").alias("last_transaction_at"))
    )
    is_active = F.col("last_transaction_at") >= run_time_literal(since)
    return (
        distinct_keys(accounts, _ACCOUNT_KEYS)
        .join(last_activity, "account_id", "left")
        .filter(~is_active.eqNullSafe(True))
    )


def find_duplicate_charges(raw: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Find debits that repeat another's account, amount and description under a new ID within ``within_seconds``."""
    charge_keys = ["account_id", "amount", "description"]
    previous = F.lag(F.struct(*_SORT_KEYS)).over(
        Window.partitionBy(*charge_keys).orderBy(*_SORT_KEYS)
    )
    gap_seconds = F.unix_seconds("transaction_date") - F.unix_seconds(
        "previous.transaction_date"
    )

    def deduplicate_charges(df: DataFrame) -> DataFrame:
        by_id = clean_transactions(df).groupBy(*charge_keys, "transaction_id")
        return by_id.agg(F.min("transaction_date").alias("transaction_date"))

    def lag_regular_keys(df: DataFrame) -> DataFrame:
        return deduplicate_charges(df).withColumn("previous", previous)

    def lag_hot_keys(df: DataFrame, _: HotKeys) -> DataFrame:
        return with_previous_row(
            materialize(deduplicate_charges(df), "busy-accounts"),
            charge_keys,
            _SORT_KEYS,
            "previous",
        )

    # Spark normalizes floating-point keys at every step, so partitioning by amount would add a shuffle to each step.
    debits = raw.filter(not_null("account_id") & (F.col("amount") < 0))
    return (
        apply_per_key(
            debits, ["account_id", "description"], lag_regular_keys, lag_hot_keys
        )
        .filter(gap_seconds <= within_seconds)
        .select(
            "account_id",
            "transaction_id",
            F.col("previous.transaction_id").alias("previous_id"),
            "amount",
            gap_seconds.alias("gap_seconds"),
        )
    )


def find_peak_periods(
    raw: DataFrame, window_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Return each account's peak count over ``window_seconds``, when it was first reached, and total transactions."""
    account_window = Window.partitionBy("account_id").orderBy("at")
    expired_count = F.count("*").over(
        account_window.rangeBetween(Window.unboundedPreceding, -window_seconds)
    )

    def extract_event_times(df: DataFrame) -> DataFrame:
        return (
            clean_transactions(df)
            .distinct()
            .select("account_id", F.unix_seconds("transaction_date").alias("at"))
        )

    def aggregate_peaks(rolling_counts: DataFrame) -> DataFrame:
        return rolling_counts.groupBy("account_id").agg(
            F.max("count").alias("peak_count"),
            F.timestamp_seconds(F.max_by("at", F.struct("count", -F.col("at")))).alias(
                "peak_at"
            ),
            F.sum("entries").alias("transaction_count"),
        )

    def find_regular_key_peaks(df: DataFrame) -> DataFrame:
        # Two expanding frames take one pass each, whereas a sliding frame would be recomputed for every row.
        return aggregate_peaks(
            extract_event_times(df).withColumns(
                {
                    "entries": F.lit(1),
                    "count": F.count("*").over(account_window) - expired_count,
                }
            )
        )

    def find_hot_key_peaks(df: DataFrame, _: HotKeys) -> DataFrame:
        return aggregate_peaks(
            _compute_rolling_counts(extract_event_times(df), window_seconds)
        )

    return apply_per_key(
        raw.filter(not_null("account_id")),
        _ACCOUNT_KEYS,
        find_regular_key_peaks,
        find_hot_key_peaks,
    )


def estimate_active_accounts(raw: DataFrame, days: int = 30) -> DataFrame:
    """Return each day's transaction count and approximate active accounts for that day and the trailing ``days``."""
    transactions = clean_transactions(raw).withColumn(
        "booking_date", utc_date("transaction_date")
    )
    estimates = approx_rolling_distinct(
        transactions, "booking_date", "account_id", days
    )
    return estimates.toDF(
        "booking_date",
        "transaction_count",
        "active_accounts",
        f"active_accounts_{days}d",
    )


def _compute_rolling_counts(event_times: DataFrame, window_seconds: int) -> DataFrame:
    """Return the transaction count (``entries``) and rolling ``count`` for each account and active second (``at``).

    A transaction enters the rolling count at its timestamp and exits ``window_seconds`` later, in the next
    fixed-size time bucket. The count at any time therefore depends only on that bucket's entries and exits. These
    are pre-aggregated per second, which caps each window partition at ``window_seconds`` rows regardless of skew.
    """
    events = event_times.select(
        "account_id",
        F.posexplode(F.array("at", F.col("at") + window_seconds)).alias("exit", "at"),
    )
    per_second = events.groupBy("account_id", "at").agg(
        F.count_if(F.col("exit") == 0).alias("entries"), F.sum("exit").alias("exits")
    )
    bucket_window = Window.partitionBy("account_id", "period").orderBy("at")
    initial_count = F.sum("exits").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    net_change = F.sum(F.col("entries") - F.col("exits")).over(bucket_window)
    return (
        per_second.withColumn("period", F.floor(F.col("at") / window_seconds))
        .withColumn("count", initial_count + net_change)
        .filter(F.col("entries") > 0)
    )


def _turnover_aggregates() -> list[Column]:
    return [
        F.count("*").alias("transaction_count"),
        F.sum(credit("amount")).alias("credits"),
        F.sum(debit("amount")).alias("debits"),
    ]
