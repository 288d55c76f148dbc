"""Per-account transaction anomaly scores for fraud review.

Each transaction is compared with the account's other transactions (leave-one-out), so a single outlier cannot
mask itself. Account statistics are also smoothed with a few pseudo-transactions typical of the account type,
so short histories produce conservative scores. Scores are on a natural log scale: 0 is typical, and each
additional point is roughly 2.7 times rarer.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.predicates import is_finite, not_null
from ledgerflow.functions.temporal import SECONDS_PER_DAY, parse_timestamp
from ledgerflow.functions.text import normalize_text
from ledgerflow.operators.joins import lookup, materialize_for_join
from ledgerflow.operators.skew import HotKeys, apply_per_key
from ledgerflow.sources.scratch import materialize

PRIOR_TRANSACTIONS = 10.0
PERIODS_PER_DAY = 8
# Log amounts are modelled as Student's t with these degrees of freedom and this variance floor.
AMOUNT_DEGREES, MIN_AMOUNT_VARIANCE = 30, 0.05
# A burst twice as large is assumed to be eight times rarer. Transaction rates are measured over at least a month.
BURST_EXPONENT, MIN_HISTORY_DAYS = 3, 30

# Payment channel prefixes that precede the merchant name in a description.
CHANNEL_PATTERN = "atm|bill|card|cash|cheque|contactless|counter|direct debit|misc|online|pos|standing order|wire|xfer"

_TIME_BUCKETS = range(PERIODS_PER_DAY)
_DIRECTIONS = range(2)
# Grouping keys for the counts added to each transaction: per account and merchant, and per account and period.
_GROUP_COUNT_KEYS = {
    "visits": ["account_id", "merchant"],
    "burst": ["account_id", "period"],
}


def compute_anomaly_scores(
    raw_transactions: DataFrame, raw_accounts: DataFrame
) -> DataFrame:
    """Score every distinct transaction row that has both ids and a finite amount.

    ``anomaly_score`` is the sum of ``amount_score``, ``time_score``, ``pace_score`` and ``merchant_score``, and
    ``main_reason`` names the largest. A component scores 0 if the timestamp or description it needs is missing.
    """
    features = materialize(
        _build_transaction_features(raw_transactions), "transactions"
    )
    account_profiles = materialize(
        _build_account_profiles(features, raw_accounts), "habits"
    )
    profiles = lookup(
        account_profiles,
        materialize_for_join(_build_peer_profiles(account_profiles), "peer-habits"),
        ["peers"],
        "inner",
    )

    components = {
        "amount": _amount_score(),
        "time": _time_score(),
        "pace": _pace_score(),
        "merchant": _merchant_score(),
    }
    scores = [
        F.greatest(raw_score, F.lit(0.0)).alias(f"{name}_score")
        for name, raw_score in components.items()
    ]
    top_component = F.greatest(
        *(
            F.struct(F.col(f"{name}_score").alias("score"), F.lit(name).alias("of"))
            for name in components
        )
    )
    return (
        lookup(features, profiles, ["account_id"])
        .select(
            "transaction_id",
            "account_id",
            "transaction_date",
            "amount",
            "merchant",
            *scores,
        )
        .withColumns(
            {
                "anomaly_score": sum(F.col(f"{name}_score") for name in components),
                "main_reason": top_component["of"],
            }
        )
    )


def extract_merchant_name(description: str) -> Column:
    """Extract the merchant from a description, stripping the channel prefix and any trailing branch number or note."""
    noise_pattern = rf"\A(?:(?:{CHANNEL_PATTERN}) +){{1,3}}| (?:#\d|ref |memo )(?s:.*)"
    return F.nullif(
        F.trim(F.regexp_replace(normalize_text(description), noise_pattern, "")),
        F.lit(""),
    )


def _build_transaction_features(raw_transactions: DataFrame) -> DataFrame:
    """Deduplicate transactions and add the merchant, the time period and the per-account counts for each.

    Rows of non-skewed accounts stay co-located, so a later aggregation by account combines them before the shuffle.
    """

    def deduplicate_and_enrich(df: DataFrame) -> DataFrame:
        parsed = df.distinct().withColumn(
            "transaction_date", parse_timestamp("transaction_date")
        )
        epoch_seconds = F.unix_seconds("transaction_date")
        # The bank posts its own fees and interest at exactly midnight, so that time says nothing about the customer.
        period = F.when(
            epoch_seconds % SECONDS_PER_DAY != 0,
            F.floor(epoch_seconds * PERIODS_PER_DAY / SECONDS_PER_DAY),
        )
        derived_columns = {
            "merchant": extract_merchant_name("description"),
            "period": period,
        }
        return parsed.withColumns(derived_columns).drop("type", "description")

    def count_with_window(df: DataFrame) -> DataFrame:
        group_counts = {
            name: F.count("*").over(Window.partitionBy(*keys))
            for name, keys in _GROUP_COUNT_KEYS.items()
        }
        return deduplicate_and_enrich(df).withColumns(group_counts)

    def count_with_join(df: DataFrame, _: HotKeys) -> DataFrame:
        with_counts = hot_rows = materialize(
            deduplicate_and_enrich(df), "busy-accounts"
        )
        for name, keys in _GROUP_COUNT_KEYS.items():
            with_counts = lookup(
                with_counts,
                materialize_for_join(
                    hot_rows.groupBy(*keys).agg(F.count("*").alias(name)), name
                ),
                keys,
                probe=hot_rows,
            )
        return with_counts

    valid_transactions = raw_transactions.filter(
        not_null("transaction_id", "account_id") & is_finite("amount")
    )
    return apply_per_key(
        valid_transactions, ["account_id"], count_with_window, count_with_join
    )


def _build_account_profiles(features: DataFrame, raw_accounts: DataFrame) -> DataFrame:
    """Compute each account's peer group, log-amount moments, time-of-day histogram and single-visit merchant count."""

    def compute_moments(direction: int) -> Column:
        log_amount = F.when(_direction() == direction, _log_amount())
        return F.struct(
            F.count(log_amount).alias("count"),
            F.sum(log_amount).alias("sum"),
            F.sum(log_amount * log_amount).alias("squares"),
        )

    account_profiles = features.groupBy("account_id").agg(
        F.array(*map(compute_moments, _DIRECTIONS)).alias("sizes"),
        F.array(
            *(F.count_if(_time_bucket() == bucket) for bucket in _TIME_BUCKETS)
        ).alias("bands"),
        F.count("period").alias("timed"),
        ((F.max("period") - F.min("period")) / PERIODS_PER_DAY).alias("days"),
        F.count("merchant").alias("named"),
        F.count_if(_is_single_visit()).alias("only_visits"),
    )
    account_types = raw_accounts.groupBy("account_id").agg(
        F.min(normalize_text("account_type")).alias("peers")
    )
    return account_profiles.join(account_types, "account_id", "left").fillna(
        {"peers": "unknown"}
    )


def _build_peer_profiles(account_profiles: DataFrame) -> DataFrame:
    """Average the profiles by account type. Accounts are weighted equally so high-volume ones do not dominate."""

    def average_moments(direction: int) -> Column:
        account_moments = F.col("sizes")[direction]
        return F.struct(
            *(
                F.avg(
                    F.try_divide(account_moments[name], account_moments["count"])
                ).alias(name)
                for name in ("sum", "squares")
            )
        )

    def average_share(numerator: Column, denominator_col: str, prior: float) -> Column:
        # Add one pseudo-account with the prior share to keep the average above zero.
        shares = F.try_divide(numerator, F.col(denominator_col))
        return (F.sum(shares) + prior) / (F.count(shares) + 1)

    return account_profiles.groupBy("peers").agg(
        F.array(*map(average_moments, _DIRECTIONS)).alias("peer_sizes"),
        F.array(
            *(
                average_share(F.col("bands")[bucket], "timed", 1 / PERIODS_PER_DAY)
                for bucket in _TIME_BUCKETS
            )
        ).alias("peer_bands"),
        average_share(F.col("only_visits"), "named", 0.05).alias("peer_only_visits"),
    )


def _amount_score() -> Column:
    """Score how far the amount exceeds the account's other credits or debits."""
    account_moments = F.col("sizes")[_direction()]
    peer_moments = F.col("peer_sizes")[_direction()]
    mean = _smoothed_leave_one_out_mean(
        account_moments["sum"] - _log_amount(),
        account_moments["count"],
        peer_moments["sum"],
    )
    mean_square = _smoothed_leave_one_out_mean(
        account_moments["squares"] - _log_amount() ** 2,
        account_moments["count"],
        peer_moments["squares"],
    )
    variance = F.greatest(mean_square - mean**2, F.lit(MIN_AMOUNT_VARIANCE))
    excess = F.greatest(_log_amount() - mean, F.lit(0.0))
    return (AMOUNT_DEGREES + 1) / 2 * F.log1p(excess**2 / variance / AMOUNT_DEGREES)


def _time_score() -> Column:
    """Score how rare this time of day is for the account, relative to a uniform distribution."""
    return -F.log(_time_bucket_share() * PERIODS_PER_DAY)


def _pace_score() -> Column:
    """Score how far this period's transaction count exceeds the account's average for that time of day."""
    expected_count = (
        F.col("timed")
        * _time_bucket_share()
        / F.greatest("days", F.lit(MIN_HISTORY_DAYS))
    )
    return BURST_EXPONENT * F.log(F.col("burst") / (1 + expected_count))


def _merchant_score() -> Column:
    """Score a one-off merchant visit by how rare such visits are for the account."""
    single_visit_share = _smoothed_leave_one_out_mean(
        F.col("only_visits") - 1, F.col("named"), F.col("peer_only_visits")
    )
    return F.when(_is_single_visit(), -F.log(single_visit_share))


def _smoothed_leave_one_out_mean(
    total: Column, count: Column, peer_mean: Column
) -> Column:
    """Return the leave-one-out mean, shrunk toward ``peer_mean``. Unlike ``total``, ``count`` includes this row."""
    return (total + PRIOR_TRANSACTIONS * peer_mean) / (count - 1 + PRIOR_TRANSACTIONS)


def _time_bucket_share() -> Column:
    return _smoothed_leave_one_out_mean(
        F.col("bands")[_time_bucket()] - 1,
        F.col("timed"),
        F.col("peer_bands")[_time_bucket()],
    )


def _is_single_visit() -> Column:
    return not_null("merchant") & (F.col("visits") == 1)


def _time_bucket() -> Column:
    return F.pmod("period", F.lit(PERIODS_PER_DAY)).cast("int")


def _direction() -> Column:
    return (F.col("amount") > 0).cast("int")


def _log_amount() -> Column:
    return F.log1p(F.abs("amount"))
