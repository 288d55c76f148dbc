"""Tests that models are accurate on held-out data and return valid predictions for edge-case inputs."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.layouts import ACCOUNTS, LOANS, TRANSACTIONS
from ledgerflow.models.anomalies import compute_anomaly_scores, extract_merchant_name
from ledgerflow.models.loans import (
    predict_default_probabilities,
    predict_interest_rates,
)
from ledgerflow.models.segments import segment_customers
from ledgerflow.models.transaction_types import predict_types
from ledgerflow.queries import predictions, sql_parts
from ledgerflow.sources.bank import BankTables
from tests.support import (
    LARGE_INPUT_CONF,
    assert_matches_sql,
    assert_rows,
    session_settings,
)

CUTOFF = date(2024, 1, 1)

_LOANS = f"(SELECT * FROM {sql_parts.curated('loans', '(SELECT DISTINCT * FROM raw_loans)')} WHERE isfinite(amount))"
_TRANSACTIONS = sql_parts.curated(
    "transactions", "(SELECT DISTINCT * FROM raw_transactions)"
)

# For each model: reference SQL for its output without the prediction column, and a predicate every prediction must meet.
SCORED_ROWS = {
    predictions.loan_default_scores: (
        f"""SELECT loan_id, {sql_parts.normalize_text_sql("status")} = 'defaulted' AS defaulted
        FROM {_LOANS} WHERE start_date >= '2024-01-01'""",
        "default_probability BETWEEN 0 AND 1",
    ),
    predictions.interest_rate_fill: (
        f"""SELECT loan_id, if(isfinite(interest_rate), interest_rate, NULL) AS known_rate
        FROM {_LOANS} WHERE start_date >= '2024-01-01' OR (start_date IS NOT NULL AND known_rate IS NULL)""",
        "abs(predicted_rate) < double('inf')",
    ),
    predictions.transaction_type_fill: (
        f"""SELECT transaction_id, {sql_parts.normalize_text_sql("type")} AS known_type
        FROM (SELECT DISTINCT * FROM {sql_parts.VALID_TRANSACTIONS}) WHERE transaction_date >= '2024-10-01' OR type IS NULL""",
        "predicted_type IS NOT NULL",
    ),
    predictions.customer_segments: (
        f"""SELECT customer_id, count(*) AS account_rows, sum(greatest(balance, 0)) AS held,
            sum(greatest(-balance, 0)) AS owed
        FROM {sql_parts.ACCOUNTS} WHERE isfinite(balance) GROUP BY ALL""",
        "segment BETWEEN 0 AND 4",
    ),
}


@pytest.mark.parametrize("tables", ["awkward_bank", "empty_bank"])
@pytest.mark.parametrize("query", SCORED_ROWS, ids=lambda query: query.__name__)
def test_models_return_expected_rows_with_valid_predictions(
    spark, request, query, tables
):
    data_dir, (sql, valid_predicate) = (
        request.getfixturevalue(tables),
        SCORED_ROWS[query],
    )
    scored = query(spark, data_dir)
    assert_matches_sql(scored.drop(scored.columns[-1]), sql, data_dir)
    assert scored.where(f"({valid_predicate}) IS NOT TRUE").isEmpty()


def test_loan_default_model_meets_auc_threshold(spark, large_bank):
    scored = predictions.loan_default_scores(spark, large_bank).dropna().toPandas()
    ranks = scored.default_probability.rank()[scored.defaulted]
    roc_auc = (ranks.mean() - (len(ranks) + 1) / 2) / (len(scored) - len(ranks))
    assert roc_auc >= 0.7


def test_interest_rate_rmse_beats_mean_baseline(spark, bank):
    rates = predictions.interest_rate_fill(spark, bank).dropna().toPandas()
    assert (
        math.sqrt(((rates.predicted_rate - rates.known_rate) ** 2).mean())
        <= 0.7 * rates.known_rate.std()
    )


def test_transaction_type_model_meets_holdout_accuracy_threshold(spark, bank):
    types = predictions.transaction_type_fill(spark, bank).dropna().toPandas()
    assert (types.predicted_type == types.known_type).mean() >= 0.85


def test_loan_models_do_not_leak_holdout_labels(spark, bank):
    tables = BankTables(spark, bank)
    loans = tables.raw(LOANS).dropDuplicates(["loan_id"]).checkpoint()
    accounts = tables.raw(ACCOUNTS)

    def with_holdout_label(column, value):
        return loans.withColumn(
            column,
            F.when(F.col("start_date") >= "2024", value).otherwise(F.col(column)),
        )

    rates = [
        predict_interest_rates(df, CUTOFF).drop("known_rate")
        for df in (loans, with_holdout_label("interest_rate", 99.0))
    ]
    assert_rows(*rates)
    risks = [
        predict_default_probabilities(df, accounts, CUTOFF)
        for df in (loans, with_holdout_label("status", "defaulted"))
    ]
    assert_rows(*(df.drop("defaulted") for df in risks))


def test_empty_training_set_yields_null_or_neutral_predictions(frame):
    loans = frame(
        [("L1", "C1", "auto", 900.0, 5.0, "2024-01-15", "open", "active")], LOANS.schema
    )
    assert_rows(predict_interest_rates(loans, CUTOFF), [("L1", 5.0, None)])
    assert_rows(
        predict_default_probabilities(loans, frame([], ACCOUNTS.schema), CUTOFF),
        [("L1", False, 0.5)],
    )
    unlabeled = frame(
        [("T1", "A1", "2024-01-15 10:00:00", 1.0, None, None)], TRANSACTIONS.schema
    )
    assert_rows(predict_types(unlabeled, datetime(2024, 10, 1)), [("T1", None, None)])


def test_segments_form_compact_non_empty_clusters(spark, bank):
    customers = predictions.customer_segments(spark, bank).toPandas()
    features = np.column_stack(
        [
            np.log(customers.account_rows),
            np.log1p(customers.held),
            np.log1p(customers.owed),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(customers.segment) == set(range(5))
    centroids = np.array(
        [features[customers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.98
    assert (
        distances[np.arange(len(features)), customers.segment].sum()
        <= 0.3 * (features**2).sum()
    )


@pytest.mark.parametrize("balances", [[5.0] * 4, [5.0, 5.0, -9.0, -9.0]])
def test_customers_with_identical_features_share_segment(frame, balances):
    rows = [
        (f"A{i}", f"C{i}", balance, None, None) for i, balance in enumerate(balances)
    ]
    segments = segment_customers(frame(rows, ACCOUNTS.schema)).drop("customer_id")
    assert (
        segments.distinct().count()
        == segments.select("segment").distinct().count()
        == len(set(balances))
    )


def test_injected_anomalies_are_flagged_with_correct_reason(frame):
    rng = random.Random(4)
    # Synthetic merchants and purchases.
    normal_rows = [
        (
            f"T{day}",
            account,
            str(datetime(2024, 4, 1, 10) + timedelta(day)),
            -rng.uniform(18, 22),
            None,
            "POS BAKERY",
        )
        for account in ("A0", "A1", "A2", "A3")
        for day in range(100)
    ]
    injected_rows = [
        ("amount", "A0", "2024-03-06 10:00:00", -9000.0, None, "POS BAKERY #2"),
        ("time", "A1", "2024-03-06 03:00:00", -20.0, None, "online bakery"),
        ("merchant", "A2", "2024-03-06 10:00:00", -20.0, None, "POS PAWNSHOP"),
        ("unreadable", "A3", "unknown", -20.0, None, None),
    ]
    scores = compute_anomaly_scores(
        frame(normal_rows + injected_rows, TRANSACTIONS.schema),
        frame([], ACCOUNTS.schema),
    )
    flagged = scores.where("anomaly_score > 2").select("transaction_id", "main_reason")
    assert_rows(
        flagged, [(reason, reason) for reason in ("amount", "time", "merchant")]
    )


def test_transaction_burst_is_flagged_only_on_low_activity_account(frame):
    def make_purchases(account, month, day, count):
        timestamp = f"2024-{month:02}-{day:02} 10:00:00"
        return [
            (f"{count} at once", account, timestamp, -20.0 - cents / 100, None, None)
            for cents in range(count)
        ]

    low_activity = [
        row
        for month in range(1, 13)
        for row in make_purchases("quiet", month, 1, 8 if month == 6 else 1)
    ]
    high_activity = [
        row for day in range(1, 31) for row in make_purchases("busy", 6, day, 8)
    ]
    scores = compute_anomaly_scores(
        frame(low_activity + high_activity, TRANSACTIONS.schema),
        frame([], ACCOUNTS.schema),
    )
    flagged = scores.where("anomaly_score > 2").select(
        "transaction_id", "account_id", "main_reason"
    )
    assert_rows(flagged, [("8 at once", "quiet", "pace")] * 8)


@pytest.mark.parametrize("tables", ["awkward_bank", "empty_bank"])
def test_anomaly_scores_are_finite_and_match_on_small_and_large_input_paths(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    scores = predictions.transaction_anomaly_scores(spark, data_dir)
    sql = f"SELECT transaction_id, account_id, transaction_date, amount FROM {_TRANSACTIONS} WHERE isfinite(amount)"
    assert_matches_sql(scores.select(scores.columns[:4]), sql, data_dir)
    assert scores.where("(anomaly_score BETWEEN 0 AND 1000) IS NOT TRUE").isEmpty()
    with session_settings(spark, LARGE_INPUT_CONF):
        assert_rows(predictions.transaction_anomaly_scores(spark, data_dir), scores)


def test_extract_merchant_name_strips_channel_and_branch(frame):
    names = {
        "POS CORNER SHOP #12": "corner shop",
        "online corner shop ref 7": "corner shop",
        " ": None,
    }
    assert_rows(
        frame([(text,) for text in names], "text string").select(
            "text", extract_merchant_name("text")
        ),
        names.items(),
    )


def test_transaction_type_model_learns_100_classes(frame):
    labels = [first + second for first in "abcdefghij" for second in "klmnopqrst"]
    rows = [
        (
            f"T{month}{label}",
            "A1",
            f"2024-{month}-05 10:00:00",
            -7.5,
            label,
            f"paid for {label}",
        )
        for label in labels
        for month in ("02", "03", "11")
    ]
    predicted = predict_types(frame(rows, TRANSACTIONS.schema), datetime(2024, 10, 1))
    assert_rows(
        predicted.select("known_type", "predicted_type"),
        zip(labels, labels, strict=True),
    )


def test_loan_models_learn_rate_and_risk_for_200_loan_types(frame):
    rows = [
        (
            f"L{type_id}-{i}",
            "C1",
            f"type {type_id}",
            900.0 + i,
            1 + type_id / 10,
            f"{year}-03-01",
            None,
            status,
        )
        for type_id, status in enumerate(["closed", "defaulted"] * 100)
        for i, year in enumerate((2022, 2023, 2023, 2024))
    ]
    loans = frame(rows, LOANS.schema)
    assert (
        predict_interest_rates(loans, CUTOFF)
        .selectExpr("max(abs(predicted_rate - known_rate))")
        .first()[0]
        < 0.1
    )
    scores = predict_default_probabilities(loans, frame([], ACCOUNTS.schema), CUTOFF)
    assert_rows(
        scores.selectExpr("count_if(defaulted = (default_probability > 0.5))"), [(200,)]
    )
