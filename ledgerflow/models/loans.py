"""Interest rate and default probability models, trained on loans that started before a cutoff date."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.analytics.loans import MAX_TERM_MONTHS, filter_valid_loans
from ledgerflow.functions.money import credit, debit, finite_or_null
from ledgerflow.functions.predicates import is_finite, not_null
from ledgerflow.functions.temporal import parse_date
from ledgerflow.functions.text import normalize_text
from ledgerflow.layouts import BY_CUSTOMER
from ledgerflow.models.features import feature_vector, linear_score
from ledgerflow.operators.joins import lookup, materialize_for_join
from ledgerflow.operators.rows import parse_or_drop
from ledgerflow.sources.scratch import materialize

# Fallback term for loans whose end date is missing or a placeholder.
DEFAULT_TERM_MONTHS = 48
# Pseudo-count that smooths each loan type's default rate toward the overall rate.
PRIOR_LOANS = 20


def predict_interest_rates(raw_loans: DataFrame, cutoff: date) -> DataFrame:
    """Return (loan_id, known_rate, predicted_rate) for loans that have no rate or started on or after ``cutoff``.

    Fits a linear regression on the loan type's mean rate, the loan amount and the start date. Scored loans are
    excluded from training, so those with a known rate serve as a holdout set.
    """
    loans = _with_type_statistics(_build_loan_features(raw_loans), cutoff)
    predicted_rate = _fit_rate_model(loans, cutoff)
    scoring_df = loans.filter(~(_is_before_cutoff(cutoff) & not_null("known_rate")))
    return scoring_df.select(
        "loan_id", "known_rate", predicted_rate.alias("predicted_rate")
    )


def predict_default_probabilities(
    raw_loans: DataFrame, raw_accounts: DataFrame, cutoff: date
) -> DataFrame:
    """Return (loan_id, defaulted, default_probability) for loans that started on or after ``cutoff``.

    Fits a logistic regression on the loan's attributes, the borrower's balances, and the premium over the
    predicted interest rate, which is a proxy for the bank's own risk assessment.
    """
    borrowers = (
        raw_accounts.filter(is_finite("balance"))
        .groupBy(*BY_CUSTOMER)
        .agg(
            F.sum(credit("balance")).alias("held"),
            F.sum(debit("balance")).alias("owed"),
        )
    )
    loans = _with_type_statistics(
        lookup(
            _build_loan_features(raw_loans), borrowers, BY_CUSTOMER, probe=raw_loans
        ),
        cutoff,
    )
    # Interest-free loans are promotional, so their rate carries no signal about borrower risk.
    rate_premium = F.when(
        F.col("known_rate") != 0, F.col("known_rate") - _fit_rate_model(loans, cutoff)
    )
    scoring_df = loans.filter(~_is_before_cutoff(cutoff))
    labelled_df = loans.filter(_is_before_cutoff(cutoff) & not_null("defaulted"))

    num_labelled, num_defaults = labelled_df.agg(
        F.count("*"), F.count_if("defaulted")
    ).first()
    if num_defaults in (0, num_labelled):
        # A classifier needs both classes to train, so fall back to the smoothed base rate.
        return scoring_df.select(
            "loan_id",
            "defaulted",
            F.lit((num_defaults + 1) / (num_labelled + 2)).alias("default_probability"),
        )
    prior_defaults = PRIOR_LOANS * num_defaults / num_labelled
    features = [
        F.log(
            (F.zeroifnull("type_defaults") + prior_defaults)
            / (F.zeroifnull("type_outcomes") + PRIOR_LOANS)
        ),
        _log_amount() - F.col("type_size"),
        rate_premium,
        F.col("held").isNull(),
        F.log1p(finite_or_null("held") / 1000),
        F.log1p(finite_or_null("owed") / 1000),
    ]
    label = F.col("defaulted").cast("int").alias("label")
    train_df = labelled_df.select(feature_vector(features).alias("features"), label)
    model = LogisticRegression(regParam=1 / num_labelled, maxIter=50, tol=1e-4).fit(
        train_df
    )
    probability = 1 / (1 + F.exp(-linear_score(model, features)))
    return scoring_df.select(
        "loan_id", "defaulted", probability.alias("default_probability")
    )


def _build_loan_features(raw_loans: DataFrame) -> DataFrame:
    term = F.months_between(parse_date("end_date"), "start_date")
    loans = parse_or_drop(
        filter_valid_loans(raw_loans), "start_date", parse_date("start_date")
    ).distinct()
    return loans.select(
        "loan_id",
        "customer_id",
        normalize_text("loan_type").alias("loan_type"),
        "amount",
        "start_date",
        F.when(term.between(1, MAX_TERM_MONTHS), term)
        .otherwise(DEFAULT_TERM_MONTHS)
        .alias("term"),
        finite_or_null("interest_rate").alias("known_rate"),
        (normalize_text("status") == "defaulted").alias("defaulted"),
    )


def _with_type_statistics(features_df: DataFrame, cutoff: date) -> DataFrame:
    """Add per-type statistics of the loans before ``cutoff``. Uses a join, so it scales to any number of types."""
    loans = materialize(features_df, "loans")
    by_type = loans.filter(_is_before_cutoff(cutoff)).groupBy("loan_type")
    type_stats = by_type.agg(
        F.avg("known_rate").alias("type_rate"),
        F.avg(_log_amount()).alias("type_size"),
        F.count("defaulted").alias("type_outcomes"),
        F.count_if("defaulted").alias("type_defaults"),
    )
    return materialize(
        lookup(loans, materialize_for_join(type_stats, "loan-types"), ["loan_type"]),
        "typed-loans",
    )


def _fit_rate_model(loans: DataFrame, cutoff: date) -> Column:
    """Fit on loans before ``cutoff`` and return the predicted rate, clipped to their range (null if there are none)."""
    labelled_df = loans.filter(_is_before_cutoff(cutoff) & not_null("known_rate"))
    min_rate, max_rate = labelled_df.agg(
        F.min("known_rate"), F.max("known_rate")
    ).first()
    if min_rate == max_rate:
        return F.lit(min_rate).cast("double")

    # Use amount and term as proxies when the loan type is unknown.
    is_unknown_type = F.col("type_rate").isNull()
    features = [
        F.col("type_rate"),
        _log_amount() - F.col("type_size"),
        is_unknown_type,
        F.when(is_unknown_type, _log_amount()),
        F.datediff("start_date", F.lit(cutoff)),
        F.when(is_unknown_type, F.log(F.col("term") / DEFAULT_TERM_MONTHS)),
    ]
    train_df = labelled_df.select(
        feature_vector(features).alias("features"), F.col("known_rate").alias("label")
    )
    model = LinearRegression(solver="normal", regParam=0.01).fit(train_df)
    return F.least(
        F.greatest(linear_score(model, features), F.lit(min_rate)), F.lit(max_rate)
    )


def _is_before_cutoff(cutoff: date) -> Column:
    return F.col("start_date") < cutoff


def _log_amount() -> Column:
    return F.log1p(F.abs("amount"))
