"""Transaction type classification from description and amount."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.analytics.transactions import clean_transactions
from ledgerflow.functions.predicates import not_null
from ledgerflow.functions.temporal import run_time_literal
from ledgerflow.functions.text import normalize_text, extract_words
from ledgerflow.operators.joins import lookup, pair
from ledgerflow.sources.scratch import materialize

SMOOTHING = 0.05
AMOUNT_BUCKETS_PER_DOUBLING = 2


def predict_types(raw_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return (transaction_id, known_type, predicted_type) for unlabelled transactions and all from ``cutoff`` on.

    Trains Naive Bayes in a single pass over the labelled transactions before the cutoff. Later labels are
    excluded from training, so they serve as a holdout set. Exact duplicate rows are dropped.
    """
    is_training = (F.col("transaction_date") < run_time_literal(cutoff)) & not_null(
        "type"
    )
    transactions = clean_transactions(raw_df).distinct()
    transactions = transactions.select(
        "transaction_id",
        normalize_text("type").alias("known_type"),
        _extract_features().alias("clues"),
        is_training.alias("teaches"),
    )
    transactions = materialize(
        transactions.withColumn("clues", F.array_join("clues", " ")), "transactions"
    )
    train_df = transactions.filter("teaches")
    scoring_df = transactions.filter(~F.col("teaches"))

    examples = materialize(train_df.groupBy("known_type", "clues").count(), "examples")
    feature_counts = materialize(
        _explode_features(examples)
        .groupBy("clue", "known_type")
        .agg(_sum_counts("seen")),
        "clue-counts",
    )
    type_counts = examples.groupBy("known_type").agg(
        _sum_counts("rows"), F.sum(F.col("count") * _feature_count()).alias("uses")
    )
    majority_class = type_counts.orderBy(F.desc("rows"), "known_type").first()
    predictions = materialize(
        _select_most_likely_types(
            scoring_df.select("clues").distinct(), feature_counts, type_counts
        ),
        "answers",
    )
    predicted_type = F.coalesce(
        "likeliest", F.lit(majority_class and majority_class.known_type)
    ).alias("predicted_type")
    return lookup(scoring_df, predictions, ["clues"]).select(
        "transaction_id", "known_type", predicted_type
    )


def _select_most_likely_types(
    feature_sets: DataFrame, feature_counts: DataFrame, type_counts: DataFrame
) -> DataFrame:
    """Return the most likely type for each feature set, among the types seen with any of its features in training.

    The model consists of the two count DataFrames, so it scales to any number of types and any vocabulary size.
    """
    vocab_size = feature_counts.select("clue").distinct().count()
    feature_score = F.sum(F.log1p(F.col("seen") / SMOOTHING)).alias("support")
    candidates = (
        pair(_explode_features(feature_sets), feature_counts, ["clue"])
        .groupBy("clues", "known_type")
        .agg(feature_score)
    )
    base_score = F.log("rows") + _feature_count() * F.log(
        SMOOTHING / (F.col("uses") + SMOOTHING * vocab_size)
    )
    best_type = F.max(
        F.struct(F.round(base_score + F.col("support"), 9), "known_type")
    )["known_type"]
    scored_df = lookup(
        candidates, materialize(type_counts, "types"), ["known_type"], "inner"
    )
    return scored_df.groupBy("clues").agg(best_type.alias("likeliest"))


def _explode_features(df: DataFrame) -> DataFrame:
    return df.withColumn("clue", F.explode(F.split("clues", " ")))


def _feature_count() -> Column:
    return F.size(F.split("clues", " "))


def _sum_counts(name: str) -> Column:
    return F.sum("count").alias(name)


def _extract_features() -> Column:
    """Return tokens for the description's words, the amount's signed log bucket, and whether it is a multiple of 10.

    A multiple of 10 could be paid out in banknotes.
    """
    amount = F.col("amount")
    bucket = F.floor(F.log2(F.abs(amount) + 1) * AMOUNT_BUCKETS_PER_DOUBLING)
    signed_bucket = F.concat(
        F.when(amount < 0, "-").otherwise("+"), bucket.cast("string")
    )
    amount_features = F.array(
        signed_bucket, F.when(amount % 10 == 0, "=tens").otherwise("=change")
    )
    return F.array_union(extract_words("description"), amount_features)
