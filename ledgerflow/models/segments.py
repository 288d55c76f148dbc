"""Customer segmentation with k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import credit, debit
from ledgerflow.functions.predicates import is_finite, not_null
from ledgerflow.models.features import feature_vector
from ledgerflow.sources.scratch import materialize


def segment_customers(
    raw_accounts: DataFrame, segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return each account holder's ``account_rows``, ``held`` and ``owed`` totals, and k-means ``segment``.

    The three features are log-scaled so that an outlier, such as a corporate customer, does not form its own
    cluster, then standardized to give them equal weight.
    """
    customers = (
        raw_accounts.filter(
            not_null("account_id", "customer_id") & is_finite("balance")
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("account_rows"),
            F.sum(credit("balance")).alias("held"),
            F.sum(debit("balance")).alias("owed"),
        )
    )
    customers = materialize(customers, "account-holders")
    features = [F.log("account_rows"), F.log1p("held"), F.log1p("owed")]
    stats = customers.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in features)
    ).first()
    scaled_features = [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(features, stats, strict=True)
        if stddev
    ]
    if not scaled_features:
        return customers.withColumn("segment", F.lit(0))

    features_df = customers.withColumn("features", feature_vector(scaled_features))
    model = KMeans(
        k=segments, seed=seed, maxIter=100, tol=1e-3, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
