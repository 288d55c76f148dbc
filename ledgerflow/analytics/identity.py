"""Identity resolution: link customer IDs that may refer to the same person and merge records that share an ID."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.predicates import not_null
from ledgerflow.functions.temporal import parse_date
from ledgerflow.functions.text import normalize_email, normalize_text, normalize_phone
from ledgerflow.layouts import BY_CUSTOMER
from ledgerflow.operators.components import connected_components
from ledgerflow.operators.dedupe import distinct_keys, deduplicate_by_key
from ledgerflow.operators.joins import lookup, pair
from ledgerflow.operators.rows import parse_or_drop
from ledgerflow.operators.similarity import find_similar_text_pairs
from ledgerflow.operators.skew import HotKeys, apply_per_key
from ledgerflow.sources.scratch import materialize

# Contacts shared by more customers than this are treated as placeholders (e.g. a branch phone) and create no links.
MAX_CONTACT_HOLDERS = 10


def unify_customers(layout_a: DataFrame, layout_b: DataFrame) -> DataFrame:
    """Merge both curated tables into one row per customer, with source row counts (``a_rows``, ``b_rows``).

    Names and contact details come from a single layout A row, and the postal address from a single layout B row.
    Customers missing from one layout fall back to the fields available in the other.
    """
    unique_a, unique_b = (
        deduplicate_by_key(df, BY_CUSTOMER, summaries={"rows": F.count("*")}).alias(
            side
        )
        for side, df in (("a", layout_a), ("b", layout_b))
    )

    def resolve_column(preferred: str, fallback: str, name: str) -> Column:
        return F.nvl2(
            f"{preferred}.rows", f"{preferred}.{name}", f"{fallback}.{name}"
        ).alias(name)

    return unique_a.join(unique_b, "customer_id", "full").select(
        "customer_id",
        *(resolve_column("a", "b", name) for name in ("first_name", "last_name")),
        *("email", "phone", "dob"),
        resolve_column("b", "a", "address"),
        *("city", "state", "zip"),
        *(F.zeroifnull(f"{side}.rows").alias(f"{side}_rows") for side in "ab"),
    )


def build_identity_clusters(
    raw_customers: DataFrame, max_holders: int = MAX_CONTACT_HOLDERS
) -> DataFrame:
    """Cluster customer IDs linked transitively by shared contacts. Return each with its cluster's lowest ID and size."""
    valid_customers = raw_customers.filter(not_null("customer_id"))
    members = connected_components(
        _build_contact_edges(valid_customers, max_holders)
    ).toDF("customer_id", "cluster_id")
    sizes = members.groupBy("cluster_id").agg((F.count("*") + 1).alias("cluster_size"))
    roots = sizes.withColumn("customer_id", F.col("cluster_id"))
    clustered = lookup(members, sizes, ["cluster_id"], "inner").unionByName(roots)
    singleton_defaults = {"cluster_id": F.col("customer_id"), "cluster_size": F.lit(1)}
    return (
        distinct_keys(valid_customers, BY_CUSTOMER)
        .join(clustered, "customer_id", "left")
        .withColumns(
            {
                name: F.coalesce(name, value)
                for name, value in singleton_defaults.items()
            }
        )
    )


def find_fuzzy_matches(raw_customers: DataFrame) -> DataFrame:
    """Find ID pairs with the same date of birth and names within edit distance 2, with their minimum distance.

    Distinct names are matched first, and only the matches are joined back to their customer IDs.
    """
    valid_customers = raw_customers.filter(
        not_null("customer_id", "first_name", "last_name")
    )
    full_name = F.concat_ws(
        " ", normalize_text("first_name"), normalize_text("last_name")
    ).alias("name")
    with_dob = parse_or_drop(valid_customers, "dob", parse_date("dob"))
    candidates = materialize(
        with_dob.select("dob", full_name, "customer_id").distinct(), "people"
    )

    exact_matches = candidates.groupBy("dob", "name").count().filter(F.col("count") > 1)
    matches = find_similar_text_pairs(candidates, "dob", "name").union(
        exact_matches.select("dob", "name", "name", F.lit(0))
    )
    matches = materialize(matches, "matching-names")
    with_left_ids = materialize(
        pair(candidates.toDF("dob", "text_a", "one"), matches, ["dob", "text_a"]),
        "matching-people",
    )
    return (
        pair(
            candidates.toDF("dob", "text_b", "other"), with_left_ids, ["dob", "text_b"]
        )
        .filter(F.col("one") != F.col("other"))
        .groupBy(
            F.least("one", "other").alias("customer_id_a"),
            F.greatest("one", "other").alias("customer_id_b"),
        )
        .agg(F.min("distance").alias("distance"))
    )


def _build_contact_edges(customers: DataFrame, max_holders: int) -> DataFrame:
    """Link customers sharing an email or phone to the lowest ID among them, which avoids generating all pairs."""
    aggregates = {"holders": F.count("*"), "lowest": F.min("customer_id")}

    def add_stats_by_window(df: DataFrame) -> DataFrame:
        contact_window = Window.partitionBy("contact")
        return df.distinct().withColumns(
            {name: agg.over(contact_window) for name, agg in aggregates.items()}
        )

    def add_stats_by_join(df: DataFrame, _: HotKeys) -> DataFrame:
        contact_stats = (
            df.distinct()
            .groupBy("contact")
            .agg(*(agg.alias(name) for name, agg in aggregates.items()))
        )
        # The broadcast is limited to one row per hot key.
        return df.distinct().join(F.broadcast(contact_stats), "contact")

    # Emails contain an @ and phone numbers contain only digits, so the two never collide.
    contact = F.explode(
        F.array(normalize_email("email"), normalize_phone("phone"))
    ).alias("contact")
    customer_contacts = customers.select("customer_id", contact).filter(
        not_null("contact")
    )
    shared_contacts = apply_per_key(
        customer_contacts, ["contact"], add_stats_by_window, add_stats_by_join
    ).filter(F.col("holders").between(2, max_holders))
    return shared_contacts.select("customer_id", "lowest")
