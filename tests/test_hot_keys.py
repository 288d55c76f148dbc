"""Tests that skew-safe operators match their plain Spark equivalents and spread hot keys across tasks."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerflow.operators.dedupe import flag_first_per_key, deduplicate_by_key
from ledgerflow.operators.joins import lookup, pair
from ledgerflow.operators.ordered import with_previous_row, with_running_sum
from ledgerflow.operators.profiling import duplicate_keys
from ledgerflow.operators.skew import find_hot_keys, replicate_rows
from ledgerflow.operators.totals import join_with_group_total, with_group_total
from ledgerflow.session import SHUFFLE_PARTITIONS
from tests.support import (
    assert_rows,
    largest_task_share,
    get_physical_plan,
    session_settings,
)

KEY = ["key"]


@pytest.fixture
def left(frame):
    rng = random.Random(1)
    keys = (
        ["both"] * 60
        + ["left"] * 50
        + [None] * 40
        + ["right", "few", "few", "lone", ""]
    )
    rng.shuffle(keys)
    return frame(
        [(key, rng.choice([None, 1.0, 2.5, -4.0])) for key in keys],
        "key string, value double",
    )


@pytest.fixture
def right(frame):
    keys = (
        ["both"] * 30
        + ["right"] * 40
        + [None] * 30
        + ["unwanted"] * 30
        + ["left", "few", "few", ""]
    )
    return frame([(key, i % 7) for i, key in enumerate(keys)], "key string, other int")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key 0 accounts for half of the rows in every input partition."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    return spark.range(8000, numPartitions=16).select(
        key.alias("key"), "id", F.lit(1.0).alias("value")
    )


def test_only_frequent_keys_are_hot(skewed, spread_over_tasks):
    assert_rows(
        skewed.filter(find_hot_keys(skewed, KEY).holds_row()).select("key").distinct(),
        [(0,)],
    )


def test_salt_is_independent_of_row_order_within_partition(skewed, spread_over_tasks):
    hot_keys = find_hot_keys(skewed, KEY)
    assert_rows(
        hot_keys.scatter(skewed.sortWithinPartitions(F.desc("id")), "salt"),
        hot_keys.scatter(skewed, "salt"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(left, right, either_size, how):
    lookup_df = right.filter("key != 'left'").distinct()
    assert_rows(lookup(left, lookup_df, KEY, how), left.join(lookup_df, KEY, how))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_pair_matches_plain_join(left, right, either_size, how):
    assert_rows(pair(left, right, KEY, how), left.join(right, KEY, how))


def test_hot_keys_match_across_integer_types(spark, skewed, spread_over_tasks):
    lookup_df = spark.range(2).select(F.col("id").cast("int").alias("key"))
    assert lookup(skewed, lookup_df, KEY, "inner").count() == 4001


@pytest.mark.parametrize("join", [lookup, pair])
def test_skew_safe_joins_reject_full_outer_join(left, right, join):
    with pytest.raises(ValueError, match="cannot be a full join"):
        join(left, right, KEY, "full")


@pytest.mark.parametrize("limit", ["100b", "-1"])
def test_lookup_respects_broadcast_threshold(spark, left, right, limit):
    assert "Broadcast" in get_physical_plan(lookup(left, right, KEY))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert "Broadcast" not in get_physical_plan(lookup(left, right, KEY))


def test_group_total_is_computed_before_join(left, right, either_size):
    totals = left.groupBy("key").agg(F.sum("value").alias("total"))
    assert_rows(
        join_with_group_total(left, right, KEY, "value", "total"),
        left.join(right, KEY).join(totals, KEY),
    )
    assert_rows(
        with_group_total(left, KEY, "value", "total"), left.join(totals, KEY, "left")
    )


def test_first_row_per_key_is_kept_intact_and_flagged_once(frame, either_size):
    df = frame(
        [("a", 2, "x")] * 30 + [("a", 1, "y")] * 30 + [(None, None, "z")] * 2,
        "key string, n int, s string",
    )
    expected = [("a", 1, "y"), (None, None, "z")]
    assert_rows(deduplicate_by_key(df, KEY), expected)
    assert_rows(
        deduplicate_by_key(df, KEY, ["s"], {"rows": F.count("*")}),
        [("a", 2, "x", 60), (None, None, "z", 2)],
    )
    flagged = flag_first_per_key(df, KEY, "first")
    assert_rows(flagged.drop("first"), df)
    assert_rows(flagged.filter("first").drop("first"), expected)


def test_replicate_rows_produces_exact_copy_counts(frame, either_size):
    replicated = replicate_rows(
        frame([("a", 1), ("b", 12), ("c", 50)], "key string, times long"), "times", 63
    )
    assert_rows(replicated, [("a",)] + [("b",)] * 12 + [("c",)] * 50)


@pytest.fixture
def events(frame):
    rng = random.Random(2)
    timestamps = [
        None,
        *(
            datetime(2024, 11, 3, 5) + timedelta(seconds=step * 97.000123)
            for step in range(80)
        ),
    ]
    keys = ["busy"] * 5 + [None] * 2 + [f"quiet {i}" for i in range(5)]
    rows = [
        (rng.choice(keys), rng.choice(timestamps), rng.choice([None, 1.0, -2.5]))
        for _ in range(400)
    ]
    return frame(
        rows + [("busy", timestamps[1], 3.0)] * 100,
        "key string, at timestamp, value double",
    )


def test_running_sum_matches_window_sum_with_ties_and_nulls(events, either_size):
    expected = events.withColumn(
        "sum", F.sum("value").over(Window.partitionBy("key").orderBy("at"))
    )
    assert_rows(with_running_sum(events, KEY, ["at"], "value", "sum"), expected)


def test_previous_row_matches_window_lag(events, either_size):
    deduped = events.select("key", "at").distinct()
    expected = deduped.withColumn(
        "previous", F.lag(F.struct("at")).over(Window.partitionBy("key").orderBy("at"))
    )
    assert_rows(with_previous_row(deduped, KEY, ["at"], "previous"), expected)


SKEW_SAFE_OPERATIONS = {
    "lookup": lambda df, keys: lookup(df, keys, KEY, "inner"),
    "pairing with the hot key on the right": lambda df, keys: pair(
        keys, df, KEY, "left"
    ),
    "pairing with a total": lambda df, keys: join_with_group_total(
        df, keys, KEY, "value", "sum"
    ).filter("sum > 0"),
    "running sum": lambda df, _: with_running_sum(
        df, KEY, ["id"], "value", "sum"
    ).filter("sum > 0"),
    "running sum of ties": lambda df, _: with_running_sum(
        df, KEY, ["value"], "id", "sum"
    ).filter("sum > 0"),
    "previous row": lambda df, _: with_previous_row(df, KEY, ["id"], "before").filter(
        "NOT before.id <=> -1"
    ),
    "first row": lambda df, _: flag_first_per_key(df, KEY, "first").filter(
        "first OR key = 0"
    ),
}


def test_plain_join_sends_hot_key_to_one_task(spark, skewed, spread_over_tasks):
    assert largest_task_share(skewed.join(spark.range(8000).toDF("key"), KEY)) > 0.5


@pytest.mark.parametrize("name", SKEW_SAFE_OPERATIONS)
def test_skew_safe_operations_spread_hot_key_across_tasks(
    spark, skewed, spread_over_tasks, name
):
    assert (
        largest_task_share(
            SKEW_SAFE_OPERATIONS[name](skewed, spark.range(8000).toDF("key"))
        )
        < 0.3
    )


@pytest.mark.parametrize(
    "layout", ["one partition", "partitioned by id", "identical rows"]
)
def test_hot_key_is_split_regardless_of_input_layout(
    spark, skewed, spread_over_tasks, layout
):
    df = {
        "one partition": skewed.repartition(8, "key"),
        "partitioned by id": skewed.repartition(64, "id"),
        "identical rows": skewed.drop("id"),
    }[layout]
    assert (
        largest_task_share(lookup(df, spark.range(8000).toDF("key"), KEY, "inner"))
        < 0.3
    )


@pytest.mark.parametrize("hot_rows", [0, 5000])
@pytest.mark.parametrize("size", [20_000, 80_000])
def test_task_size_stays_bounded_as_key_cardinality_grows(
    spark, spread_over_tasks, size, hot_rows
):
    duplicates = spark.range(size).selectExpr(
        "id DIV 2 AS key", "id % 4 = 3 AS corrected"
    )
    df = duplicates.union(spark.range(hot_rows).selectExpr("-1", "false"))
    expected = [(key, 2, 1 + key % 2) for key in range(size // 2)] + [
        (-1, hot_rows, 1)
    ] * bool(hot_rows)
    with session_settings(spark, {SHUFFLE_PARTITIONS: "2"}):
        report = duplicate_keys(df, "key")
        assert_rows(report, expected)
        assert largest_task_share(report) * size < 3500


def test_aqe_does_not_over_coalesce_highly_compressible_partitions(
    spark, spread_over_tasks
):
    cores = spark.sparkContext.defaultParallelism
    row_count = 10_000 * cores
    coalesce_conf = {
        SHUFFLE_PARTITIONS: str(8 * cores),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    with session_settings(spark, coalesce_conf):
        report = duplicate_keys(
            spark.range(row_count).selectExpr("id DIV 2 AS key"), "key"
        )
        assert largest_task_share(report) * row_count < 3500
