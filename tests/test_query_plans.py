"""Tests for the physical plan properties that determine job cost on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerflow.analytics.balances import account_totals, balance_snapshot
from ledgerflow.layouts import ACCOUNTS, BY_CUSTOMER, CUSTOMERS
from ledgerflow.operators.joins import prefilter_by_keys, pair
from ledgerflow.operators.merge import upsert
from ledgerflow.operators.skew import SMALL_INPUT_BYTES, find_hot_keys
from ledgerflow.queries import cleaning, gold, quality, reports
from ledgerflow.sources.bank import BankTables
from ledgerflow.sources.scratch import materialize
from tests.support import get_physical_plan, session_settings


@pytest.fixture
def too_large_to_broadcast(spark):
    with session_settings(
        spark, {SMALL_INPUT_BYTES: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


def count_scans_and_shuffles(df):
    plan = get_physical_plan(df)
    assert not re.search("Cartesian|NestedLoop|Python|Broadcast", plan)
    return plan.count("FileScan"), plan.count("Exchange")


@pytest.mark.parametrize("build", [account_totals, balance_snapshot])
def test_gold_table_scans_and_shuffles_each_input_once(
    spark, bank, too_large_to_broadcast, build
):
    tables = BankTables(spark, bank)
    assert count_scans_and_shuffles(
        build(tables.curated(ACCOUNTS), tables.curated(CUSTOMERS))
    ) == (2, 2)


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (cleaning.dedupe_primary_key, 1),
        (quality.null_profile, 1),
        (quality.curation_audit, 5),
        (quality.duplicate_key_report, 5),
        (reports.account_monthly_statement, 1),
        (reports.account_running_total, 1),
        (reports.account_average_balance, 2),
        (reports.repeated_charges, 1),
        (reports.transaction_velocity, 1),
        (reports.loan_repayment_status, 2),
    ],
)
def test_report_scans_and_shuffles_each_table_once(
    spark, bank, too_large_to_broadcast, query, tables
):
    assert count_scans_and_shuffles(query(spark, bank)) == (tables, tables)


def test_small_batch_upsert_does_not_shuffle_target(spark, bank):
    target = BankTables(spark, bank).target()
    batch = materialize(target.dropDuplicates(list(BY_CUSTOMER)), "batch")
    plan = get_physical_plan(upsert(target, batch, BY_CUSTOMER))
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning.*\n\W*(\w+\(keys=\[\w+)", plan
    )
    assert shuffle_inputs == ["HashAggregate(keys=[customer_id"] * plan.count(
        "Exchange hashpartitioning"
    )


@pytest.mark.parametrize(
    ("build", "expected"), [(account_totals, (3, 3)), (balance_snapshot, (5, 4))]
)
def test_hot_customer_key_adds_one_accounts_scan(
    spark, bank, spread_over_tasks, build, expected
):
    tables = BankTables(spark, bank)
    accounts = tables.curated(ACCOUNTS)
    skewed = materialize(
        accounts.union(accounts.withColumn("customer_id", F.lit("C1"))), "skewed"
    )
    plan = get_physical_plan(build(skewed, tables.curated(CUSTOMERS)))
    # Two of the snapshot's scans read only the hot customer's accounts, which are materialized in an extra pass.
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == expected


def test_hot_key_detection_is_deterministic(spark, spread_over_tasks):
    borderline = spark.range(8000).selectExpr("id % 20 AS key")
    results = [find_hot_keys(borderline, ["key"]).hashes.values() for _ in range(3)]
    assert (
        len({frozenset(key for keys in hashes for key in keys) for hashes in results})
        == 1
        and results[0]
    )


def test_prefiltering_large_table_by_batch_keys_avoids_shuffle(spark):
    owners = materialize(
        spark.range(100_000).selectExpr("id AS account", "xxhash64(id) AS owner"),
        "owners",
    )
    batch = spark.range(3).toDF("account")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        filtered = prefilter_by_keys(owners, batch, ["account"])
        assert filtered.count() == 3 and "hashpartitioning" not in get_physical_plan(
            pair(batch, filtered, ["account"], "left")
        )


def test_not_null_filters_and_projections_are_pushed_down(spark, bank):
    plan = get_physical_plan(gold.sum_by_customer(spark, bank))
    assert (
        "PushedFilters: [IsNotNull(account_id), IsNotNull(customer_id), IsNotNull(balance)]"
        in plan
    )
    assert (
        "ReadSchema: struct<account_id:string,customer_id:string,balance:double>"
        in plan
    )


def test_top_customers_ranking_uses_partial_window_group_limit(spark, bank):
    assert re.search(
        "WindowGroupLimit .*, 100, Partial",
        get_physical_plan(reports.top_customers_by_balance(spark, bank)),
    )
