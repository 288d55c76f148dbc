"""Tests for merging tables referenced by name in the session catalog."""

import math
import uuid

import pytest

from ledgerflow.cli import main
from ledgerflow.layouts import BY_CUSTOMER, TARGET_SCHEMA
from ledgerflow.operators.merge import classify_sequential_changes, upsert
from ledgerflow.operators.schemas import SchemaMismatch
from ledgerflow.plans.merge_log import merge_in_order
from ledgerflow.sources.catalog import Catalog, CatalogTable
from ledgerflow.sources.tables import TableNotFound
from tests.small_bank import ANA_NEWEST_ROW, ANA_OLDEST_ROW, BO_ROW, make_balance_row
from tests.support import (
    assert_rows,
    failing,
    get_physical_plan,
    recorded_plans,
    session_settings,
)


@pytest.fixture
def create(spark, frame, tmp_path):
    """Provide a factory that saves rows as a plain Spark table in a new database and returns its qualified name."""
    database = f"test_{uuid.uuid4().hex}"
    Catalog(spark).create_database(database, str(tmp_path / "the database"))

    def create_table(name, rows):
        frame(rows, TARGET_SCHEMA).write.saveAsTable(f"{database}.{name}", "parquet")
        return f"{database}.{name}"

    return create_table


def test_cli_merges_and_validates_catalog_tables(spark, create):
    target = create("target", [ANA_OLDEST_ROW])
    staging = create("staging", [ANA_NEWEST_ROW, BO_ROW])
    table_args = ["--catalog", "--target", target, "--staging", staging]
    assert [
        main([command, *table_args], spark)
        for command in ("validate", "merge", "validate")
    ] == [1, 0, 0]
    assert_rows(spark.sql(f"SELECT * FROM {target}"), [ANA_NEWEST_ROW, BO_ROW])


def test_bucketed_target_keeps_bucketing_and_avoids_shuffle(spark, create):
    staging = create("staging", [ANA_NEWEST_ROW, BO_ROW])
    target = Catalog(spark).table(f"{staging}_target", buckets=(8, BY_CUSTOMER))
    target.replace(spark.table(staging))
    Catalog(spark).table(target.name).replace(
        target.read().filter("customer_id = 'C2'")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged_df = upsert(target.read(), spark.table(staging), BY_CUSTOMER)
        assert (
            "Bucketed: true" in get_physical_plan(merged_df)
            and get_physical_plan(merged_df).count("Exchange") == 1
        )
        assert_rows(merged_df, [ANA_NEWEST_ROW, BO_ROW])


def test_merge_retry_after_failure_matches_uninterrupted_run(
    spark, create, monkeypatch
):
    target = create("target", [ANA_OLDEST_ROW, ANA_NEWEST_ROW])
    first = create(
        "first", [ANA_NEWEST_ROW, BO_ROW, BO_ROW, *[make_balance_row(None, 1.0)] * 2]
    )
    second = create(
        "second", [ANA_OLDEST_ROW, ANA_NEWEST_ROW, make_balance_row("C2", 9.0)]
    )
    catalog = Catalog(spark)
    original_replace = CatalogTable.replace
    transforms = iter([lambda rows: rows, failing])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="the job was stopped"
    ):
        patch.setattr(
            CatalogTable,
            "replace",
            lambda self, rows, *args, **kwargs: original_replace(
                self, next(transforms)(rows), *args, **kwargs
            ),
        )
        merge_in_order(catalog, target, [first, second])
    assert_rows(
        merge_in_order(catalog, target, [first, second]),
        [(first, 1, 1, 1, 1, 3), (second, 2, 0, 1, 0, 3)],
    )
    assert_rows(
        spark.table(target),
        [ANA_NEWEST_ROW, ANA_NEWEST_ROW, make_balance_row("C2", 9.0)],
    )
    assert_rows(
        catalog.quarantine(target).read().groupBy("staging_table").count(),
        [(first, 2), (second, 2)],
    )


def test_each_additional_merge_scans_target_twice(spark, create, as_if_large):
    staging_tables = [
        create(f"batch_{i}", [ANA_NEWEST_ROW, make_balance_row("C3", float(i))])
        for i in range(2)
    ]

    def count_target_scans(batches):
        target = create(
            f"target_{len(batches)}", [ANA_OLDEST_ROW, ANA_NEWEST_ROW, BO_ROW]
        )
        with recorded_plans(spark) as plans:
            merge_in_order(Catalog(spark), target, batches)
        return sum(
            plan.count(f"FileScan parquet spark_catalog.{target}") for plan in plans
        )

    assert count_target_scans([]) == 0
    assert (
        count_target_scans(staging_tables) - count_target_scans(staging_tables[:1]) == 2
    )


def test_sequential_merges_preserve_duplicate_and_null_target_keys(
    spark, create, either_size
):
    null_key_rows = [make_balance_row(None, 0.0)] * 40
    target = create(
        "target",
        [
            *null_key_rows,
            *[make_balance_row("C1", 1.0)] * 50,
            make_balance_row("C1", 2.0),
            BO_ROW,
            BO_ROW,
        ],
    )
    batches = {
        create(
            "first",
            [
                make_balance_row("C1", 2.0),
                make_balance_row("", math.nan),
                make_balance_row(None, 0.0),
            ],
        ): (1, 1, 50, 1, 94),
        create("empty", []): (0, 0, 0, 0, 94),
        create(
            "third",
            [
                make_balance_row("", math.nan),
                make_balance_row("C2", None),
                make_balance_row("c1", 3.0),
            ],
        ): (0, 1, 2, 1, 95),
        create(
            "fourth",
            [
                make_balance_row("C1", 4.0),
                make_balance_row("c1", 5.0),
                make_balance_row("c1", 6.0),
            ],
        ): (2, 0, 51, 0, 95),
    }
    assert_rows(
        merge_in_order(Catalog(spark), target, list(batches)),
        [(name, *metrics) for name, metrics in batches.items()],
    )
    updated_rows = [make_balance_row("C1", 4.0)] * 51 + [
        make_balance_row("C2", None)
    ] * 2
    assert_rows(
        spark.table(target),
        [
            *null_key_rows,
            *updated_rows,
            make_balance_row("", math.nan),
            make_balance_row("c1", 3.0),
        ],
    )


def test_recurring_key_is_compared_with_last_accepted_row(spark, create):
    target = create(
        "target",
        [
            make_balance_row("C1", 1.0),
            make_balance_row("C1", None),
            make_balance_row("C2", 0.0),
        ],
    )
    null_balance_row = make_balance_row("C1", None)
    conflicting_rows = [make_balance_row("C1", 7.0), make_balance_row("C1", 8.0)]
    batches = {
        create("first", [null_balance_row, make_balance_row("C2", -0.0)]): (
            0,
            0,
            1,
            2,
            3,
        ),
        create(
            "second",
            [
                *conflicting_rows,
                make_balance_row("C2", 0.0),
                make_balance_row("C3", 1.0),
            ],
        ): (2, 1, 0, 1, 4),
        create(
            "third", [null_balance_row, null_balance_row, make_balance_row("C3", None)]
        ): (0, 0, 1, 2, 4),
        create("fourth", [make_balance_row("C1", 1.0)]): (0, 0, 2, 0, 4),
    }
    assert_rows(
        merge_in_order(Catalog(spark), target, list(batches)),
        [(name, *metrics) for name, metrics in batches.items()],
    )


def test_partition_count_scales_with_batch_count(spark):
    df = spark.range(1_000_000).selectExpr("id", "id AS value")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "10"}):
        for num_batches, num_partitions in ((2, 30), (5, 60)):
            assert f", {num_partitions}), REPARTITION_BY_NUM" in get_physical_plan(
                classify_sequential_changes(df, [df] * num_batches, ["id"])
            )


def test_every_merge_uses_bucketed_scan_of_target(spark, create):
    staging_tables = [
        create("first", [ANA_NEWEST_ROW, BO_ROW]),
        create("second", [ANA_OLDEST_ROW, BO_ROW]),
    ]
    target = Catalog(spark).table(
        f"{staging_tables[0]}_target", buckets=(2, BY_CUSTOMER)
    )
    target.replace(spark.table(create("seed", [ANA_OLDEST_ROW])))
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), recorded_plans(spark) as plans:
        merge_log = merge_in_order(Catalog(spark), target.name, staging_tables)
    join_plans = [
        plan
        for plan in plans
        if "LeftOuter" in plan
        and f"FileScan parquet spark_catalog.{target.name}" in plan
    ]
    assert len(join_plans) == 2 and all("Bucketed: true" in plan for plan in join_plans)
    assert_rows(
        merge_log,
        [(staging_tables[0], 0, 1, 1, 0, 2), (staging_tables[1], 0, 0, 1, 1, 2)],
    )


def test_every_merge_salts_hot_target_key(spark, create, as_if_large):
    target = create("target", [ANA_OLDEST_ROW] * 50)
    staging_tables = [create("first", [BO_ROW]), create("second", [ANA_NEWEST_ROW])]
    with recorded_plans(spark) as plans:
        merge_in_order(Catalog(spark), target, staging_tables)
    join_plans = [
        plan
        for plan in plans
        if "Join" in plan and f"FileScan parquet spark_catalog.{target}" in plan
    ]
    assert len(join_plans) == 4 and all("_salt" in plan for plan in join_plans)


def test_missing_table_and_schema_mismatch_errors_include_table_name(spark, create):
    target = create("target", [BO_ROW])
    with pytest.raises(TableNotFound, match=f"{target}_other"):
        merge_in_order(Catalog(spark), target, [f"{target}_other"])
    spark.table(target).drop("dob").write.saveAsTable(f"{target}_other")
    with pytest.raises(
        SchemaMismatch,
        match=f"{target}_other does not fit the table; missing columns: dob",
    ):
        merge_in_order(Catalog(spark), target, [f"{target}_other"])
