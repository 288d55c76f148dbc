"""Tests for batch job outputs and for table state after reruns, validation failures and interruptions."""

import logging
from dataclasses import replace
from datetime import timedelta

import pytest

from ledgerflow.layouts import (
    ACCOUNTS,
    BY_ACCOUNT,
    BY_CUSTOMER,
    TARGET_NAME,
    TARGET_SCHEMA,
    TEXT,
    TRANSACTIONS,
    fields,
)
from ledgerflow.operators.merge import AmbiguousMerge
from ledgerflow.operators.validation import ValidationFailed
from ledgerflow.plans import gold
from ledgerflow.plans.admission import stage_compatible_batches
from ledgerflow.plans.curation import (
    LoadOptions,
    delivery_path,
    load_layout,
    load_table,
    load_with_quarantine,
)
from ledgerflow.plans.daily import run_daily
from ledgerflow.plans.merging import (
    merge_batches,
    merge_into,
    merge_staging_table,
    validate_merge,
)
from ledgerflow.plans.nightly import STAGES, NightlyRun
from ledgerflow.plans.quality import inspect_table
from ledgerflow.queries import gold_sql
from ledgerflow.queries.gold import gold_balance_snapshot
from ledgerflow.sources.csv import read_csv
from ledgerflow.sources.namespace import Namespace
from ledgerflow.sources.tables import Table, TableNotFound
from ledgerflow.specs import Rule
from tests.small_bank import (
    ANA_NEWEST_ROW,
    ANA_OLDEST_ROW,
    BO_ROW,
    RUN_TIMESTAMP,
    STAGING_NAME,
    make_balance_row,
    deliver,
)
from tests.support import assert_matches_sql, assert_rows, failing


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    return deliver(tmp_path_factory.mktemp("delivery") / "raw")


@pytest.fixture(scope="module")
def curated(spark, raw, tmp_path_factory):
    namespace = Namespace(spark, tmp_path_factory.mktemp("curated"))
    load_layout(spark, raw, namespace.path)
    return namespace


@pytest.fixture
def area(spark, tmp_path):
    return Namespace(spark, tmp_path / "area")


@pytest.fixture
def night(spark, raw, tmp_path):
    namespaces = [
        Namespace(spark, tmp_path / name) for name in ("curated", "gold", "warehouse")
    ]
    return lambda run_timestamp=RUN_TIMESTAMP: NightlyRun(
        raw, *namespaces, run_timestamp
    )


def test_reload_overwrites_previous_load(spark, raw, area):
    load_layout(spark, raw, area.path)
    results = load_layout(spark, raw, area.path)
    assert {
        name: (result.rows_read, result.rows_written)
        for name, result in results.items()
    } == {
        "accounts": (5, 4),
        "customers": (3, 2),
        "loan_payments": (1, 1),
        "loans": (1, 1),
        "transactions": (0, 0),
    }
    assert area.table("accounts").read().count() == 4


@pytest.mark.parametrize(
    ("spec", "rows_read"),
    [(TRANSACTIONS, 0), (ACCOUNTS, 5)],
    ids=["empty", "all rejected"],
)
def test_load_reports_counts_when_no_rows_are_written(raw, area, spec, rows_read):
    spec = replace(spec, rules=[Rule("never", "account_id = 'none'")], unique=True)
    result = load_table(spec, delivery_path(raw, spec), area.table(spec.name))
    assert (result.rows_read, result.rows_written) == (rows_read, 0)


def test_failed_table_load_does_not_block_other_tables(spark, raw, area):
    with pytest.raises(Exception, match="'06/01/2023' does not fit the pattern"):
        load_layout(spark, raw, area.path, options=LoadOptions(strict_dates=True))
    assert [name for name in area.names() if area.table(name).exists()] == [
        "loan_payments",
        "transactions",
    ]


def test_load_exceeding_drop_threshold_leaves_table_unchanged(raw, area):
    table = area.table("accounts")
    options = LoadOptions(max_dropped_share=0.2)
    load_table(ACCOUNTS, delivery_path(raw, ACCOUNTS), table, options)
    with pytest.raises(ValidationFailed, match="would drop 3 of its 3 rows"):
        load_table(ACCOUNTS, f"{raw}/customers.csv", table, options)
    assert table.read().count() == 4


def test_rejected_rows_are_quarantined_with_raw_values(spark, raw, area):
    spec = replace(ACCOUNTS, rules=[Rule("bad_date", "opened_date IS NOT NULL")])
    load_with_quarantine(
        read_csv(spark, delivery_path(raw, spec), spec.schema), spec, area
    )
    rejected = (
        area.quarantine("accounts")
        .read()
        .select("account_id", "opened_date", "outcome")
    )
    assert_rows(
        rejected,
        [("A3", "06/01/2023", "bad_date"), ("A5", "2024-01-01", "missing_required")],
    )
    assert_rows(
        area.table("accounts").read().select("account_id"), [("A1",), ("A2",), ("A4",)]
    )


def test_quality_report_logs_schema_and_sample_rows(curated, caplog):
    with caplog.at_level(logging.INFO, "ledgerflow"):
        assert_rows(inspect_table(curated.table("accounts")), [(4, 0, 0, 0, 0, 0, 1)])
    assert "opened_date: date" in caplog.text and "account_id='A1'" in caplog.text


def test_gold_tables_do_not_overwrite_each_other(curated, area):
    gold.build_balance_snapshot(curated, area, RUN_TIMESTAMP)
    gold.build_account_totals(curated, area)
    totals = [("A1", 70.0), ("A2", 70.0), ("A3", 5.0)]
    snapshot = (
        area.table(gold.BALANCE_SNAPSHOT)
        .read()
        .select("account_id", "total_balance", "last_updated")
    )
    assert_rows(snapshot, [(*row, RUN_TIMESTAMP) for row in totals])
    assert_rows(
        area.table(gold.ACCOUNT_TOTALS).read().select("account_id", "total_balance"),
        totals,
    )


def test_snapshot_matches_reference_sql_with_single_load_timestamp(
    spark, awkward_bank, either_size
):
    snapshot = gold_balance_snapshot(spark, awkward_bank)
    assert_matches_sql(
        snapshot.drop("last_updated"), gold_sql.SNAPSHOT_WITHOUT_LOAD_TIME, awkward_bank
    )
    assert_rows(
        snapshot.select("last_updated").distinct().selectExpr("last_updated IS NULL"),
        [(False,)],
    )


def test_daily_load_upserts_idempotently(frame, curated, area):
    unchanged = [make_balance_row("C7", 1.0), make_balance_row(None, 2.0)]
    area.table(TARGET_NAME).replace(
        frame(
            [*unchanged, make_balance_row("C1", 0.0), make_balance_row("C1", 1.0)],
            TARGET_SCHEMA,
        )
    )
    for _ in range(2):
        assert_rows(
            run_daily(curated, area, RUN_TIMESTAMP),
            [*unchanged, ANA_NEWEST_ROW, ANA_NEWEST_ROW, BO_ROW],
        )
    assert_rows(area.table(STAGING_NAME).read(), [ANA_NEWEST_ROW, BO_ROW])


def test_daily_load_by_account_creates_target_with_all_accounts(curated, area):
    assert_rows(
        run_daily(curated, area, RUN_TIMESTAMP, keys=BY_ACCOUNT),
        [ANA_NEWEST_ROW, ANA_OLDEST_ROW, BO_ROW],
    )


@pytest.mark.parametrize(
    ("target", "complaint"),
    [
        ([], "1 staged keys are not in the target"),
        ([make_balance_row("C1", 2.0)], r"total_account_balance \(1 rows\)"),
    ],
)
def test_merge_validation_reports_missing_keys_and_stale_values(
    frame, target, complaint
):
    with pytest.raises(ValidationFailed, match=complaint):
        validate_merge(
            frame([make_balance_row("C1", 1.0)], TARGET_SCHEMA),
            frame(target, TARGET_SCHEMA),
        )


def test_rejected_merge_leaves_target_unchanged(frame, area):
    area.table(TARGET_NAME).replace(frame([ANA_OLDEST_ROW], TARGET_SCHEMA))
    with pytest.raises(TableNotFound):
        merge_staging_table(area, TARGET_NAME, STAGING_NAME)
    area.table(STAGING_NAME).replace(
        frame([ANA_OLDEST_ROW, ANA_NEWEST_ROW, BO_ROW], TARGET_SCHEMA)
    )
    with pytest.raises(AmbiguousMerge, match="C1"):
        merge_staging_table(area, TARGET_NAME, STAGING_NAME)
    assert_rows(area.table(TARGET_NAME).read(), [ANA_OLDEST_ROW])


def test_merge_is_not_committed_when_validation_fails(frame, area):
    target = area.table(TARGET_NAME)
    target.replace(frame([BO_ROW], TARGET_SCHEMA))
    with pytest.raises(ValidationFailed, match="1 staged rows have no key"):
        merge_into(
            target,
            frame([ANA_NEWEST_ROW, make_balance_row(None, 1.0)], TARGET_SCHEMA),
            BY_CUSTOMER,
            validate=True,
        )
    assert_rows(target.read(), [BO_ROW])


def test_merge_replay_is_idempotent_after_inserting_duplicates(frame, area):
    for _ in range(2):
        assert_rows(
            merge_into(
                area.table(TARGET_NAME),
                frame([BO_ROW, BO_ROW], TARGET_SCHEMA),
                BY_CUSTOMER,
                "run",
            ),
            [BO_ROW, BO_ROW],
        )


def test_backlog_replay_quarantines_rejected_rows_once(frame, area):
    rows = [ANA_OLDEST_ROW, ANA_NEWEST_ROW, BO_ROW, BO_ROW, make_balance_row(None, 1.0)]
    backlog = frame(
        [(*row, "day 1") for row in rows], fields(*TARGET_SCHEMA, batch=TEXT)
    )
    for _ in range(2):
        assert_rows(
            merge_batches(area, TARGET_NAME, backlog, BY_CUSTOMER, ["batch"], "run"),
            [BO_ROW],
        )
    rejected = area.quarantine(TARGET_NAME).read().select("account_id", "reason")
    assert_rows(
        rejected,
        [("A1", "conflicting_rows"), ("A2", "conflicting_rows"), (None, "null_key")],
    )


def test_only_schema_compatible_batches_are_staged(frame, area, caplog):
    area.table(TARGET_NAME).create_if_absent(TARGET_SCHEMA)
    batch = frame([BO_ROW], TARGET_SCHEMA)
    candidates = {
        "sorted": batch.select(*sorted(batch.columns)),
        "short": batch.drop("dob"),
    }
    expected = [("sorted", 0, 0, 0, True, 1), ("short", 1, 0, 0, False, 0)]
    assert_rows(stage_compatible_batches(area, TARGET_NAME, candidates), expected)
    assert_rows(area.table(f"{TARGET_NAME}_sorted").read(), [BO_ROW])
    assert "missing columns: dob" in caplog.text


def test_nightly_run_can_resume_after_each_stage(night):
    for stage in STAGES:
        assert night().run(until=stage) == [stage]
    assert night().run() == []
    assert_rows(night().output("target"), [ANA_NEWEST_ROW, BO_ROW])
    assert night(RUN_TIMESTAMP + timedelta(days=1)).finished() == []


def test_nightly_retry_skips_completed_stages_after_target_write_failure(
    night, monkeypatch
):
    original_replace = Table.replace

    def fail_on_target(table, df, label, **options):
        return original_replace(
            table,
            failing(df) if table.path.endswith(TARGET_NAME) else df,
            label,
            **options,
        )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="the job was stopped"
    ):
        patch.setattr(Table, "replace", fail_on_target)
        night().run()
    assert night().run() == ["target"]
    assert_rows(night().output("target"), [ANA_NEWEST_ROW, BO_ROW])
