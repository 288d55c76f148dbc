"""Test that streaming results are correct regardless of micro-batch boundaries and restarts."""

import math
import os
import shutil
import time
from datetime import date, timedelta
from pathlib import Path

import pytest

from ledgerflow.layouts import (
    ACCOUNT_UPDATES_SCHEMA,
    ACCOUNTS,
    TARGET_NAME,
    TARGET_SCHEMA,
    TRANSACTIONS,
)
from ledgerflow.queries import streams_sql
from ledgerflow.session import SHUFFLE_PARTITIONS
from ledgerflow.sources.bank import BankTables
from ledgerflow.sources.journals import Journal
from ledgerflow.sources.namespace import Namespace
from ledgerflow.sources.staging import StagingArea
from ledgerflow.sources.tables import Table, TableNotFound
from ledgerflow.streaming import balances, ingest, transactions
from ledgerflow.streaming.sinks import MAX_STATE_PARTITIONS, for_each_batch
from tests.small_bank import FILES, RUN_TIMESTAMP, make_balance_row
from tests.support import assert_matches_sql, assert_rows, failing


@pytest.fixture
def progress(tmp_path):
    return str(tmp_path / "progress")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def delete_last_commit(progress):
    """Simulate a crash after the last micro-batch was written but before it was committed to the checkpoint."""
    commits_dir = Path(progress, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def backdate(path, days):
    os.utime(path, (time.time() - days * 86_400,) * 2)


@pytest.fixture
def deliver_in_parts(spark, awkward_bank, tmp_path, progress):
    """Return a helper that lands a table's files in reverse order, backdating each a month more than the previous one.

    The job runs after each file lands, and one micro-batch is replayed.
    """

    def run_incrementally(table_name, job):
        landing_dir = tmp_path / "arrived" / f"{table_name}.parquet"
        landing_dir.mkdir(parents=True)
        for i, part_file in enumerate(
            sorted(Path(awkward_bank, landing_dir.name).iterdir(), reverse=True)
        ):
            backdate(shutil.copy(part_file, landing_dir), days=30 * i)
            job(BankTables(spark, landing_dir.parent))
            if i == 1:
                delete_last_commit(progress)

    return run_incrementally


def test_deduplicates_across_restarts(
    spark, deliver_in_parts, awkward_bank, output, progress
):
    sink = Journal(spark, output)
    deliver_in_parts(
        "raw_transactions",
        lambda source: transactions.deduplicate_transactions(
            source.stream_raw(TRANSACTIONS), sink, progress
        ),
    )
    assert_matches_sql(sink.read(), streams_sql.DISTINCT_TRANSACTIONS, awkward_bank)


def test_deduplication_compares_values_not_bytes(
    spark, frame, either_size, tmp_path, output, progress
):
    def make_rows(signed_zero):
        return [
            ("T1", None, None, signed_zero, None, None),
            ("T2", "A1", "2024-03-05", math.nan, "", None),
        ]

    corrected_row = ("T2", "A1", "2024-03-05", math.nan, None, "")
    sink = Journal(spark, output)
    for rows in (make_rows(0.0), [*make_rows(-0.0), corrected_row]):
        frame(rows, TRANSACTIONS.schema).write.parquet(
            str(tmp_path / "raw_transactions.parquet"), mode="append"
        )
        transactions.deduplicate_transactions(
            BankTables(spark, tmp_path).stream_raw(TRANSACTIONS), sink, progress
        )
    assert_rows(sink.read(), [*make_rows(0.0), corrected_row])


def test_late_rows_are_aggregated_by_event_date(
    spark, deliver_in_parts, awkward_bank, output, progress
):
    sink = Table(spark, output)
    deliver_in_parts(
        "raw_transactions",
        lambda source: transactions.maintain_daily_totals(
            source.stream_raw(TRANSACTIONS), sink, progress
        ),
    )
    assert_matches_sql(sink.read(), streams_sql.DAILY_TOTALS, awkward_bank)


def test_transactions_are_enriched_with_owners_exactly_once(
    spark, deliver_in_parts, awkward_bank, output, progress
):
    accounts_df = BankTables(spark, awkward_bank).curated(ACCOUNTS)
    sink = Journal(spark, output)
    deliver_in_parts(
        "raw_transactions",
        lambda source: transactions.enrich_with_owners(
            source.stream_raw(TRANSACTIONS), accounts_df, sink, progress
        ),
    )
    assert_matches_sql(sink.read(), streams_sql.OWNED_TRANSACTIONS, awkward_bank)


def test_quality_monitor_counts_each_row_once(
    spark, deliver_in_parts, awkward_bank, output, progress
):
    sink = Table(spark, output)
    deliver_in_parts(
        "account_updates",
        lambda source: ingest.monitor_quality(
            source.stream_account_updates(), ACCOUNTS, "batch_date", sink, progress
        ),
    )
    assert_matches_sql(sink.read(), streams_sql.DELIVERY_QUALITY, awkward_bank)


def test_customer_totals_recover_from_failure_between_writes(
    spark, deliver_in_parts, awkward_bank, output, progress, monkeypatch
):
    initial_df = BankTables(spark, awkward_bank).raw(ACCOUNTS)
    totals = balances.CustomerTotals(Namespace(spark, output))
    accounts_log = totals.accounts

    def fail_then_resume(source):
        updates_df = source.stream_account_updates()
        if accounts_log.exists():
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="the job was stopped"
            ):
                patch.setattr(
                    accounts_log,
                    "append",
                    lambda df, label: Journal.append(accounts_log, failing(df), label),
                )
                totals.follow(updates_df, initial_df, progress)
        totals.follow(updates_df, initial_df, progress)

    deliver_in_parts("account_updates", fail_then_resume)
    assert_matches_sql(totals.read(), streams_sql.CURRENT_CUSTOMER_TOTALS, awkward_bank)


def test_owner_change_writes_only_affected_account_and_customers(
    spark, frame, tmp_path, output, progress
):
    initial_df = frame(
        [(f"A{i}", f"C{i}", 1.0, None, None) for i in range(5000)], ACCOUNTS.schema
    )
    updates_df = frame(
        [("A1", "C2", 5.0, None, None, date(2025, 1, 1))], ACCOUNT_UPDATES_SCHEMA
    )
    updates_df.write.parquet(str(tmp_path / "account_updates.parquet"))
    totals = balances.CustomerTotals(Namespace(spark, output))
    totals.follow(
        BankTables(spark, tmp_path).stream_account_updates(), initial_df, progress
    )
    assert (totals.accounts.read().count(), totals.totals.read().count()) == (
        5001,
        5002,
    )
    assert_rows(totals.read().filter("customer_id IN ('C1', 'C2')"), [("C2", 2, 6.0)])


def test_each_landed_file_is_ingested_once(spark, tmp_path, output, progress):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for i, filename in enumerate(("first.csv", "same again.csv")):
        (landing_dir / filename).write_text("\n".join(FILES["accounts"]))
        backdate(landing_dir / filename, days=30 * i)
        ingest.ingest_csv(spark, str(landing_dir), ACCOUNTS, output, progress)
        delete_last_commit(progress)
    assert_rows(
        spark.read.parquet(output).select("account_id"),
        [("A1",), ("A2",), ("A3",), ("A4",)] * 2,
    )


def test_staged_batches_are_merged_exactly_once_in_arrival_order(
    spark, frame, output, progress
):
    warehouse = Namespace(spark, output)
    staging = StagingArea(warehouse)

    def deliver_batch(day_offset, *rows):
        staging.deliver(
            frame([make_balance_row(*row) for row in rows], TARGET_SCHEMA),
            RUN_TIMESTAMP + timedelta(days=day_offset),
        )

    balances.merge_staged_batches(staging, progress)
    deliver_batch(3, ("C1", 3.0), ("C2", 3.0), ("C3", 3.0), (None, 3.0))
    balances.merge_staged_batches(staging, progress)
    delete_last_commit(progress)
    deliver_batch(2, ("C1", 2.0), ("C2", 2.0))
    deliver_batch(1, ("C1", 1.0))
    balances.merge_staged_batches(staging, progress)

    expected = [
        make_balance_row("C1", 1.0),
        make_balance_row("C2", 2.0),
        make_balance_row("C3", 3.0),
    ]
    assert_rows(warehouse.table(TARGET_NAME).read(), expected)
    assert_rows(
        warehouse.quarantine(TARGET_NAME).read().select("reason"), [("null_key",)]
    )


def test_batch_labels_are_unique_across_checkpoints(spark, awkward_bank, tmp_path):
    labels = set()
    stream_df = BankTables(spark, awkward_bank).stream_account_updates()
    for checkpoint_name in ("old", "new"):
        for_each_batch(
            stream_df,
            lambda _, label: labels.add(label),
            str(tmp_path / checkpoint_name),
        )
    assert len(labels) == 2


def test_state_partitions_are_capped_without_changing_session_conf(
    spark, bank, output, progress
):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set(SHUFFLE_PARTITIONS, 5000)
    transactions.maintain_daily_totals(
        BankTables(isolated_spark, bank).stream_raw(TRANSACTIONS),
        Table(isolated_spark, output),
        progress,
    )
    assert len(list(Path(progress).glob("state/0/[0-9]*"))) == MAX_STATE_PARTITIONS
    assert isolated_spark.conf.get(SHUFFLE_PARTITIONS) == "5000"


def test_stream_with_trigger_interval_stays_active(
    spark, awkward_bank, output, progress
):
    sink = Table(spark, output)
    stream_df = BankTables(spark, awkward_bank).stream_raw(TRANSACTIONS)
    query = transactions.maintain_daily_totals(
        stream_df, sink, progress, every="1 second"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_matches_sql(sink.read(), streams_sql.DAILY_TOTALS, awkward_bank)


def test_streaming_missing_table_raises(spark, tmp_path):
    with pytest.raises(TableNotFound):
        BankTables(spark, tmp_path).stream_raw(TRANSACTIONS)
