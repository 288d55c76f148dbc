"""End-to-end CLI tests, from source files to the validated target table."""

from pathlib import Path

import pytest

from ledgerflow.cli import main
from ledgerflow.layouts import TARGET_NAME, TARGET_SCHEMA
from ledgerflow.queries import streams_sql
from ledgerflow.sources.tables import Table
from tests.small_bank import (
    ANA_NEWEST_ROW,
    ANA_OLDEST_ROW,
    BO_ROW,
    FILES,
    RUN_TIMESTAMP,
    STAGING_NAME,
    make_balance_row,
    deliver,
)
from tests.support import assert_matches_sql, assert_rows


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path``, checks the exit status and returns stdout."""
    deliver(tmp_path / "raw")

    def run_command(command, *extra_args, status=0):
        assert (
            main(
                [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
                + list(extra_args),
                spark,
            )
            == status
        )
        return capsys.readouterr().out.strip()

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    return lambda path=f"warehouse/{TARGET_NAME}": Table(spark, tmp_path / path).read()


def test_pipeline_steps_load_raw_files_into_target(spark, run, stored, tmp_path):
    run("curate --raw @raw --curated @curated")
    assert "total_rows" in run("quality @curated/accounts")
    run("gold --curated @curated --gold @gold")
    assert spark.read.parquet(f"{tmp_path}/gold/account_totals").count() == 3
    run(
        f"daily --curated @curated --warehouse @warehouse --at {RUN_TIMESTAMP.isoformat()}"
    )
    assert_rows(stored(), [ANA_NEWEST_ROW, BO_ROW])
    assert "75.0" in run(
        "sql --folder @warehouse",
        f"SELECT sum(total_account_balance) FROM {STAGING_NAME}",
    )
    run(
        f"diff @warehouse/_versions/{TARGET_NAME}/v00000001 @warehouse/{TARGET_NAME} --output @changes"
    )
    assert_rows(stored("changes"), [("C1", "added", 0, 1), ("C2", "added", 0, 1)])


def test_incremental_load_creates_table_then_upserts(run, stored, tmp_path):
    load_command = (
        "curate --incremental --tables loan_payments --raw @raw --curated @curated"
    )
    run(load_command)
    update_lines = [
        "header",
        "P1,L1,2024-02-15,85.0,completed",
        "P2,L1,,1.0,",
        "P3,L1,,2.0,",
        "P3,L1,,3.0,",
    ]
    (tmp_path / "raw" / "loan_payments.csv").write_text("\n".join(update_lines))
    run(load_command)
    run(load_command)
    assert_rows(
        stored("curated/loan_payments").select("payment_id", "amount"),
        [("P1", 85.0), ("P2", 1.0)],
    )
    assert "5.0" in run(
        "sql --folder @curated", "SELECT sum(amount) FROM loan_payments_quarantine"
    )


def test_partial_nightly_run_resumes_by_run_timestamp(run, stored):
    nightly_command = f"nightly --raw @raw --curated @curated --gold @gold --warehouse @warehouse --at {RUN_TIMESTAMP.isoformat()}"
    run(f"{nightly_command} --until gold")
    run(nightly_command)
    assert_rows(stored(), [ANA_NEWEST_ROW, BO_ROW])
    assert run("superseded @gold/account_totals") == ""


@pytest.mark.parametrize(
    "merge",
    [f"merge --staging {STAGING_NAME}", "catch-up", "merge-arrivals --progress @seen"],
)
def test_validation_passes_only_after_merge(frame, run, stored, tmp_path, merge):
    frame([ANA_OLDEST_ROW, ANA_NEWEST_ROW], TARGET_SCHEMA).write.parquet(
        str(tmp_path / "batch")
    )
    run("create-target --warehouse @warehouse")
    assert (
        run(f"stage @batch --warehouse @warehouse --at {RUN_TIMESTAMP.isoformat()}")
        == STAGING_NAME
    )
    validate_command = (
        f"validate --warehouse @warehouse --staging {STAGING_NAME} --grain account"
    )
    run(validate_command, status=1)
    run(f"{merge} --warehouse @warehouse --grain account")
    run(validate_command)
    run(
        f"merge --warehouse @warehouse --staging {STAGING_NAME} --grain customer",
        status=1,
    )
    assert_rows(stored(), [ANA_OLDEST_ROW, ANA_NEWEST_ROW])


def test_new_customer_with_two_accounts_is_reported_missing_until_merged(
    frame, run, stored, tmp_path
):
    frame([ANA_OLDEST_ROW, ANA_NEWEST_ROW], TARGET_SCHEMA).write.parquet(
        str(tmp_path / "batch")
    )
    run("create-target --warehouse @warehouse")
    run(f"stage @batch --warehouse @warehouse --at {RUN_TIMESTAMP.isoformat()}")
    table_args = f"--warehouse @warehouse --staging {STAGING_NAME}"
    findings_dir = f"warehouse/{TARGET_NAME}_findings"
    run(f"validate {table_args}", status=1)
    assert_rows(stored(f"{findings_dir}/{STAGING_NAME}"), [("C1", "missing", 2, 0)])
    run(f"merge {table_args}")
    run(f"validate {table_args}")
    assert_rows(stored(f"{findings_dir}/{STAGING_NAME}"), [])


def test_catch_up_rerun_quarantines_only_new_batch(frame, run, stored, tmp_path):
    frame([make_balance_row(None, 1.0)] * 2, TARGET_SCHEMA).write.parquet(
        str(tmp_path / "batch")
    )
    for day in ("2025-01-01", "2025-01-02"):
        run(f"stage @batch --warehouse @warehouse --at {day}")
        run("catch-up --warehouse @warehouse")
    run(
        "sql --folder @warehouse --output @counted",
        f"SELECT count(*) AS n FROM {TARGET_NAME}_quarantine",
    )
    assert_rows(stored("counted"), [(4,)])


def test_batch_load_and_streaming_ingest_cannot_share_table(run, stored, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "accounts.csv").write_text("\n".join(FILES["accounts"][:3]))
    run("curate --tables accounts --raw @raw --curated @loaded")
    run(
        "ingest accounts --landing @landing --output @loaded/accounts --progress @refused",
        status=1,
    )
    run(
        "ingest accounts --landing @landing --output @ingested/accounts --progress @progress"
    )
    run("curate --tables accounts --raw @raw --curated @ingested", status=1)
    assert (stored("loaded/accounts").count(), stored("ingested/accounts").count()) == (
        4,
        2,
    )


def test_curate_linked_quarantines_orphans_idempotently(run, stored):
    for _ in range(2):
        run("curate-linked --raw @raw --curated @curated")
    assert_rows(
        stored("curated/accounts").select("account_id"), [("A1",), ("A2",), ("A3",)]
    )
    run(
        "sql --folder @curated --output @rejects",
        "SELECT account_id, outcome FROM accounts_quarantine",
    )
    assert_rows(
        stored("rejects"), [("A4", "unknown_parent"), ("A5", "missing_required")]
    )


def test_landing_files_are_validated_and_ingested(run, stored, tmp_path):
    feed_dir = Path(tmp_path, "landing", "a_accounts")
    feed_dir.mkdir(parents=True)
    (feed_dir / "good.csv").write_text("\n".join(FILES["accounts"]))
    run("check-deliveries --landing @landing --output @reports")
    expected = [
        ("a_accounts", "a_accounts/good.csv", 6, "bad_number", FILES["accounts"][5])
    ]
    assert_rows(stored("reports/malformed_lines"), expected)
    run(
        "ingest accounts --landing @landing/a_accounts --output @accounts --progress @progress"
    )
    assert stored("accounts").count() == 4

    (feed_dir / "misfiled.csv").write_text("\n".join(FILES["loans"]))
    run("check-deliveries --landing @landing --output @reports", status=1)


def test_stream_without_new_data_writes_nothing(run, stored, awkward_bank):
    for _ in range(2):
        run(
            "stream delivery_quality --gold @gold --progress @progress --data",
            awkward_bank,
        )
    assert_matches_sql(
        stored("gold/delivery_quality"), streams_sql.DELIVERY_QUALITY, awkward_bank
    )
    assert run("superseded @gold/delivery_quality") == ""


def test_query_writes_result_to_output(run, stored, bank):
    run("query balance_control_totals --output @result --data", bank)
    assert stored("result").count() == 3
