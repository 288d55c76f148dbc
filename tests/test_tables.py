"""Test table storage, staging tables and scratch space."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerflow.layouts import NUMBER, TEXT, fields
from ledgerflow.operators.schemas import SchemaMismatch
from ledgerflow.sources.filesystem import Location
from ledgerflow.sources.journals import WRITES_PER_COMPACTION, ChangeLog, Journal
from ledgerflow.sources.namespace import Namespace
from ledgerflow.sources.scratch import CHECKPOINT_DIR, materialize, new_scratch_path
from ledgerflow.sources.staging import StagingArea
from ledgerflow.sources.tables import FolderInUse, Table, TableNotFound
from tests.support import assert_rows, failing

SCHEMA = fields(customer_id=TEXT, balance=NUMBER)
RUN_TIMESTAMP = datetime(2025, 1, 12, 2)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "table")


@pytest.fixture
def staging(spark, tmp_path):
    return StagingArea(Namespace(spark, tmp_path / "warehouse"), "target", SCHEMA)


def test_parquet_readers_see_only_latest_version_at_table_path(spark, table, tmp_path):
    spark.range(7).write.parquet(table.path)
    for label in ("first", None):
        table.replace(
            table.read().filter("id > 0").select((F.col("id") - 1).alias("id")), label
        )
    for recursive in (False, True):
        assert_rows(
            spark.read.parquet(table.path, recursiveFileLookup=recursive),
            spark.range(5),
        )
    assert pq.read_table(table.path).num_rows == 5
    assert [spark.read.parquet(path).count() for path in table.superseded_paths()] == [
        7,
        6,
    ]
    assert table.data_path(
        "first"
    ) == f"{tmp_path}/_versions/table/v00000001-first" and not table.has("firs")


def test_failure_between_publish_moves_preserves_previous_version(
    spark, table, monkeypatch
):
    table.replace(spark.range(1))
    original_move_to = Location.move_to

    def fail_before_publish(source, destination):
        if destination.path == table.path:
            raise OSError("the job was stopped")
        original_move_to(source, destination)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Location, "move_to", fail_before_publish)
        table.replace(spark.range(2), "run")
    assert table.read().count() == 1 and not table.has("run")
    table.replace(spark.range(2), "run")
    assert spark.read.parquet(table.path).count() == 2


def test_replace_and_append_reject_paths_with_unrelated_content(spark, table, tmp_path):
    table.replace(spark.range(1))
    Journal(spark, tmp_path / "journal").append(spark.range(1))
    for path in (
        tmp_path,
        tmp_path / "journal",
        next(Path(table.path).glob("*.parquet")),
    ):
        with pytest.raises(FolderInUse):
            Table(spark, path).replace(spark.range(2))
    with pytest.raises(FolderInUse):
        Journal(spark, table.path).append(spark.range(2))


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="the job was stopped"):
        table.replace(failing(spark.range(5)))
    assert_rows(table.read(), [(0,)])
    assert_rows(table.replace(spark.range(7, 8)), [(7,)])


def test_unpublished_version_is_not_visible(spark, table, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/_versions/table/v00000001")
    assert not table.exists()
    with pytest.raises(TableNotFound):
        table.read()


def test_replace_is_idempotent_per_label(spark, table):
    table.replace(spark.range(1), "run-1")
    table.replace(spark.range(2), "run-2")
    assert_rows(table.replace(failing(spark.range(9)), "run-1"), [(0,)])
    assert (table.read().count(), table.read("run-1").count(), table.has("run-3")) == (
        2,
        1,
        False,
    )
    with pytest.raises(ValueError, match="label"):
        table.replace(spark.range(1), "../up")


def test_replacing_seeded_table_leaves_seed_unchanged(spark, table, tmp_path):
    spark.range(2).write.parquet(table.path)
    seeded_table = Table(spark, tmp_path / "other", seed=table.path)
    seeded_table.replace(seeded_table.read().filter("id = 1"))
    assert_rows(seeded_table.read(), [(1,)])
    assert_rows(table.read(), [(0,), (1,)])


def test_failed_validation_leaves_plain_parquet_unchanged(spark, table):
    spark.range(2).write.parquet(table.path)
    with pytest.raises(ZeroDivisionError):
        table.replace(spark.range(5), check=lambda _: 1 / 0)
    assert_rows(table.read(), [(0,), (1,)])


def test_create_if_absent_preserves_existing_rows(frame, table):
    table.create_if_absent(SCHEMA)
    assert table.read().schema == SCHEMA and table.read().isEmpty()
    table.replace(frame([("C1", 1.0)], SCHEMA))
    table.create_if_absent(SCHEMA)
    assert_rows(table.read(), [("C1", 1.0)])


def test_partitioned_write_preserves_column_order(frame, table):
    assert_rows(
        table.replace(frame([("C1", 1.0)], SCHEMA), partition_by=("customer_id",)),
        [("C1", 1.0)],
    )
    assert Path(table.data_path(), "customer_id=C1").is_dir()


def test_journal_append_is_idempotent_per_label(spark, tmp_path):
    journal = Journal(spark, tmp_path)
    for label in ("first", "second", "first"):
        journal.append(spark.range(1), label)
    assert_rows(journal.read(), [(0,), (0,)])
    assert (
        Table(spark, tmp_path).superseded_paths() == []
        and not Table(spark, tmp_path).exists()
    )


def test_journal_read_prunes_partitions(spark, tmp_path):
    df = spark.range(4)
    journal = Journal(spark, tmp_path, df.schema)
    journal.append(df, section=F.col("id") % 2)
    for pruned_file in tmp_path.glob("*/section=0/*.parquet"):
        pruned_file.write_text("made unreadable for the test")
    assert_rows(journal.read([1]), [(1,), (3,)])
    assert all("section=1" in path for path in journal.read([1, 7]).inputFiles())
    assert_rows(journal.read([7]), [])


def test_compaction_preserves_rows_and_reduces_directory_count(spark, tmp_path):
    journal = Journal(spark, tmp_path)
    partition_expr = F.col("id") % 2
    for i in range(WRITES_PER_COMPACTION + 1):
        journal.append(spark.range(i, i + 1), f"run_{i}", partition_expr)
        journal.compact(partition_expr)
    assert len({Path(path).parent.parent for path in journal.read().inputFiles()}) == 2
    assert_rows(
        journal.read([0]), [(i,) for i in range(0, WRITES_PER_COMPACTION + 1, 2)]
    )
    assert (
        journal.has("run_0")
        and len(journal.superseded_paths()) == WRITES_PER_COMPACTION
    )


def test_parquet_reader_sees_each_row_once_after_compaction(spark, tmp_path):
    namespace = Namespace(spark, tmp_path)
    num_writes = 2 * WRITES_PER_COMPACTION
    journal = namespace.journal("grown")
    partition_expr = F.col("id") % 2
    for i in range(num_writes):
        journal.append(spark.range(i, i + 1), f"run_{i}", partition_expr)
        journal.compact(partition_expr)
    assert_rows(journal.append(spark.range(5), "run_0", partition_expr), [(0,)])
    parquet_df = spark.read.parquet(journal.path, recursiveFileLookup=True)
    for df in (parquet_df, journal.read(), namespace.sql("SELECT * FROM grown")):
        assert_rows(df, [(i,) for i in range(num_writes)])


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    journal = Journal(spark, tmp_path)
    original_move_to = Location.move_to
    expected = [(i,) for i in range(2 * WRITES_PER_COMPACTION)]
    for (i,) in expected:
        journal.compact()
        journal.append(spark.range(i, i + 1), f"run_{i}")

    def move_or_fail(source, destination):
        if next(remaining_moves, None) is None:
            raise OSError("stopped")
        original_move_to(source, destination)

    for moves_before_failure in (0, 1, 1, 3):
        remaining_moves = iter(range(moves_before_failure))
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(Location, "move_to", move_or_fail)
            journal.compact()
        assert_rows(journal.read(), expected)
    journal.compact()
    assert_rows(spark.read.parquet(journal.path, recursiveFileLookup=True), expected)


def test_journal_rejects_legacy_compaction_layout(spark, tmp_path):
    (tmp_path / "a00000009_since_00000001").mkdir()
    with pytest.raises(FolderInUse):
        Journal(spark, tmp_path).read()


def test_change_log_returns_latest_row_per_key_across_compaction(
    spark, frame, tmp_path
):
    change_log = ChangeLog(spark, tmp_path, ["customer_id"], SCHEMA)
    latest_by_key = {}
    for i in range(WRITES_PER_COMPACTION + 2):
        change = {f"C{i % 3}": float(i % 5)}
        change_log.append(frame(change.items(), SCHEMA))
        change_log.compact()
        latest_by_key |= change
    assert_rows(change_log.current(), latest_by_key.items())


def test_sql_reads_latest_table_version_and_all_quarantined_rows(spark, tmp_path):
    namespace = Namespace(spark, tmp_path)
    for size in (1, 2):
        namespace.table("kept").replace(spark.range(size))
        namespace.quarantine("kept").append(spark.range(size))
    counts_df = namespace.sql(
        "SELECT (SELECT count(*) FROM kept) AS a, (SELECT count(*) FROM kept_quarantine) AS b"
    )
    assert_rows(counts_df, [(2, 3)])


def test_restaging_overwrites_existing_batch(frame, staging):
    staging.stage(frame([("C1", 1.0)], SCHEMA), RUN_TIMESTAMP)
    name = staging.stage(
        frame([(2.0, "C2"), (3.0, None)], "balance double, customer_id string"),
        RUN_TIMESTAMP,
    )
    assert staging.names() == [name] == ["target_staging_20250112_020000"]
    assert_rows(staging.read([name]), [("C2", 2.0, name), (None, 3.0, name)])
    assert_rows(staging.inventory([name]), [(name, RUN_TIMESTAMP, 2, 1)])


def test_staging_rejects_schema_mismatch(frame, staging):
    with pytest.raises(
        SchemaMismatch,
        match="missing columns: customer_id; extra columns: id; mistyped columns: bal",
    ):
        staging.stage(frame([("C1", 1)], "id string, balance int"), RUN_TIMESTAMP)
    assert staging.names() == []


def test_staging_prevents_path_traversal_via_table_names(frame, staging, tmp_path):
    rows = [("C1", 1.0, name) for name in ("../escape", "", "_hidden", "a/b*", "plain")]
    names = staging.stage_all(frame(rows, fields(*SCHEMA, staging_table=TEXT)))
    assert_rows(staging.read(names), rows)
    assert [path.name for path in tmp_path.iterdir()] == ["warehouse"]


def test_materialized_rows_are_computed_once(spark):
    materialized_df = materialize(
        spark.range(5).select(F.current_timestamp().alias("now")), "clock"
    )
    assert_rows(materialized_df, materialized_df.select("now"))


def _make_fake_cluster_session(conf):
    spark_context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_path_uses_shared_checkpoint_dir():
    assert new_scratch_path(
        _make_fake_cluster_session({CHECKPOINT_DIR: "hdfs:///shared/"}), "rows"
    ).startswith("hdfs:///shared/")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        new_scratch_path(_make_fake_cluster_session({}), "rows")
