"""Queries that stage, merge and validate the warehouse's customer balance table."""

import logging
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.temporal import resolve_run_time
from ledgerflow.layouts import (
    ACCOUNTS,
    BY_ACCOUNT,
    BY_CUSTOMER,
    CUSTOMERS,
    TARGET_NAME,
    TARGET_SCHEMA,
)
from ledgerflow.operators.batches import (
    find_out_of_order_overwrites,
    build_version_history,
)
from ledgerflow.operators.cleaning import curate
from ledgerflow.operators.merge import (
    AmbiguousMerge,
    build_change_log,
    find_new_keys,
    find_duplicate_keys,
)
from ledgerflow.operators.profiling import count_rows_and_keys, union_reports
from ledgerflow.operators.validation import (
    find_changed_keys,
    check_inserted,
    check_updated,
)
from ledgerflow.plans.daily import run_daily
from ledgerflow.plans.merge_log import merge_in_order
from ledgerflow.plans.merging import (
    merge_batches,
    merge_into,
    merge_staging_table,
    record_failures,
)
from ledgerflow.plans.nightly import NightlyRun
from ledgerflow.queries.workspace import EXPORT_LOAD_OPTIONS, Workspace
from ledgerflow.session import run_concurrently
from ledgerflow.sources.bank import BankTables
from ledgerflow.sources.catalog import Catalog
from ledgerflow.sources.staging import BATCH_COLUMN, StagingArea

log = logging.getLogger(__name__)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the target table from the warehouse by name."""
    return Workspace(spark, data_dir).warehouse.table(TARGET_NAME).read()


def create_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty twelve-column target table and merge the newest batch as its initial load."""
    workspace = Workspace(spark, data_dir)
    target = workspace.warehouse.table(f"new_{TARGET_NAME}")
    target.create_if_absent(TARGET_SCHEMA)
    return merge_into(target, _read_newest_batch(workspace.bank), BY_CUSTOMER)


def stage_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the newest batch to a staging table named with the current timestamp, and read it back by name."""
    workspace = Workspace(spark, data_dir)
    return workspace.warehouse.table(
        StagingArea(workspace.warehouse).stage(
            _read_newest_batch(workspace.bank), resolve_run_time()
        )
    ).read()


def stage_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each batch to its own staging table and return each table's timestamp, row count and customer count."""
    workspace = Workspace(spark, data_dir)
    staging = StagingArea(workspace.warehouse)
    staging_names = staging.stage_all(_read_staged_batches(workspace.bank))
    return staging.inventory(staging_names).withColumnRenamed(
        "distinct_keys", "customer_count"
    )


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newest batch into the target without deleting any rows."""
    return _merge_newest_batch(spark, data_dir)


def merge_update_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update matched customers in the target from the newest batch, without inserting rows."""
    return _merge_newest_batch(spark, data_dir, insert=False)


def merge_insert_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the newest batch's new customers to the target, changing no existing row."""
    return _merge_newest_batch(spark, data_dir, update=False)


def apply_staged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the target from all staged batches, keeping the latest record for each customer."""
    workspace = Workspace(spark, data_dir)
    return merge_batches(
        workspace.warehouse,
        TARGET_NAME,
        _read_staged_batches(workspace.bank),
        BY_CUSTOMER,
        [BATCH_COLUMN],
    )


def merge_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all batches on the composite (customer, account) key so that a customer can have multiple accounts."""
    workspace = Workspace(spark, data_dir)
    return merge_batches(
        workspace.warehouse,
        TARGET_NAME,
        _read_staged_batches(workspace.bank),
        BY_ACCOUNT,
        [BATCH_COLUMN],
    )


def merge_curated_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the daily account updates into the curated accounts table by primary key."""
    workspace = Workspace(spark, data_dir)
    workspace.store_curated([ACCOUNTS])
    updates_df = curate(workspace.bank.account_updates(), ACCOUNTS)
    return merge_batches(
        workspace.curated, ACCOUNTS.name, updates_df, [ACCOUNTS.key], ["batch_date"]
    )


def merge_or_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an accounts table from the first daily batch of updates, then merge the later batches into it."""
    workspace = Workspace(spark, data_dir)
    updates_df = curate(workspace.bank.account_updates(), ACCOUNTS)
    first_batch_date = (
        workspace.bank.account_updates().agg(F.min("batch_date")).first()[0]
    )
    for date_filter in (
        F.col("batch_date") == first_batch_date,
        F.col("batch_date") > first_batch_date,
    ):
        merged_df = merge_batches(
            workspace.curated,
            ACCOUNTS.name,
            updates_df.filter(date_filter),
            [ACCOUNTS.key],
            ["batch_date"],
        )
    return merged_df


def daily_balance_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load: stage each customer's newest account and total balance, then merge and validate."""
    workspace = Workspace(spark, data_dir)
    workspace.store_curated([ACCOUNTS, CUSTOMERS])
    return run_daily(workspace.curated, workspace.warehouse, resolve_run_time())


def nightly_run_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CSV-to-target pipeline with a restart after the gold step, and count rows and customers per table."""
    workspace = Workspace(spark, data_dir)
    run_time = resolve_run_time()
    workspace.deliver_extracts([ACCOUNTS, CUSTOMERS])
    for last_step in ("gold", "target"):
        nightly_run = NightlyRun(
            workspace.raw,
            workspace.curated,
            workspace.gold,
            workspace.warehouse,
            run_time,
            options=EXPORT_LOAD_OPTIONS,
        )
        nightly_run.run(last_step)
    table_names = ("curated_accounts", "curated_customers", "gold", "staging", "target")
    counts_df = union_reports(
        {
            name: count_rows_and_keys(nightly_run.output(name), "customer_id")
            for name in table_names
        }
    )
    return counts_df.withColumnRenamed("distinct_keys", "customer_count")


def new_staged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer IDs that appear in any staged batch but not in the target."""
    bank = BankTables(spark, data_dir)
    return find_new_keys(bank.staging(), bank.target(), BY_CUSTOMER)


def new_keys_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer IDs that merging the newest batch would insert."""
    bank = BankTables(spark, data_dir)
    return find_new_keys(_read_newest_batch(bank), bank.target(), BY_CUSTOMER)


def validate_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each batch that are present in the target."""
    bank = BankTables(spark, data_dir)
    return check_inserted(bank.staging(), bank.target(), BY_CUSTOMER, [BATCH_COLUMN])


def validate_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matched target rows that differ from the staged value, per batch and column."""
    bank = BankTables(spark, data_dir)
    return check_updated(bank.staging(), bank.target(), BY_CUSTOMER, [BATCH_COLUMN])


def validation_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the customers in each staging table whose target rows are missing or different."""
    workspace = Workspace(spark, data_dir)
    return record_failures(
        workspace.warehouse,
        TARGET_NAME,
        StagingArea(workspace.warehouse).stage_all(
            _read_staged_batches(workspace.bank)
        ),
    )


def catalog_merge_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the batches in the session catalog, merge them in order, and log each merge's effect on the target."""
    workspace = Workspace(spark, data_dir)
    catalog = Catalog(spark)
    database = f"bank_{uuid.uuid4().hex}"
    catalog.create_database(database, f"{workspace.root}/database")
    target_name = f"{database}.{TARGET_NAME}"
    batch_names, _ = run_concurrently(
        spark,
        [
            partial(
                StagingArea(workspace.warehouse).stage_all,
                _read_staged_batches(workspace.bank),
            ),
            partial(catalog.table(target_name).replace, workspace.bank.target()),
        ],
    )
    # Batch names are arbitrary and might not be valid catalog identifiers, so generate the table names.
    table_to_batch = {
        f"{database}.staging_{index:04d}": batch_name
        for index, batch_name in enumerate(batch_names, start=1)
    }
    for table_name, batch_name in table_to_batch.items():
        spark.catalog.createTable(
            table_name,
            workspace.warehouse.table(batch_name).data_path(),
            "parquet",
            TARGET_SCHEMA,
        )
    merge_log_df = merge_in_order(catalog, target_name, list(table_to_batch))
    return (
        merge_log_df.replace(table_to_batch, subset=[BATCH_COLUMN])
        if table_to_batch
        else merge_log_df
    )


def merge_cardinality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer IDs duplicated within a batch, which would fail a merge or insert duplicate rows."""
    bank = BankTables(spark, data_dir)
    return find_duplicate_keys(
        bank.staging(), bank.target(), BY_CUSTOMER, [BATCH_COLUMN]
    )


def merge_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge of the newest batch: inserts, updates with their changed columns, and unchanged rows."""
    bank = BankTables(spark, data_dir)
    return build_change_log(
        bank.target(), _read_newest_batch(bank), BY_CUSTOMER
    ).select(
        *BY_ACCOUNT,
        "change_type",
        "changed_columns",
        F.col("old.total_account_balance").alias("old_total"),
        F.col("total_account_balance").alias("new_total"),
    )


def target_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the target from all batches and return the customers that differ between its old and new versions."""
    return find_changed_keys(
        BankTables(spark, data_dir).target(),
        apply_staged_batches(spark, data_dir),
        BY_CUSTOMER,
    )


def late_batch_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers left with stale values because an older batch arrived after a newer one."""
    return find_out_of_order_overwrites(
        BankTables(spark, data_dir).staging(), BY_CUSTOMER, BATCH_COLUMN, "loaded_at"
    )


def balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 history of customer versions and their batch ranges, as the target keeps no history."""
    workspace = Workspace(spark, data_dir)
    return workspace.warehouse.table("balance_history").replace(
        build_version_history(
            _read_staged_batches(workspace.bank), BY_CUSTOMER, BATCH_COLUMN
        )
    )


def _read_staged_batches(bank: BankTables) -> DataFrame:
    return bank.staging().drop("loaded_at")


def _read_newest_batch(bank: BankTables) -> DataFrame:
    batches_df = _read_staged_batches(bank)
    newest_row = batches_df.select(BATCH_COLUMN).orderBy(F.desc(BATCH_COLUMN)).first()
    return batches_df.filter(
        F.col(BATCH_COLUMN) == (newest_row and newest_row[BATCH_COLUMN])
    ).drop(BATCH_COLUMN)


def _merge_newest_batch(
    spark: SparkSession, data_dir: str, update: bool = True, insert: bool = True
) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    staging_name = StagingArea(workspace.warehouse).stage(
        _read_newest_batch(workspace.bank), resolve_run_time()
    )
    try:
        return merge_staging_table(
            workspace.warehouse, TARGET_NAME, staging_name, BY_CUSTOMER, update, insert
        )
    except AmbiguousMerge as exc:
        log.error("The merge was refused and %s is unchanged. %s", TARGET_NAME, exc)
        return workspace.warehouse.table(TARGET_NAME).read()
