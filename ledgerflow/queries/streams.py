"""Streaming queries that each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.layouts import TARGET_NAME, TRANSACTIONS
from ledgerflow.operators.batches import get_batch_arrival_times
from ledgerflow.operators.cleaning import curate
from ledgerflow.plans.curation import delivery_path
from ledgerflow.queries.workspace import Workspace
from ledgerflow.sources.staging import BATCH_COLUMN, StagingArea
from ledgerflow.sources.tables import create_empty_df
from ledgerflow.streaming.balances import CustomerTotals, merge_staged_batches
from ledgerflow.streaming.ingest import ingest_csv
from ledgerflow.streaming.jobs import BankStream


def incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each staging table into the target exactly once, in arrival order."""
    workspace = Workspace(spark, data_dir)
    staging = StagingArea(workspace.warehouse)
    batches_df = workspace.bank.staging()
    staging.stage_all(batches_df.drop("loaded_at"))
    staging.announce(get_batch_arrival_times(batches_df, BATCH_COLUMN, "loaded_at"))
    merge_staged_batches(staging, workspace.progress)
    return workspace.warehouse.table(TARGET_NAME).read()


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and curate each layout A transaction file exactly once, as it arrives."""
    workspace = Workspace(spark, data_dir)
    spec = TRANSACTIONS
    workspace.deliver_feeds("a", [spec])
    output_path = f"{workspace.curated.path}/{spec.name}"
    ingest_csv(
        spark, delivery_path(workspace.raw, spec), spec, output_path, workspace.progress
    )
    return spark.read.schema(
        curate(create_empty_df(spark, spec.schema), spec).schema
    ).parquet(output_path)


def stream_dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the transaction stream regardless of how late duplicates arrive, keeping corrections."""
    stream = _create_stream(spark, data_dir)
    stream.distinct_transactions()
    return stream.output.journal("distinct_transactions", TRANSACTIONS.schema).read()


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain transaction counts and sums per day and type, including late-arriving rows."""
    stream = _create_stream(spark, data_dir)
    stream.daily_totals()
    return stream.output.table("daily_totals").read()


def stream_enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming transactions with the account owner, keeping those with no matching account."""
    stream = _create_stream(spark, data_dir)
    stream.owned_transactions()
    return stream.output.journal("owned_transactions").read()


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each customer's total balance from account updates, handling late arrivals and ownership changes."""
    stream = _create_stream(spark, data_dir)
    stream.customer_totals()
    return CustomerTotals(stream.output).read()


def stream_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain counts of rows, null keys, rejected rows and unparseable dates for each batch of account updates."""
    stream = _create_stream(spark, data_dir)
    stream.delivery_quality()
    return stream.output.table("delivery_quality").read()


def _create_stream(spark: SparkSession, data_dir: str) -> BankStream:
    workspace = Workspace(spark, data_dir)
    return BankStream(workspace.bank, workspace.gold, workspace.progress)
