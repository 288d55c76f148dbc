"""Publish curated and gold tables at fixed paths for consumers that only read plain Parquet."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.analytics.balances import account_totals
from ledgerflow.layouts import ACCOUNTS, CUSTOMERS, LAYOUT_A
from ledgerflow.plans.curation import PERMISSIVE_OPTIONS, LoadOptions, load_table
from ledgerflow.session import run_concurrently
from ledgerflow.sources.tables import Table
from ledgerflow.specs import TableSpec

GOLD = "gold"


def publish(
    spark: SparkSession,
    extracts: Mapping[str, str],
    output_paths: Mapping[str, str],
    layout: Sequence[TableSpec] = LAYOUT_A,
    options: LoadOptions = PERMISSIVE_OPTIONS,
) -> dict[str, DataFrame]:
    """Overwrite each table that has a CSV extract, then rebuild the gold table if accounts or customers were loaded.

    ``extracts`` and ``output_paths`` are keyed by table name, and ``output_paths`` also includes ``GOLD``. Other
    tables are left unchanged. Each table is replaced atomically, so an interrupted run can safely be rerun.
    Returns the replaced tables as stored at their output paths, keyed by name.
    """
    specs = {spec.name: spec for spec in layout}
    tables = {name: Table(spark, path) for name, path in output_paths.items()}
    load_jobs = [
        partial(load_table, specs[name], raw_path, tables[name], options)
        for name, raw_path in extracts.items()
    ]
    published = {
        name: load.rows
        for name, load in zip(extracts, run_concurrently(spark, load_jobs), strict=True)
    }

    def read_published(spec: TableSpec) -> DataFrame:
        # Reuse the loaded DataFrame, whose schema is known. Reading the path again triggers a schema inference job.
        return (
            published[spec.name] if spec.name in published else tables[spec.name].read()
        )

    if ACCOUNTS.name in extracts or CUSTOMERS.name in extracts:
        published[GOLD] = tables[GOLD].replace(
            account_totals(read_published(ACCOUNTS), read_published(CUSTOMERS))
        )
    return published
