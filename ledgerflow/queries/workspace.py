"""Scratch directories for the jobs of a single query."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from ledgerflow.plans.curation import LoadOptions, delivery_path
from ledgerflow.session import run_concurrently
from ledgerflow.sources.bank import BankTables
from ledgerflow.sources.csv import write_csv
from ledgerflow.sources.landing import lay_out_feed
from ledgerflow.sources.namespace import Namespace
from ledgerflow.sources.scratch import new_scratch_path
from ledgerflow.specs import TableSpec

# Exported fields may contain newlines, and the files are small enough to read without splitting.
EXPORT_LOAD_OPTIONS = LoadOptions(multi_line=True)


class Workspace:
    """Fresh raw, curated, gold and warehouse layers. The bank's tables seed the warehouse without being copied."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.bank = BankTables(spark, data_dir)
        self.root = new_scratch_path(spark, "workspace")
        self.raw = f"{self.root}/raw"
        self.progress = f"{self.root}/progress"
        self.curated = Namespace(spark, f"{self.root}/curated")
        self.gold = Namespace(spark, f"{self.root}/gold")
        self.warehouse = Namespace(
            spark, f"{self.root}/warehouse", seeds=self.bank.folder
        )

    def deliver_extracts(self, specs: Sequence[TableSpec]) -> None:
        """Export raw layout A tables to the raw layer as CSV."""
        jobs = [
            partial(write_csv, self.bank.raw(spec), delivery_path(self.raw, spec))
            for spec in specs
        ]
        run_concurrently(self.spark, jobs)

    def deliver_feeds(self, layout: str, specs: Sequence[TableSpec]) -> None:
        """Write each table's landing lines for layout ``"a"`` or ``"b"`` to the raw layer as CSV files."""
        lines_df = self.bank.landing_lines()
        jobs = [
            partial(
                lay_out_feed,
                lines_df,
                f"{layout}_{spec.name}",
                spec.schema,
                delivery_path(self.raw, spec),
            )
            for spec in specs
        ]
        run_concurrently(self.spark, jobs)

    def store_curated(self, specs: Sequence[TableSpec]) -> None:
        """Curate raw layout A tables and write them directly to the curated layer."""
        jobs = [
            partial(self.curated.table(spec.name).replace, self.bank.curated(spec))
            for spec in specs
        ]
        run_concurrently(self.spark, jobs)
