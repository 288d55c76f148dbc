"""Readers for the bank's source tables, stored as Parquet in a single directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerflow import layouts
from ledgerflow.operators.cleaning import curate
from ledgerflow.sources.filesystem import Location
from ledgerflow.sources.streams import build_file_stream_reader
from ledgerflow.sources.tables import TableNotFound
from ledgerflow.specs import TableSpec


class BankTables:
    """Reads ``<folder>/<table>.parquet`` (a file or a directory) with the table's declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def raw(self, spec: TableSpec) -> DataFrame:
        """Read a layout A table without cleaning it."""
        return self._read(raw_name(spec), spec.schema)

    def curated(self, spec: TableSpec) -> DataFrame:
        """Read and clean a layout A table."""
        return curate(self.raw(spec), spec)

    def account_updates(self) -> DataFrame:
        return self._read("account_updates", layouts.ACCOUNT_UPDATES_SCHEMA)

    def target(self) -> DataFrame:
        return self._read(layouts.TARGET_NAME, layouts.TARGET_SCHEMA)

    def staging(self) -> DataFrame:
        """Read the union of all staging tables."""
        return self._read("balance_staging", layouts.STACKED_STAGING_SCHEMA)

    def landing_lines(self) -> DataFrame:
        return self._read("landing_lines", layouts.LANDING_SCHEMA)

    def stream_raw(self, spec: TableSpec, **options: str) -> DataFrame:
        """Read a layout A table as a file stream. ``options`` are passed to Spark's file source."""
        return self._stream(raw_name(spec), spec.schema, options)

    def stream_account_updates(self, **options: str) -> DataFrame:
        return self._stream("account_updates", layouts.ACCOUNT_UPDATES_SCHEMA, options)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def _stream(
        self, name: str, schema: StructType, options: dict[str, str]
    ) -> DataFrame:
        if not Location(self.spark, f"{self.folder}/{name}.parquet").exists():
            raise TableNotFound(f"No table at {self.folder}/{name}.parquet")
        reader = build_file_stream_reader(self.spark, schema, **options)
        # The braces turn the path into a glob, which is the only way the file source accepts a single file.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")


def raw_name(spec: TableSpec) -> str:
    return f"raw_{spec.name}"
