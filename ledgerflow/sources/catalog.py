"""Parquet tables registered in the session catalog as ``database.table``."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerflow.sources.filesystem import Location
from ledgerflow.sources.journals import Journal
from ledgerflow.sources.namespace import Namespace
from ledgerflow.sources.tables import Check, FolderInUse, TableNotFound, create_empty_df
from ledgerflow.sources.writes import (
    COMMIT_MARKER,
    list_started_writes,
    filter_committed_writes,
    next_write_folder,
)

BucketSpec = tuple[int, Sequence[str]]


class Catalog:
    """Resolves tables by name, like ``Namespace``. A table's files are stored under its database location."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def create_database(self, name: str, path: str) -> None:
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER({name}) LOCATION {path}",
            name=name,
            path=path,
        )

    def table(self, name: str, buckets: BucketSpec | None = None) -> "CatalogTable":
        """Return the named table. ``buckets`` (count and columns) applies only if the table does not exist yet."""
        return CatalogTable(
            self.spark, name, self.folder(name).location.beside("_versions"), buckets
        )

    def journal(self, name: str, schema: StructType | None = None) -> Journal:
        return Journal(self.spark, self.folder(name).path, schema)

    def quarantine(self, name: str) -> Journal:
        return self.journal(f"{name}_quarantine")

    def folder(self, name: str) -> Namespace:
        database, _, table_name = name.lower().rpartition(".")
        catalog = self.spark.catalog
        if not catalog.databaseExists(
            database := database or catalog.currentDatabase()
        ):
            raise TableNotFound(f"The catalog has no database for {name}")
        return Namespace(
            self.spark, unquote(catalog.getDatabase(database).locationUri)
        ).folder(table_name)


class CatalogTable:
    """A table that is overwritten atomically by writing a new directory and updating its catalog location.

    Bucketing is preserved, so a merge never shuffles a target that is bucketed by its merge key. Labels work as in
    ``Table``, and previous versions are retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        versions_dir: Location,
        buckets: BucketSpec | None = None,
    ):
        self.spark, self.name = spark, name
        self._versions = versions_dir
        self._buckets = buckets

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def has(self, label: str) -> bool:
        """Return whether the current version or a previous one was written with this label."""
        writes = list_started_writes(self._versions, "v", label)
        if any(filter_committed_writes(self._versions, writes)):
            return True
        return (
            bool(writes)
            and self.exists()
            and self._details()["Location"].endswith(f"/{writes[0][0]}")
        )

    def is_bucketed(self) -> bool:
        return _parse_bucket_spec(self._details()) is not None

    def read(self) -> DataFrame:
        if not self.exists():
            raise TableNotFound(f"The catalog has no table {self.name}")
        return self.spark.table(self.name)

    def create_if_absent(self, schema: StructType) -> None:
        if not self.exists():
            self.replace(create_empty_df(self.spark, schema))

    def replace(
        self, rows: DataFrame, label: str | None = None, check: Check | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows`` after ``check`` validates the written data. The columns must match."""
        if label and self.has(label):
            return self.read()
        details = self._details() if self.exists() else {}
        if details and (
            details.get("Provider", "").lower() != "parquet"
            or "Partition Provider" in details
        ):
            raise FolderInUse(
                f"{self.name} is not an unpartitioned Parquet table, so it cannot be replaced"
            )
        version_dir = next_write_folder(self._versions, "v", label)
        # Bucketed writes require a table. This one is external, so dropping it leaves its files in place.
        temp_table = f"{self.name}_{version_dir.name.partition('-')[0]}"
        writer = rows.write.format("parquet").option("path", version_dir.path)
        if buckets := _parse_bucket_spec(details) if details else self._buckets:
            writer = writer.bucketBy(buckets[0], list(buckets[1]))
        writer.saveAsTable(temp_table)
        try:
            if check:
                check(self.spark.table(temp_table))
            self._point_at(version_dir, temp_table, details.get("Location"))
        finally:
            self.spark.sql("DROP TABLE IF EXISTS IDENTIFIER({name})", name=temp_table)
        return self.read()

    def _point_at(
        self, version_dir: Location, temp_table: str, previous_path: str | None
    ) -> None:
        if previous_path is None:
            self.spark.sql(
                "ALTER TABLE IDENTIFIER({old}) RENAME TO IDENTIFIER({new})",
                old=temp_table,
                new=self.name,
            )
            return
        if (previous_dir := self._versions / previous_path.rpartition("/")[2]).exists():
            (previous_dir / COMMIT_MARKER).touch()
        self.spark.sql(
            "ALTER TABLE IDENTIFIER({name}) SET LOCATION {path}",
            name=self.name,
            path=version_dir.path,
        )
        self.spark.catalog.refreshTable(self.name)

    def _details(self) -> dict[str, str]:
        details_df = self.spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER({name})", name=self.name
        )
        return {row.col_name: row.data_type for row in details_df.collect()}


def _parse_bucket_spec(details: dict[str, str]) -> BucketSpec | None:
    if "Num Buckets" not in details:
        return None
    return int(details["Num Buckets"]), details["Bucket Columns"].removeprefix(
        "[`"
    ).removesuffix("`]").split("`, `")
