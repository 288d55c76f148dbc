"""Directory-backed namespaces that resolve tables by name."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.sources.filesystem import Location
from ledgerflow.sources.journals import Journal
from ledgerflow.sources.tables import Table

_SAFE_NAME_PATTERN = "[A-Za-z0-9][A-Za-z0-9_-]*"
_ESCAPE_PREFIX = "~"


class Namespace:
    """A directory of named tables.

    A table that has not been written here yet falls back to the read-only seed ``<seeds>/<name>.parquet``.
    """

    def __init__(self, spark: SparkSession, root: str, seeds: str | None = None):
        self.spark = spark
        self.location = Location(spark, root)
        self.path = self.location.path
        self.seeds = seeds

    def table(self, name: str) -> Table:
        folder = encode_table_name(name)
        return Table(
            self.spark,
            f"{self.path}/{folder}",
            self.seeds and f"{self.seeds}/{folder}.parquet",
        )

    def journal(self, name: str, schema: StructType | None = None) -> Journal:
        return Journal(self.spark, f"{self.path}/{encode_table_name(name)}", schema)

    def quarantine(self, name: str) -> Journal:
        """Return the journal that stores the named table's rejected rows."""
        return self.journal(f"{name}_quarantine")

    def folder(self, name: str) -> "Namespace":
        """Return a nested namespace."""
        return Namespace(self.spark, f"{self.path}/{encode_table_name(name)}")

    def names(self) -> list[str]:
        return sorted(map(name_of, self.location.entries()))

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL after registering the current rows of each referenced table as a temporary view."""
        for token in set(re.findall(r"\w+", statement)):
            for dataset in (self.table(token), self.journal(token)):
                if dataset.exists():
                    dataset.read().createOrReplaceTempView(token)
        return self.spark.sql(statement)


def encode_table_name(name: str) -> str:
    """Return a table's directory name. Names can come from data, so unsafe names are hex-encoded."""
    return (
        name
        if re.fullmatch(_SAFE_NAME_PATTERN, name)
        else _ESCAPE_PREFIX + name.encode().hex().upper()
    )


def name_of(folder: str) -> str:
    return (
        bytes.fromhex(folder[1:]).decode()
        if folder.startswith(_ESCAPE_PREFIX)
        else folder
    )


def encode_table_name_column(name: Column) -> Column:
    """Encode a column of table names using the same rules as ``encode_table_name``."""
    return F.when(name.rlike(rf"\A{_SAFE_NAME_PATTERN}\z"), name).otherwise(
        F.concat(F.lit(_ESCAPE_PREFIX), F.hex(name))
    )


def extract_table_name(file_path: Column) -> Column:
    """Extract the decoded table name from each data file path."""
    parent = F.split_part(file_path, F.lit("/"), F.lit(-2))
    folder = F.when(
        parent.rlike(r"\Av\d{8}"), F.split_part(file_path, F.lit("/"), F.lit(-3))
    ).otherwise(parent)
    return F.when(
        folder.startswith(_ESCAPE_PREFIX),
        F.unhex(F.substr(folder, F.lit(2))).cast("string"),
    ).otherwise(folder)
