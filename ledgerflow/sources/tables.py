"""Versioned Parquet tables with atomic writes.

Overwriting a Parquet directory in place deletes it first, so a failed job loses the table and a merge cannot read
the table it replaces. Instead, each write goes to a new numbered directory and is committed only after it finishes
and passes its optional validation check.

A write may have a label, such as a run ID, that acts as an idempotency key: repeating a label is a no-op, which makes
restarts safe. A table supports only one writer at a time, and no data is ever deleted.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.sources.filesystem import Location
from ledgerflow.sources.writes import (
    COMMIT_MARKER,
    WRITE_NAME_PATTERN,
    list_started_writes,
    filter_committed_writes,
    next_write_folder,
)

Check = Callable[[DataFrame], object]

STREAM_METADATA_DIR = "_spark_metadata"

_PARQUET_ENTRY = re.compile(r".*\.parquet|part-.*|.+=.*")


class TableNotFound(LookupError):
    """Raised when no committed write exists at a table's path."""


class FolderInUse(ValueError):
    """Raised when a path contains incompatible data that a write would hide or mix with."""


class Table:
    """A plain Parquet directory at a fixed path, readable by any Parquet reader, plus its version history::

        curated/accounts/part-00000.parquet
        curated/_versions/accounts/v00000001-20250112_020000/

    New data is written under ``_versions``. The current directory is then archived there and the new one swapped in.
    Existing Parquet data at ``path`` is the initial version. If there is none, the table falls back to ``seed``.
    """

    def __init__(self, spark: SparkSession, path: str, seed: str | None = None):
        self.spark = spark
        self.location = Location(spark, path)
        self.path = self.location.path
        self.seed = seed
        self._versions = self.location.beside("_versions")

    def exists(self) -> bool:
        return self._find() is not None

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._find(label) is not None

    def label(self) -> str | None:
        """Return the label of the current version, if any."""
        version = self._current_version() or next(
            filter_committed_writes(
                self._versions, list_started_writes(self._versions, "v")
            ),
            None,
        )
        return version and version["label"]

    def data_path(self, label: str | None = None) -> str:
        """Return the path of the current version, or of the version written with ``label``."""
        if path := self._find(label):
            return path
        raise TableNotFound(
            f"No table at {self.path}" + (f" with the label {label}" if label else "")
        )

    def read(self, label: str | None = None) -> DataFrame:
        """Read the data at ``data_path`` with its stored schema. Call this again after the table is replaced."""
        return self.spark.read.parquet(self.data_path(label))

    def replace(
        self,
        rows: DataFrame,
        label: str | None = None,
        partition_by: Sequence[str] = (),
        check: Check | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from it, and return the written data.

        ``check`` validates the written data before it is published. If it raises, the table is left unchanged.
        """

        def read_version(path: str) -> DataFrame:
            df = self.spark.read.schema(rows.schema).parquet(path)
            return df.select(*rows.columns) if partition_by else df

        if label and self.has(label):
            return read_version(self.data_path(label))
        self._require_plain()
        version_dir = next_write_folder(
            self._versions, "v", label, self._current_version()
        )
        rows.write.parquet(version_dir.path, partitionBy=list(partition_by) or None)
        if check:
            check(read_version(version_dir.path))
        self._publish(version_dir, version_dir.name)
        return read_version(self.path)

    def create_if_absent(self, schema: StructType) -> None:
        if not self.exists():
            self.replace(create_empty_df(self.spark, schema))

    def adopt(self, source_dir: Location) -> None:
        """Publish a newly written Parquet directory as the current version by moving it into place."""
        self._require_plain()
        self._publish(
            source_dir,
            next_write_folder(self._versions, "v", None, self._current_version()).name,
        )

    def superseded_paths(self) -> list[str]:
        """Return the paths of previous versions and failed writes, oldest first, for a retention policy to delete."""
        current = self._current_version()
        older_versions = (
            write[0]
            for write in list_started_writes(self._versions, "v")
            if current and write[0] < current[0]
        )
        return [f"{self._versions.path}/{name}" for name in sorted(older_versions)]

    def _publish(self, source_dir: Location, version: str) -> None:
        (source_dir / f"_{version}").touch()
        if self.location.exists():
            current = self._current_version()
            (self.location / COMMIT_MARKER).touch()
            self.location.move_to(
                self._versions
                / (current[0] if current else f"v00000000-before_{version[:9]}")
            )
        source_dir.move_to(self.location)

    def _current_version(self) -> re.Match | None:
        """Parse the current version from the name of the hidden marker file in the table directory."""
        return next(
            (
                WRITE_NAME_PATTERN.fullmatch(name[1:])
                for name in self.location.glob("_v[0-9]*")
            ),
            None,
        )

    def _find(self, label: str | None = None) -> str | None:
        if label:
            current = self._current_version()
            if current and current["label"] == label:
                return self.path
        elif next(self.location.entries(), None) and not list_started_writes(
            self.location, "a"
        ):
            return self.path
        # Without a label, this recovers the previous version after a crash between the two moves in _publish.
        if archived := next(
            filter_committed_writes(
                self._versions, list_started_writes(self._versions, "v", label)
            ),
            None,
        ):
            return f"{self._versions.path}/{archived[0]}"
        return (
            self.seed
            if not label and self.seed and Location(self.spark, self.seed).exists()
            else None
        )

    def _require_plain(self) -> None:
        visible_entries = (
            name for name in self.location.glob("*") if not name.startswith(("_", "."))
        )
        if (self.location / STREAM_METADATA_DIR).exists():
            raise FolderInUse(
                f"A stream appends to {self.path}, so it cannot be replaced"
            )
        if self.location.is_file() or not all(
            map(_PARQUET_ENTRY.fullmatch, visible_entries)
        ):
            raise FolderInUse(
                f"{self.path} is not a folder of Parquet files, so it cannot be replaced"
            )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )
