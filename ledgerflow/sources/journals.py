"""Append-only tables. Appends are atomic, do not rewrite existing data, and are idempotent per label."""

import math
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.functions.columns import column
from ledgerflow.operators.joins import anti_join
from ledgerflow.sources.filesystem import Location
from ledgerflow.sources.tables import FolderInUse, Table, TableNotFound, create_empty_df
from ledgerflow.sources.writes import (
    COMMIT_MARKER,
    WRITE_NAME_PATTERN,
    list_started_writes,
    filter_committed_writes,
    next_write_folder,
)

# Minimum number of new writes required to trigger compaction.
WRITES_PER_COMPACTION = 8

_PARTITION_COLUMN = "section"
# Uses sequence number 0 so that a journal's file paths sort in write order.
_COMPACTED_FOLDER = "a00000000"


class Journal:
    """An append-only table stored as a compacted ``Table`` plus a numbered directory for each subsequent write.

    Compacted writes move to a hidden directory, so a recursive Parquet read between writes also sees each row once.

    Rows can be partitioned by section (e.g. month) so that readers can skip listing other partitions. If no
    ``schema`` is given, the schemas of all files are merged.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.path = self.location.path
        self.schema = schema
        self._folded = Table(spark, f"{self.path}/{_COMPACTED_FOLDER}")
        self._retired = self.location / "_retired"

    def exists(self) -> bool:
        return bool(self._current())

    def has(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed."""
        return self._find(label) is not None

    def append(
        self, df: DataFrame, label: str | None = None, section: Column | None = None
    ) -> DataFrame:
        """Append ``df`` and return the written data. ``section`` is a numeric expression to partition by."""
        if not (write_dir := label and self._find(label)):
            if self.location.glob("{*.parquet,*=*}"):
                raise FolderInUse(
                    f"{self.path} holds a plain table, so rows cannot be appended to it"
                )
            self._write(
                df,
                write_dir := next_write_folder(
                    self.location, "a", label, self._last_folded()
                ),
                section,
            )
        return self.spark.read.load(
            write_dir.path, "parquet", df.schema, recursiveFileLookup=True
        )

    def append_missing(self, df: DataFrame) -> None:
        """Append the rows of ``df`` that are not yet in the journal, counting duplicates as ``EXCEPT ALL`` does."""
        if self.exists():
            existing_df = df.limit(0).unionByName(self.read(), allowMissingColumns=True)
            df = df.exceptAll(existing_df.select(*df.columns))
        self.append(df)

    def read(self, sections: Iterable[int] | None = None) -> DataFrame:
        """Read all rows, or only the partitions listed in ``sections``."""
        paths = self._current_paths()
        if sections is None:
            return self._load(paths)
        dir_names = {f"{_PARTITION_COLUMN}={section}" for section in sections}
        pruned_paths = [
            f"{path}/{name}"
            for path in paths
            for name in dir_names & {*Location(self.spark, path).glob("*")}
        ]
        return (
            self._load(pruned_paths)
            if pruned_paths
            else create_empty_df(self.spark, self.schema or self._load(paths).schema)
        )

    def compact(self, section: Column | None = None) -> None:
        """Merge new writes into the compacted table once enough have accumulated. Call this after every append.

        Compaction rewrites the whole table, so it waits for at least sqrt(n) new writes, where n is the number already
        compacted. This bounds both the number of directories to read and the rewrites per row to O(sqrt(n)).
        """
        last_compacted = self._last_folded()
        writes = self._writes_after(last_compacted)
        if len(writes) >= max(
            WRITES_PER_COMPACTION, math.isqrt(int(last_compacted["number"]))
        ):
            df = self._joined(self._current())
            partition_cols = []
            last_compacted = writes[0]
            if section is not None:
                df = df.withColumn(_PARTITION_COLUMN, section)
                partition_cols = [_PARTITION_COLUMN]
            self._folded.replace(
                df.hint("rebalance", *partition_cols), last_compacted[0], partition_cols
            )
            writes = []
        latest_write = (writes or [last_compacted])[0]
        active_dirs = {_COMPACTED_FOLDER, *(write[0] for write in writes)}
        for write in list_started_writes(self.location, "a"):
            if (
                write["number"] <= latest_write["number"]
                and write[0] not in active_dirs
            ):
                (self.location / write[0]).move_to(self._retired / write[0])

    def superseded_paths(self) -> list[str]:
        """Return the directories of failed or already compacted writes, for a retention policy to delete.

        The latest labelled write is retained because a restarted stream uses it to detect a committed micro-batch.
        """
        latest_dir = self._find(None)
        active_paths = set(self._current())
        write_dirs = (
            root / write[0]
            for root in (self.location, self._retired)
            for write in list_started_writes(root, "a")
        )
        older_paths = (
            write_dir.path
            for write_dir in write_dirs
            if latest_dir and write_dir.name < latest_dir.name
        )
        return sorted({*older_paths, *self._folded.superseded_paths()} - active_paths)

    def _find(self, label: str | None) -> Location | None:
        """Find the latest committed write with ``label`` (any write if None), including compacted writes."""
        for root in (self.location, self._retired):
            if write := next(
                filter_committed_writes(root, list_started_writes(root, "a", label)),
                None,
            ):
                return root / write[0]
        return None

    def _last_folded(self) -> re.Match:
        """Return the latest compacted write, whose name is stored as the compacted table's label."""
        if self.location.glob("a????????_since_*"):
            raise FolderInUse(
                f"{self.path} was compacted in an earlier layout, whose rows would be missed"
            )
        return WRITE_NAME_PATTERN.fullmatch(self._folded.label() or _COMPACTED_FOLDER)

    def _writes_after(self, last_write: re.Match) -> list[re.Match]:
        newer_writes = (
            write
            for write in list_started_writes(self.location, "a")
            if write["number"] > last_write["number"]
        )
        return list(filter_committed_writes(self.location, newer_writes))

    def _current(self) -> list[str]:
        """Return the paths of committed, uncompacted writes, newest first, followed by the compacted table's path."""
        last_compacted = self._last_folded()
        paths = [
            f"{self.path}/{write[0]}" for write in self._writes_after(last_compacted)
        ]
        return (
            paths
            if last_compacted[0] == _COMPACTED_FOLDER
            else [*paths, self._folded.data_path(last_compacted[0])]
        )

    def _current_paths(self) -> list[str]:
        if paths := self._current():
            return paths
        raise TableNotFound(f"No table at {self.path}")

    def _joined(self, paths: Sequence[str]) -> DataFrame:
        return self._load(paths)

    def _load(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.load(
            list(paths),
            "parquet",
            self.schema,
            mergeSchema=True,
            recursiveFileLookup=True,
        )

    def _write(
        self, df: DataFrame, write_dir: Location, section: Column | None
    ) -> None:
        if section is None:
            df.write.parquet(write_dir.path)
        else:
            df.withColumn(_PARTITION_COLUMN, section).hint(
                "rebalance", _PARTITION_COLUMN
            ).write.parquet(write_dir.path, None, _PARTITION_COLUMN)
        (write_dir / COMMIT_MARKER).touch()


class ChangeLog(Journal):
    """A merge-on-read table with one row per key, stored as a journal so that upserts write only the changed rows.

    Each append must contain at most one row per key. The latest row for a key is its current state.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = keys

    def current(self) -> DataFrame:
        return self._joined(self._current_paths())

    def _joined(self, paths: Sequence[str]) -> DataFrame:
        *change_paths, base_path = paths
        base_df = self._load([base_path])
        if not change_paths:
            return base_df
        changes_df = self._load(change_paths)
        latest_row = F.max_by(F.struct("*"), "_metadata.file_path").alias("_row")
        latest_df = (
            changes_df.groupBy(*map(column, self.keys)).agg(latest_row).select("_row.*")
        )
        # The base (oldest) directory contains nearly all rows. It is not shuffled as long as the changes are small.
        return anti_join(base_df, changes_df, self.keys).unionByName(latest_df)


def compute_content_label(df: DataFrame, observation: Observation | None = None) -> str:
    """Build a label from an order-independent checksum of ``df``, for writes that have no run ID.

    This scans ``df`` unless ``observation`` captured ``content_checksum_aggregates`` while the data was written.
    """
    metrics = (
        df.agg(*content_checksum_aggregates()).first()
        if observation is None
        else observation.get
    )
    return f"{metrics['rows']}_rows_{int(metrics['hashes'] or 0) % (1 << 64):016x}"


def content_checksum_aggregates() -> list[Column]:
    """Return the row count and hash sum aggregates used by ``compute_content_label``."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38)")
    return [F.count("*").alias("rows"), F.sum(row_hash).alias("hashes")]
