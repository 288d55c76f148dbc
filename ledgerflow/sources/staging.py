"""Staging tables for a target table: one per batch, named ``<target>_staging_YYYYMMDD_HHMMSS``."""

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from ledgerflow.functions.temporal import resolve_run_time, parse_timestamp
from ledgerflow.layouts import TARGET_NAME, TARGET_SCHEMA, TEXT, fields
from ledgerflow.operators.schemas import conform_to_schema
from ledgerflow.sources.namespace import (
    Namespace,
    encode_table_name_column,
    encode_table_name,
    extract_table_name,
    name_of,
)
from ledgerflow.sources.streams import build_file_stream_reader
from ledgerflow.sources.tables import create_empty_df

BATCH_COLUMN = "staging_table"
ARRIVAL_SCHEMA = fields(staging_table=TEXT, arrived_at=TimestampNTZType())

_RUN_ID_FORMAT = "yyyyMMdd_HHmmss"


def format_run_id(run_time: datetime) -> str:
    """Format a run time as the ID used in table names and labels."""
    return resolve_run_time(run_time).strftime("%Y%m%d_%H%M%S")


class StagingArea:
    """Writes, lists and reads the staged batches for one target table in a namespace."""

    def __init__(
        self,
        namespace: Namespace,
        target_name: str = TARGET_NAME,
        schema: StructType = TARGET_SCHEMA,
    ):
        self.namespace = namespace
        self.target_name = target_name
        self.schema = schema
        self._arrivals = (
            namespace.location / f"_arrivals/{encode_table_name(target_name)}"
        )

    def name_at(self, run_time: datetime) -> str:
        return f"{self.target_name}_staging_{format_run_id(run_time)}"

    def names(self) -> list[str]:
        """Return the names of the target's committed staging tables, oldest first."""
        candidates = (
            name
            for name in self.namespace.names()
            if name.startswith(f"{self.target_name}_staging_")
        )
        return [name for name in candidates if self.namespace.table(name).exists()]

    def stage(
        self, batch: DataFrame, run_time: datetime, label: str | None = None
    ) -> str:
        """Write or overwrite the batch for ``run_time`` and return its table name. Columns must match the target's."""
        name = self.name_at(run_time)
        self.namespace.table(name).replace(conform_to_schema(batch, self.schema), label)
        return name

    def stage_all(self, batches_df: DataFrame) -> list[str]:
        """Write each batch to the table named in its ``staging_table`` column, in one scan. Return the table names."""
        conform_to_schema(batches_df.drop(BATCH_COLUMN), self.schema)
        temp_dir = self.namespace.location / f"_incoming/{uuid.uuid4().hex}"
        df = batches_df.select(
            *self.schema.names,
            encode_table_name_column(F.col(BATCH_COLUMN)).alias("folder"),
        )
        df.write.partitionBy("folder").parquet(temp_dir.path)
        partition_by_table = {
            name_of(partition.removeprefix("folder=")): partition
            for partition in temp_dir.entries()
        }
        for name, partition in partition_by_table.items():
            self.namespace.table(name).adopt(temp_dir / partition)
        return sorted(partition_by_table)

    def read(self, names: Sequence[str]) -> DataFrame:
        """Read the named tables in one scan, with the declared schema plus a ``staging_table`` column."""
        spark = self.namespace.spark
        if not names:
            return create_empty_df(spark, fields(*self.schema, staging_table=TEXT))
        df = spark.read.schema(self.schema).parquet(
            *(self.namespace.table(name).data_path() for name in names)
        )
        return df.withColumn(
            BATCH_COLUMN, extract_table_name(F.col("_metadata.file_path"))
        )

    def inventory(self, names: Sequence[str], key: str = "customer_id") -> DataFrame:
        """Return each non-empty table's staging time (parsed from its name), row count and distinct key count."""
        staged_at = parse_timestamp(
            F.right(BATCH_COLUMN, F.lit(len(_RUN_ID_FORMAT))), _RUN_ID_FORMAT
        )
        return (
            self.read(names)
            .groupBy(BATCH_COLUMN)
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct(key).alias("distinct_keys"),
            )
            .select(
                BATCH_COLUMN, staged_at.alias("staged_at"), "row_count", "distinct_keys"
            )
        )

    def announce(self, arrivals_df: DataFrame) -> None:
        """Publish (staging_table, arrived_at) events to ``stream_arrivals`` for tables that are already staged."""
        conform_to_schema(arrivals_df, ARRIVAL_SCHEMA).repartition(1).write.parquet(
            self._arrivals.path, mode="append"
        )

    def deliver(self, batch: DataFrame, run_time: datetime) -> str:
        """Stage a batch and publish an arrival event with the current time."""
        name = self.stage(batch, run_time)
        now = F.lit(resolve_run_time().replace(tzinfo=None).isoformat()).cast(
            "timestamp_ntz"
        )
        self.announce(
            self.namespace.spark.range(1).select(
                F.lit(name).alias(BATCH_COLUMN), now.alias("arrived_at")
            )
        )
        return name

    def stream_arrivals(self) -> DataFrame:
        """Read the arrival events as a stream.

        Streaming the data files directly could expose a partial batch; an event always refers to a complete one.
        """
        self._arrivals.make_folder()
        return build_file_stream_reader(self.namespace.spark, ARRIVAL_SCHEMA).parquet(
            self._arrivals.path
        )
