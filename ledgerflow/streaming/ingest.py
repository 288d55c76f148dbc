"""Streaming CSV ingestion and data quality monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.predicates import is_complete
from ledgerflow.operators.cleaning import curate, unparseable_dates
from ledgerflow.operators.profiling import null_count
from ledgerflow.sources.csv import stream_csv
from ledgerflow.sources.tables import Table
from ledgerflow.specs import TableSpec
from ledgerflow.streaming.sinks import append_to_folder, overwrite_with_aggregate

FILES_PER_BATCH = 10_000


def ingest_csv(
    spark: SparkSession,
    landing_dir: str,
    spec: TableSpec,
    output_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append the curated rows of each file in ``landing_dir`` to ``output_dir`` as Parquet, exactly once.

    Files must appear atomically, for example by being moved into place.
    """
    if spec.unique:
        raise ValueError(
            "An append cannot keep keys unique; merge the deliveries instead"
        )
    raw_df = stream_csv(
        spark, landing_dir, spec.schema, maxFilesPerTrigger=str(FILES_PER_BATCH)
    )
    return append_to_folder(curate(raw_df, spec), output_dir, checkpoint_dir, every)


def monitor_quality(
    raw_df: DataFrame,
    spec: TableSpec,
    delivery_column: str,
    table: Table,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain counts of rows, null keys, incomplete rows and unparseable dates, grouped by ``delivery_column``."""
    metrics_df = raw_df.groupBy(delivery_column).agg(
        F.count("*").alias("row_count"),
        null_count(spec.key).alias("null_key_rows"),
        F.count_if(~is_complete(raw_df.schema, spec.required)).alias("rejected_rows"),
        F.sum(unparseable_dates(spec)).alias("unparseable_dates"),
    )
    return overwrite_with_aggregate(metrics_df, table, checkpoint_dir, every)
