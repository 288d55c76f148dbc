"""Exactly-once sinks.

``checkpoint_dir`` must be on shared storage and stay the same across restarts. ``every`` is the trigger interval.
If it is omitted, the query processes all available data and the call blocks until it terminates. With an interval
such as ``"5 minutes"``, the query keeps running and the call returns immediately.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerflow.session import SHUFFLE_PARTITIONS, temporarily
from ledgerflow.sources.filesystem import Location
from ledgerflow.sources.tables import STREAM_METADATA_DIR, FolderInUse, Table

# Every partition of an aggregate writes a state file in every micro-batch, however few groups it holds.
MAX_STATE_PARTITIONS = 16


def append_to_folder(
    stream_df: DataFrame, output_dir: str, checkpoint_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append to a Parquet directory, where Spark tracks committed files in its own metadata log."""
    location = Location(stream_df.sparkSession, output_dir)
    if any(location.entries()) and not (location / STREAM_METADATA_DIR).exists():
        raise FolderInUse(
            f"{output_dir} holds rows that no stream wrote, which the log of a stream would hide"
        )
    return _start_query(
        stream_df.writeStream.format("parquet").option("path", output_dir),
        checkpoint_dir,
        every,
    )


def overwrite_with_aggregate(
    aggregate_df: DataFrame, table: Table, checkpoint_dir: str, every: str | None = None
) -> StreamingQuery:
    """Overwrite ``table`` with a streaming aggregate after every micro-batch.

    There is no watermark, so late data is always included. This suits low-cardinality grouping keys, such as days.
    """

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        if table.has(batch_label):
            # A replayed batch is not written again, but Spark must still run it to commit the aggregation state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.replace(batch_df, batch_label)

    spark = aggregate_df.sparkSession
    num_partitions = min(int(spark.conf.get(SHUFFLE_PARTITIONS)), MAX_STATE_PARTITIONS)
    writer = aggregate_df.writeStream.outputMode("complete").foreachBatch(
        _with_batch_label(write_batch)
    )
    return _start_query(
        writer,
        checkpoint_dir,
        every,
        temporarily(spark, SHUFFLE_PARTITIONS, num_partitions),
    )


def for_each_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``write_batch(batch_df, batch_label)`` for every micro-batch.

    The last micro-batch may be replayed after a restart. It keeps its label, so writes under that label are idempotent.
    """
    return _start_query(
        stream_df.writeStream.foreachBatch(_with_batch_label(write_batch)),
        checkpoint_dir,
        every,
    )


def _with_batch_label(
    write_batch: Callable[[DataFrame, str], object],
) -> Callable[[DataFrame, int], None]:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint directory, so include the query ID to keep labels unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, f"{query_id}-{batch_id}")

    return process_batch


def _start_query(
    writer: DataStreamWriter,
    checkpoint_dir: str,
    every: str | None,
    conf_context: AbstractContextManager | None = None,
) -> StreamingQuery:
    """Start a streaming query, which snapshots the session configuration at startup."""
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with conf_context or nullcontext():
        query = triggered_writer.option("checkpointLocation", checkpoint_dir).start()
    if not every:
        query.awaitTermination()
    return query
