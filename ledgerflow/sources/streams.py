"""Helpers for reading directories with the Structured Streaming file source."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# By default Spark skips files over a week older than the newest it has seen, and moved files keep their old mtime.
_UNLIMITED_FILE_AGE = "365000d"


def build_file_stream_reader(
    spark: SparkSession, schema: StructType, **options: str | bool
) -> DataStreamReader:
    """Build a reader that picks up new files regardless of age. ``options`` are passed to Spark's file source."""
    return spark.readStream.schema(schema).options(
        maxFileAge=_UNLIMITED_FILE_AGE, **options
    )
