"""The landing table: raw CSV files stored as one row per line (file_name, line_no, feed, line)."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.sources.csv import parse_csv_lines
from ledgerflow.sources.scratch import materialize

# Lines never contain line breaks, so using those as the special characters makes the CSV writer emit lines verbatim.
_RAW_LINE_OPTIONS = dict(
    sep="\r",
    quote="\n",
    comment="\n",
    ignoreLeadingWhiteSpace=False,
    ignoreTrailingWhiteSpace=False,
)


def read_landing_area(spark: SparkSession, root: str) -> DataFrame:
    """Build the landing table from the files at ``<root>/<feed>/<file>``.

    Large files are read in parallel splits. Each task numbers its own lines, and only the per-split line counts
    are combined to compute each split's offset within its file.
    """
    split_keys = ["file_path", "file_block_start"]
    text_df = spark.read.text(f"{root}/*/*").select(
        *(f"_metadata.{name}" for name in split_keys),
        F.monotonically_increasing_id().alias("id"),
        "value",
    )
    lines = materialize(text_df, "lines")
    split_stats = lines.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.max("id").alias("last_id")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    # A plus sign is literal in a URI path, so escape it to stop url_decode from turning it into a space.
    file_name = F.url_decode(
        F.replace(F.substring_index("file_path", "/", -2), F.lit("+"), F.lit("%2B"))
    )
    offsets = split_stats.select(
        *split_keys,
        file_name.alias("file_name"),
        (last_line_no - F.col("last_id")).alias("offset"),
    )
    return lines.join(offsets, split_keys).select(
        "file_name",
        (F.col("id") + F.col("offset")).alias("line_no"),
        F.substring_index("file_name", "/", 1).alias("feed"),
        F.col("value").alias("line"),
    )


def get_expected_header(schema: StructType) -> str:
    """Return the expected CSV header line for ``schema``."""
    return ",".join(schema.names)


def is_header() -> Column:
    return F.col("line_no") == 1


def is_record() -> Column:
    """Return a predicate matching lines that are neither headers nor blank."""
    return ~is_header() & (F.trim("line") != "")


def filter_feed_records(lines: DataFrame, feed: str) -> DataFrame:
    return lines.filter((F.col("feed") == feed) & is_record())


def read_feed(lines: DataFrame, feed: str, schema: StructType) -> DataFrame:
    """Parse a feed's records directly from the landing table, without writing intermediate files."""
    return parse_csv_lines(filter_feed_records(lines, feed), "line", schema)


def lay_out_feed(lines: DataFrame, feed: str, schema: StructType, folder: str) -> None:
    """Write a feed's records, byte for byte, to a new directory of CSV files with headers.

    Records are independent of their source file and of each other, so each task writes its own partition with the
    expected header. This avoids a shuffle and splits a very large input file into smaller ones.
    """
    records = filter_feed_records(lines, feed).select(
        F.col("line").alias(get_expected_header(schema))
    )
    records.write.options(header=True, **_RAW_LINE_OPTIONS).csv(folder)
