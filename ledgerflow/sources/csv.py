"""Read and write CSV files with a header row and an explicit schema.

Fields are mapped by position, with no schema inference. Malformed records are kept: missing fields and unparseable
values become null, and extra fields are ignored. Lines containing only spaces, tabs or other control characters are
skipped. Empty fields are read as null, while spaces and the literal NULL are read as strings. Inside double quotes,
commas are literal and a backslash escapes a quote.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ledgerflow.functions.columns import column
from ledgerflow.functions.money import parse_number
from ledgerflow.functions.temporal import parse_loose_timestamp
from ledgerflow.sources.streams import build_file_stream_reader

ROWS_PER_FILE = 1_000_000

# Spark's CSV reader is too lenient with these types, so they are read as strings and parsed afterwards.
PARSERS = {TimestampType(): parse_loose_timestamp, DoubleType(): parse_number}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    multi_line: bool = False,
    check_header: bool = False,
) -> DataFrame:
    """Read a CSV file or a directory of CSV files.

    ``multi_line`` allows line breaks in quoted fields but limits parallelism to one task per file. ``check_header``
    fails the job if a file's header does not match the schema.
    """
    reader = spark.read.options(
        header=True, multiLine=multi_line, enforceSchema=not check_header
    )
    return _apply_parsers(reader.schema(_to_read_schema(schema)).csv(path), schema)


def stream_csv(
    spark: SparkSession, folder: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream the CSV files that land in ``folder``. ``options`` are passed to Spark's file source."""
    return _apply_parsers(
        build_file_stream_reader(
            spark, _to_read_schema(schema), header=True, **options
        ).csv(folder),
        schema,
    )


def parse_csv_lines(lines: DataFrame, line_col: str, schema: StructType) -> DataFrame:
    """Parse a column of CSV records exactly as ``read_csv`` would parse them from a file."""
    return _apply_parsers(
        lines.select(F.inline(F.array(parse_csv_record(column(line_col), schema)))),
        schema,
    )


def parse_csv_record(line: Column, schema: StructType) -> Column:
    """Parse a CSV record into a struct, leaving fields whose type is in ``PARSERS`` as strings."""
    return F.from_csv(
        line,
        ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" for f in _to_read_schema(schema)
        ),
    )


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` to a new directory of CSV files, each with a header and at most ``ROWS_PER_FILE`` records.

    All values round-trip when read with ``multi_line``, except that empty strings become null.
    """
    double_cols = [
        field.name for field in rows.schema if field.dataType == DoubleType()
    ]
    formatted = {
        name: F.replace(column(name).cast("string"), F.lit("Infinity"), F.lit("Inf"))
        for name in double_cols
    }
    (rows.withColumns(formatted) if formatted else rows).write.options(
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        timeZone="UTC",
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(folder)


def _to_read_schema(schema: StructType) -> StructType:
    return StructType(
        [
            StructField(f.name, StringType()) if f.dataType in PARSERS else f
            for f in schema
        ]
    )


def _apply_parsers(rows: DataFrame, schema: StructType) -> DataFrame:
    parsed = {
        field.name: PARSERS[field.dataType](field.name)
        for field in schema
        if field.dataType in PARSERS
    }
    return rows.withColumns(parsed) if parsed else rows
