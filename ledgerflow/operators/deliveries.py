"""Validate delivered CSV lines to catch errors that a permissive, positional read would hide."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ledgerflow.operators.joins import semi_join, materialize_for_join, anti_join
from ledgerflow.sources.csv import PARSERS, parse_csv_lines, parse_csv_record
from ledgerflow.sources.landing import (
    filter_feed_records,
    get_expected_header,
    is_header,
    is_record,
)

# Matches a comma and the following field, whose quoted part may contain commas and escaped characters.
_CSV_FIELD_PATTERN = r',(?:"(?:[^"\\]++|\\.)*+"?)?[^,]*+'


def check_headers(lines: DataFrame, schemas: Mapping[str, StructType]) -> DataFrame:
    """Return each file's header, whether it lists the feed's columns in order, and the file's record count.

    The comparison is case-insensitive. It fails if the header is missing or the feed is not in ``schemas``.
    """
    headers = [get_expected_header(schema).lower() for schema in schemas.values()]
    expected_header = F.try_element_at(
        F.map_from_arrays(F.lit(list(schemas)), F.lit(headers)), F.col("feed")
    )
    # Group by header first so the full scan uses a hash aggregate; max() on a string forces a sort aggregate.
    record_counts = lines.groupBy(
        "feed", "file_name", F.when(is_header(), F.col("line")).alias("header")
    ).agg(F.count_if(is_record()).alias("record_count"))
    return record_counts.groupBy("feed", "file_name").agg(
        F.max("header").alias("header"),
        F.coalesce(F.lower(F.max("header")) == expected_header, F.lit(False)).alias(
            "header_ok"
        ),
        F.sum("record_count").alias("record_count"),
    )


def find_malformed_lines(lines: DataFrame, feed: str, schema: StructType) -> DataFrame:
    """Return a feed's records that parsing would pad, truncate or null out, with the first ``reason`` that applies.

    The reason is ``too_few_fields``, ``too_many_fields`` or, for the leftmost unparseable field,
    ``bad_timestamp`` or ``bad_number``.
    """
    line = F.col("line")
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    # A generator evaluates these once per line; a projection would be inlined into the filter for every field.
    parse_results = F.struct(
        F.regexp_count(F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN)).alias(
            "fields"
        ),
        parse_csv_record(line, string_schema).alias("text"),
        parse_csv_record(line, schema).alias("typed"),
    )
    reason = F.coalesce(
        F.when(F.col("fields") < len(schema), "too_few_fields").when(
            F.col("fields") > len(schema), "too_many_fields"
        ),
        *(
            _parse_error_reason(field)
            for field in schema
            if isinstance(field.dataType, NumericType | TimestampType)
        ),
    )
    return (
        filter_feed_records(lines, feed)
        .select("file_name", "line_no", "line", F.inline(F.array(parse_results)))
        .select("file_name", "line_no", reason.alias("reason"), "line")
        .filter(F.col("reason").isNotNull())
    )


def read_by_header(
    lines: DataFrame, feed: str, schema: StructType, alt_schema: StructType
) -> DataFrame:
    """Parse a feed's records into ``schema``, recovering files whose header matches ``alt_schema``.

    Columns in those files are matched by name, and missing columns are null. A positional read would put their
    values in the wrong columns.
    """
    has_alt_header = (
        (F.col("feed") == feed)
        & is_header()
        & (F.lower("line") == get_expected_header(alt_schema).lower())
    )
    alt_files = materialize_for_join(
        lines.filter(has_alt_header).select("file_name"), "misfiled"
    )
    records = filter_feed_records(lines, feed)
    standard_df = parse_csv_lines(
        anti_join(records, alt_files, ["file_name"]), "line", schema
    )
    recovered_df = parse_csv_lines(
        semi_join(records, alt_files, ["file_name"]), "line", alt_schema
    )
    return standard_df.unionByName(recovered_df, allowMissingColumns=True).select(
        *schema.names
    )


def _parse_error_reason(field: StructField) -> Column:
    raw_value = F.col("text")[field.name]
    parsed_value = (
        PARSERS[field.dataType](raw_value)
        if field.dataType in PARSERS
        else F.col("typed")[field.name]
    )
    reason = "bad_timestamp" if field.dataType == TimestampType() else "bad_number"
    return F.when(raw_value.isNotNull() & parsed_value.isNull(), reason)
