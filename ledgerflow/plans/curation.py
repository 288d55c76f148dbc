"""Load raw CSV files into curated Parquet tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.layouts import LAYOUT_A
from ledgerflow.operators.cleaning import (
    KEPT,
    OUTCOME,
    parse_temporal_columns,
    curate,
    classify_rows,
)
from ledgerflow.operators.validation import ValidationFailed
from ledgerflow.plans.merging import merge_batches
from ledgerflow.session import run_concurrently
from ledgerflow.sources.csv import read_csv
from ledgerflow.sources.journals import compute_content_label
from ledgerflow.sources.namespace import Namespace
from ledgerflow.sources.scratch import materialize, new_scratch_path
from ledgerflow.sources.tables import Table
from ledgerflow.specs import Conversion, TableSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadOptions:
    """Parsing and validation options for a CSV load.

    ``multi_line`` allows line breaks inside quoted fields. ``check_header`` fails the load if the header does not
    match the schema, and ``strict_dates`` fails it if a date does not match its pattern. A load also fails if it
    drops more than ``max_dropped_share`` of its rows, which catches files with the wrong layout.
    """

    multi_line: bool = False
    check_header: bool = False
    strict_dates: bool = False
    max_dropped_share: float = 1.0


PERMISSIVE_OPTIONS = LoadOptions()


@dataclass(frozen=True)
class LoadResult:
    """The stored curated table and the row counts observed during the write."""

    rows: DataFrame
    rows_read: int
    rows_written: int


def delivery_path(raw_root: str, spec: TableSpec) -> str:
    """Return the path of a table's raw CSV file or directory."""
    return f"{raw_root}/{spec.name}.csv"


def csv_to_curated(
    spark: SparkSession,
    raw_path: str,
    curated_path: str,
    schema: StructType,
    required: Sequence[str] = (),
    conversions: Sequence[Conversion] = (),
    name: str = "table",
    options: LoadOptions = PERMISSIVE_OPTIONS,
) -> LoadResult:
    """Load any CSV source: drop rows missing a required value, parse dates and overwrite the curated table."""
    return load_table(
        TableSpec(name, schema, required, conversions),
        raw_path,
        Table(spark, curated_path),
        options,
    )


def load_table(
    spec: TableSpec,
    raw_path: str,
    table: Table,
    options: LoadOptions = PERMISSIVE_OPTIONS,
    label: str | None = None,
) -> LoadResult:
    """Overwrite ``table`` with the curated rows from ``raw_path``, loading and counting them in a single scan."""
    if label and table.has(label):
        raise ValueError(f"{table.path} was already loaded as {label}")
    read_metrics = Observation()
    write_metrics = Observation()
    row_count = F.count("*").alias("rows")

    def check_drop_rate(_: DataFrame) -> None:
        rows_read = read_metrics.get["rows"]
        rows_dropped = read_metrics.get["rows"] - write_metrics.get["rows"]
        if rows_dropped > options.max_dropped_share * rows_read:
            raise ValidationFailed(
                f"Loading {raw_path} would drop {rows_dropped} of its {rows_read} rows"
            )

    raw_df = read_csv(
        table.spark, raw_path, spec.schema, options.multi_line, options.check_header
    )
    df = curate(
        raw_df.observe(read_metrics, row_count), spec, options.strict_dates
    ).observe(write_metrics, row_count)
    load = LoadResult(
        table.replace(df, label, check=check_drop_rate),
        read_metrics.get["rows"],
        write_metrics.get["rows"],
    )
    log.info(
        "%s: %d rows read, %d kept and written to %s",
        spec.name,
        load.rows_read,
        load.rows_written,
        table.path,
    )
    return load


def load_layout(
    spark: SparkSession,
    raw_root: str,
    curated_root: str,
    layout: Sequence[TableSpec] = LAYOUT_A,
    options: LoadOptions = PERMISSIVE_OPTIONS,
) -> dict[str, LoadResult]:
    """Concurrently load ``<raw_root>/<table>.csv`` into ``<curated_root>/<table>`` for every table in a layout.

    Each table is replaced atomically, so an interrupted run leaves no partial tables and can safely be rerun.
    """
    curated = Namespace(spark, curated_root)
    jobs = [
        partial(
            load_table,
            spec,
            delivery_path(raw_root, spec),
            curated.table(spec.name),
            options,
        )
        for spec in layout
    ]
    return {
        spec.name: load
        for spec, load in zip(layout, run_concurrently(spark, jobs), strict=True)
    }


def load_incremental(
    spec: TableSpec,
    raw_path: str,
    curated: Namespace,
    options: LoadOptions = PERMISSIVE_OPTIONS,
) -> DataFrame:
    """Upsert new and changed rows into a curated table by primary key, creating the table if it does not exist.

    Conflicting rows with the same key are quarantined. Returns the stored table.
    """
    increment = load_table(
        spec,
        raw_path,
        Table(curated.spark, new_scratch_path(curated.spark, "delivery")),
        options,
    )
    return merge_batches(curated, spec.name, increment.rows, [spec.key], batch=[])


def load_with_quarantine(
    raw_df: DataFrame, spec: TableSpec, curated: Namespace
) -> tuple[DataFrame, DataFrame]:
    """Overwrite a curated table and quarantine each rejected row with its original values and its outcome.

    Rejected rows are written first so that none are silently lost. Reloading the same data does not quarantine
    them again. Returns the stored (valid, rejected) DataFrames.
    """
    return store_judged(
        materialize(classify_rows(raw_df, spec), "judged-rows"), spec, curated
    )


def store_judged(
    judged: DataFrame,
    spec: TableSpec,
    curated: Namespace,
    observed: Observation | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Like ``load_with_quarantine``, for raw rows that already have an ``outcome`` column.

    ``observed`` optionally supplies precomputed checksum metrics.
    """
    is_valid = F.col(OUTCOME) == KEPT
    rejected_df = curated.quarantine(spec.name).append(
        judged.filter(~is_valid), compute_content_label(judged, observed)
    )
    valid_df = curated.table(spec.name).replace(
        parse_temporal_columns(judged.filter(is_valid).drop(OUTCOME), spec.conversions)
    )
    return valid_df, rejected_df
