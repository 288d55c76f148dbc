"""Row-level filters and projections. None of these require a shuffle."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame

from ledgerflow.functions.columns import ColumnOrName, column, evaluate_once
from ledgerflow.functions.predicates import all_of, is_complete
from ledgerflow.functions.temporal import run_time_literal


def require(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows in which any of ``columns`` is null or NaN."""
    return df.filter(is_complete(df.schema, columns))


def filter_null_rows(df: DataFrame, col_name: str) -> DataFrame:
    """Return the rows in which ``col_name`` is null."""
    return df.filter(column(col_name).isNull())


def filter_valid_rows(df: DataFrame, conditions: Sequence[Column]) -> DataFrame:
    """Return the rows that satisfy every condition. A condition that evaluates to null counts as false."""
    return df.filter(all_of(conditions))


def parse_or_drop(df: DataFrame, col_name: str, parsed: Column) -> DataFrame:
    """Replace a column with its ``parsed`` value and drop the rows where the result is null."""
    return df.withColumn(col_name, evaluate_once(parsed)).filter(
        column(col_name).isNotNull()
    )


def project(df: DataFrame, columns: Mapping[str, ColumnOrName]) -> DataFrame:
    """Select the given columns, aliasing each to its key in the mapping."""
    return df.select(*(column(expr).alias(name) for name, expr in columns.items()))


def derive_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns, all computed from the input. Replaced columns keep their position."""
    return df.withColumns(dict(columns)) if columns else df


def with_load_timestamp(
    df: DataFrame, load_time: datetime | None = None, output_col: str = "last_updated"
) -> DataFrame:
    """Add a load timestamp, defaulting to now. It is a literal, so every action on the result sees the same value."""
    return derive_columns(df, {output_col: run_time_literal(load_time)})


def preview(
    df: DataFrame, num_rows: int = 5, order: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return the first ``num_rows`` rows by ``order``. Without it, rows are arbitrary and the scan stops early."""
    return (df.orderBy(*order) if order else df).limit(num_rows)
