"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from itertools import compress
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerflow.operators.skew import ROWS_PER_SLICE, SMALL_INPUT_BYTES
from ledgerflow.session import temporarily

# Force large-input code paths on small data: a few rows make a hot key, and auto-broadcast is disabled.
LARGE_INPUT_CONF = {
    ROWS_PER_SLICE: "3",
    SMALL_INPUT_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

BANK_TABLES = (
    "raw_accounts raw_customers raw_loan_payments raw_loans raw_transactions "
    "account_updates balance_target balance_staging landing_lines"
).split()

_SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int"}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the Spark session."""
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(temporarily(spark, name, value))
        yield


def connect_duckdb(data_dir: str | Path):
    """Return a DuckDB connection with the bank tables registered as views."""
    connection = duckdb.connect()
    for name in BANK_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def to_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    """Convert tuples to an Arrow table. Naive timestamps are treated as UTC."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive UTC datetimes."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in df.toArrow().columns
    ]
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates. Tolerates float error from summation order."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``df`` has the same column names, types and rows as ``sql`` returns in DuckDB."""
    connection = connect_duckdb(data_dir)
    sql_schema = connection.sql(f"DESCRIBE {sql}").fetchall()
    assert df.dtypes == [
        (name, _SPARK_TYPE_NAMES.get(dtype, dtype.lower()))
        for name, dtype, *_ in sql_schema
    ]
    assert_rows(df, connection.sql(sql).fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame collected, counted or written within the block."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(df):
            plans.append(get_physical_plan(df))
            return action(df)

        return wrapper

    write = property(with_plan_capture(df_class.write.fget))
    with patch.multiple(
        df_class,
        collect=with_plan_capture(df_class.collect),
        count=with_plan_capture(df_class.count),
        write=write,
    ):
        yield plans


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_sizes = [
        size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def failing(rows: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that raises as soon as any row is evaluated."""
    return rows.where(F.raise_error("the job was stopped").isNull())


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-6) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key that compares exact floats last, since their trailing digits may differ between results."""
    float_mask = [type(value) is float and not math.isnan(value) for value in row]
    floats = list(compress(row, float_mask))
    other_values = [
        "" if is_float else repr(value)
        for value, is_float in zip(row, float_mask, strict=True)
    ]
    return other_values, [round(value, 4) for value in floats], floats
