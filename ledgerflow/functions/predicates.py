"""Row-level predicates on column values."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from ledgerflow.functions.columns import ColumnOrName, column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    conditions = list(conditions)
    return reduce(operator.and_, conditions) if conditions else F.lit(True)


def not_null(*columns: ColumnOrName) -> Column:
    """Check that all the given columns are non-null. NaN counts as non-null."""
    return all_of(column(name).isNotNull() for name in columns)


def is_complete(schema: StructType, required_columns: Iterable[str]) -> Column:
    """Check that none of ``required_columns`` is null or NaN.

    Uses separate null checks because, unlike ``dropna``, they are pushed down to the Parquet scan.
    """
    required_columns = list(required_columns)
    float_columns = [
        name
        for name in required_columns
        if isinstance(schema[name].dataType, DoubleType | FloatType)
    ]
    return all_of(
        [
            not_null(*required_columns),
            *(~F.isnan(column(name)) for name in float_columns),
        ]
    )


def is_finite(name: ColumnOrName) -> Column:
    """Check that the value is neither NaN nor infinite."""
    return F.abs(column(name)) < math.inf


def is_positive(name: ColumnOrName) -> Column:
    """Check that the value is greater than zero, which in Spark's ordering includes NaN.

    NaN is checked explicitly because Parquet statistics omit it: ``> 0`` alone may skip a row group containing NaN.
    """
    return (column(name) > 0) | F.isnan(column(name))


def null_flag(name: str) -> Column:
    """Return the column's name if its value is null, otherwise null."""
    return F.when(column(name).isNull(), F.lit(name))
