"""Skew-tolerant running sums and lag for groups of any size.

A window function sorts each group in a single task. This module instead range-partitions groups into slices at
sampled boundaries, applies the window per slice, and joins a small carryover table with the values from earlier
slices. Because the boundaries are sampled from the data, a group is split evenly even if all its rows fall on
one day. The choice of boundaries does not affect the result.

The input is scanned several times, so materialize it first if it is expensive to compute.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ledgerflow.functions.columns import evaluate_once
from ledgerflow.functions.predicates import all_of
from ledgerflow.operators.skew import MIN_SLICES, get_rows_per_slice

# Also limits the size of the broadcast carryover table, which has at most three rows per boundary.
MAX_SLICE_BOUNDARIES = 40_000
SLICES_PER_TASK = 3

_POSITION = "_position"
_GROUP = "_group"
_SLICE = "_slice"
_SALT = "_salt"
_CARRIED = "_carried"


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running sum of ``value_col`` per group as ``output_col``. Rows tied in ``order`` get the same sum."""
    sliced, num_boundaries = _assign_range_slices(df, keys, order)
    if not num_boundaries:
        return df.withColumn(
            output_col, F.sum(value_col).over(Window.partitionBy(*keys).orderBy(*order))
        )

    # Rows equal to a boundary need no sorting among themselves, so any number of them can be salted across tasks.
    on_boundary = F.col(_SLICE) % 2 == 1
    slice_window = Window.partitionBy(*keys).orderBy(_SLICE)
    preceding_sum = F.sum(value_col).over(
        slice_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = _aggregate_per_slice(
        sliced, keys, F.sum(value_col).alias(value_col)
    ).withColumn(
        _CARRIED,
        F.when(on_boundary, F.sum(value_col).over(slice_window)).otherwise(
            preceding_sum
        ),
    )
    local_sum = F.when(
        ~on_boundary,
        F.sum(value_col).over(Window.partitionBy(*keys, _SLICE, _SALT).orderBy(*order)),
    )
    salted = sliced.withColumn(_SALT, F.when(on_boundary, F.spark_partition_id()))
    summed = _repartition_by_slice(
        salted, num_boundaries, *keys, _SLICE, _SALT
    ).withColumn(output_col, local_sum)
    total = F.coalesce(F.col(_CARRIED) + F.col(output_col), _CARRIED, output_col)
    return _join_carryover(summed, carryover, keys).select(
        *df.columns, total.alias(output_col)
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a struct with the ``order`` columns of the previous row in the group. ``order`` must have no ties."""
    sort_key = F.struct(*order)
    sliced, num_boundaries = _assign_range_slices(df, keys, order)
    if not num_boundaries:
        return df.withColumn(
            output_col, F.lag(sort_key).over(Window.partitionBy(*keys).orderBy(*order))
        )

    carryover = _aggregate_per_slice(
        sliced, keys, F.max(sort_key).alias(output_col)
    ).withColumn(
        _CARRIED, F.lag(output_col).over(Window.partitionBy(*keys).orderBy(_SLICE))
    )
    local_lag = F.lag(sort_key).over(Window.partitionBy(*keys, _SLICE).orderBy(*order))
    lagged = _repartition_by_slice(sliced, num_boundaries, *keys, _SLICE).withColumn(
        output_col, local_lag
    )
    return _join_carryover(lagged, carryover, keys).select(
        *df.columns, F.coalesce(output_col, _CARRIED).alias(output_col)
    )


def _assign_range_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return ``df`` with slice IDs and the number of boundaries, or ``(df, 0)`` if it fits in one task."""
    row_count = df.count()
    slice_size = get_rows_per_slice(df)
    if row_count < MIN_SLICES * slice_size:
        return df, 0
    with_position = df.withColumn(
        _POSITION, F.struct(F.xxhash64(*keys).alias(_GROUP), *order)
    )
    sample = with_position.select(_POSITION).sample(
        fraction=min(1 / slice_size, MAX_SLICE_BOUNDARIES / 2 / row_count), seed=2
    )
    json_boundaries = [
        row[0]
        for row in sample.orderBy(_POSITION)
        .select(F.to_json(_POSITION))
        .take(MAX_SLICE_BOUNDARIES)
    ]
    # JSON keeps the boundaries as one literal in the query plan, instead of one expression node per value.
    boundaries = F.sort_array(
        F.from_json(
            F.lit(f"[{','.join(json_boundaries)}]"),
            ArrayType(sample.schema[0].dataType),
        )
    )
    return with_position.withColumn(
        _SLICE, evaluate_once(_slice_id(boundaries, len(json_boundaries)))
    ).drop(_POSITION), len(json_boundaries)


def _slice_id(boundaries: Column, num_boundaries: int) -> Column:
    """Compute a row's slice ID by binary search over the sorted ``boundaries``.

    A group with no boundary falls entirely in slice 0. In other groups the ID is positive and increases with the
    sort order: odd for rows equal to a boundary, and even for rows between boundaries.
    """
    position = F.col(_POSITION)

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, index + step - 1) <= position, index + step
        ).otherwise(index)

    def to_slice_id(index: Column) -> Column:
        lower = F.get(boundaries, index - 1)
        upper = F.get(boundaries, index)
        group_is_split = position[_GROUP].isin(lower[_GROUP], upper[_GROUP])
        return (
            F.when(lower == position, 2 * index + 1)
            .when(group_is_split, 2 * index + 2)
            .otherwise(0)
        )

    step_sizes = F.lit([1 << bit for bit in range(num_boundaries.bit_length(), -1, -1)])
    return F.aggregate(step_sizes, F.lit(0), advance, to_slice_id)


def _repartition_by_slice(
    sliced: DataFrame, num_boundaries: int, *columns: str
) -> DataFrame:
    """Repartition to a few slices per task. The explicit count stops AQE from coalescing them into one partition."""
    return sliced.repartition(math.ceil(num_boundaries / SLICES_PER_TASK), *columns)


def _aggregate_per_slice(
    sliced: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    return sliced.filter(F.col(_SLICE) > 0).groupBy(*keys, _SLICE).agg(agg_expr)


def _join_carryover(
    df: DataFrame, carryover: DataFrame, keys: Sequence[str]
) -> DataFrame:
    key_aliases = {
        key: f"_carried_{index}" for index, key in enumerate([*keys, _SLICE])
    }
    carryover = carryover.select(
        *(F.col(key).alias(alias) for key, alias in key_aliases.items()), _CARRIED
    )
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    return df.join(F.broadcast(carryover), join_condition, "left")
