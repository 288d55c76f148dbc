"""Per-key sums. Nulls are ignored, an all-null group sums to null, and any NaN makes the sum NaN.

Pass a decimal column for totals that do not depend on the order of addition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.predicates import not_null
from ledgerflow.operators.joins import lookup, salt_join_sides
from ledgerflow.operators.skew import find_hot_keys

_WHOLE = "_whole"


def sum_by(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return one row per key with the sum of ``value_col``."""
    return df.groupBy(*keys).agg(F.sum(value_col).alias(output_col))


def with_group_total(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    how: str = "left",
) -> DataFrame:
    """Add the group total to each row. Rows with a null key get a null total, or are dropped if ``how="inner"``.

    Uses an aggregate and a salted join, because a window would move all rows of a key into one task.
    """
    return lookup(df, sum_by(df, keys, value_col, output_col), keys, how)


def join_with_group_total(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Inner join on ``keys`` and append the per-key total of ``value_col``, computed over ``left`` only.

    Each side is shuffled once, because the window for the total reuses the join's partitioning. Hot keys are
    salted across slices, so their totals are aggregated separately and broadcast, at one row per hot key.
    """
    left = left.filter(not_null(*keys))
    right = right.filter(not_null(*keys))
    hot_keys = find_hot_keys(left, keys)
    salted = salt_join_sides(left, right, hot_keys, find_hot_keys(right, keys))
    left_with_total = salted.left.withColumn(
        output_col, F.sum(value_col).over(Window.partitionBy(*salted.on))
    )
    joined = salted._replace(left=left_with_total).join("inner")
    other_cols = [name for name in joined.columns if name != output_col]
    if not hot_keys:
        return joined.select(*other_cols, output_col)
    hot_totals = sum_by(left.filter(hot_keys.holds_row()), keys, value_col, _WHOLE)
    return joined.join(F.broadcast(hot_totals), list(keys), "left").select(
        *other_cols, F.coalesce(_WHOLE, output_col).alias(output_col)
    )
