"""Deduplication by key.

Row selection is deterministic, so reruns and task retries produce the same result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import ColumnOrName, column
from ledgerflow.operators.skew import HotKeys, apply_per_key

_ROW, _SALT = "_row", "_salt"


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys, treating nulls as equal."""
    return df.select(*keys).distinct()


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName] = (),
    summaries: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the first row per key, ordered by ``order`` and then the non-key columns (ascending, nulls first).

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before the shuffle.
    ``summaries`` adds named aggregates over all the key's rows in the same pass.
    """
    summaries = summaries or {}
    sort_cols = [
        column(sort_col).alias(f"_rank_{index}") for index, sort_col in enumerate(order)
    ]
    first_row = F.min(F.struct(*sort_cols, *_non_key_columns(df, keys))).alias(_ROW)
    deduped_df = df.groupBy(*keys).agg(
        first_row, *(summary.alias(name) for name, summary in summaries.items())
    )
    return deduped_df.select(
        *(name if name in keys else f"{_ROW}.{name}" for name in df.columns), *summaries
    )


def flag_first_per_key(
    df: DataFrame, keys: Sequence[str], flag_col: str, order: Sequence[Column] = ()
) -> DataFrame:
    """Add a boolean ``flag_col`` marking the one row per key that ``deduplicate_by_key`` would return."""
    sort_cols = [*order, *_non_key_columns(df, keys)] or keys

    def is_first(*salt_cols: ColumnOrName) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy(*keys, *salt_cols).orderBy(*sort_cols)
            )
            == 1
        )

    def flag_with_salting(skewed_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        # Rank within each salt bucket, so that only the buckets' first rows are shuffled to a single task.
        salted_df = hot_keys.scatter(skewed_df, _SALT).withColumn(
            flag_col, is_first(_SALT)
        )
        return salted_df.withColumn(
            flag_col, F.col(flag_col) & is_first(F.when(~F.col(flag_col), F.col(_SALT)))
        ).drop(_SALT)

    return apply_per_key(
        df,
        keys,
        lambda unskewed_df: unskewed_df.withColumn(flag_col, is_first()),
        flag_with_salting,
    )


def _non_key_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in df.columns if name not in keys]
