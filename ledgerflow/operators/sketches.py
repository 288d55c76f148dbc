"""Approximate aggregations using mergeable sketches: one scan, bounded memory, and no shuffle of the input rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import column

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
DISTINCT_PRECISION = 14
# A KLL quantile sketch of this size has a rank error of at most about 0.02 percent.
QUANTILE_SKETCH_SIZE = 16_384
# Each scan task emits a sketch. They are merged in this many groups first, so that no task receives them all.
MERGE_GROUPS = 256


def distinct_profile(rows: DataFrame) -> DataFrame:
    """Return one row per column with its exact ``non_null_count`` and a ``distinct_estimate``."""
    col_names = rows.columns
    partial = rows.groupBy(_merge_group()).agg(
        *(
            F.count(column(name)).alias(f"count_{index}")
            for index, name in enumerate(col_names)
        ),
        *(
            _distinct_sketch(name).alias(f"sketch_{index}")
            for index, name in enumerate(col_names)
        ),
    )
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.coalesce(F.sum(f"count_{index}"), F.lit(0)).alias("non_null_count"),
            _distinct_estimate(F.col(f"sketch_{index}")).alias("distinct_estimate"),
        )
        for index, name in enumerate(col_names)
    ]
    return partial.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def approx_rolling_distinct(
    rows: DataFrame, date_col: str, value_col: str, window_days: int
) -> DataFrame:
    """Estimate distinct values per day (``on_day``) and over a rolling window of ``window_days`` (``trailing``).

    Returns one row per day with data, including its ``row_count``. Only the daily sketches are replicated across
    the window, not the input rows.
    """
    partial = rows.groupBy(date_col, _merge_group()).agg(
        F.count("*").alias("rows"), _distinct_sketch(value_col).alias("sketch")
    )
    daily = partial.groupBy(date_col).agg(
        F.sum("rows").alias("rows"), F.hll_union_agg("sketch").alias("sketch")
    )
    same_day = F.col("age") == 0
    return (
        daily.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))))
        .groupBy(F.date_add(date_col, F.col("age")).alias(date_col))
        .agg(
            F.sum(F.when(same_day, F.col("rows"))).alias("row_count"),
            _distinct_estimate(F.when(same_day, F.col("sketch"))).alias("on_day"),
            _distinct_estimate(F.col("sketch")).alias("trailing"),
        )
        .filter(F.col("row_count").isNotNull())
    )


def approx_percentiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return one row per key and ``percentile`` with the exact ``row_count`` and an input value near that rank."""
    sketch = F.kll_sketch_agg_double(value_col, QUANTILE_SKETCH_SIZE)
    partial = rows.groupBy(*keys, _merge_group()).agg(
        F.count("*").alias("rows"), sketch.alias("sketch")
    )
    merged = F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    estimates = F.kll_sketch_get_quantile_double(
        merged, F.lit([percentile / 100 for percentile in percentiles])
    )
    return (
        partial.groupBy(*keys)
        .agg(
            F.sum("rows").alias("row_count"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias(value_col),
        )
        .select(*keys, "row_count", F.explode(value_col).alias("percentile", value_col))
        .select(*keys, "percentile", "row_count", value_col)
    )


def approx_frequent_values(rows: DataFrame, col_name: str, share: float) -> DataFrame:
    """Find values that occur in at least ``share`` of non-null rows, with ``row_estimate`` and exact ``total_rows``.

    Values with a frequency below ``share / 2`` are excluded; those between the two thresholds may be included.
    """
    top_k = math.ceil(2 / share)
    # The count error is at most about 3 / max_tracked of all rows, well within the margin of share / 4.
    max_tracked = 16 * top_k
    partial = (
        rows.select(column(col_name).alias("item"))
        .filter(F.col("item").isNotNull())
        .groupBy(_merge_group())
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(item, {max_tracked})").alias("sketch"),
        )
    )
    # Group by a constant so empty input yields no rows. A global aggregate would fail with no sketches to combine.
    merged = partial.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("total_rows"),
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
        ).alias("top"),
    )
    return (
        merged.select("total_rows", F.inline("top"))
        .filter(F.col("count") >= 0.75 * share * F.col("total_rows"))
        .select(
            F.col("item").alias(col_name),
            F.col("count").alias("row_estimate"),
            "total_rows",
        )
    )


def _merge_group() -> Column:
    return (F.spark_partition_id() % MERGE_GROUPS).alias("_merge_group")


def _distinct_sketch(col_name: str) -> Column:
    # Hash first so the sketch accepts any data type and counts empty strings, which it would otherwise skip.
    return F.hll_sketch_agg(
        F.when(column(col_name).isNotNull(), F.xxhash64(column(col_name))),
        DISTINCT_PRECISION,
    )


def _distinct_estimate(sketches: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))
