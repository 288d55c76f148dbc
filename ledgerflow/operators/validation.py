"""Post-merge reconciliation: verify that staged rows reached the target, and report what changed.

Results are grouped by the ``batch`` columns if given, and otherwise cover all staged rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.predicates import all_of, not_null
from ledgerflow.operators.dedupe import distinct_keys
from ledgerflow.operators.joins import (
    lookup,
    semi_join,
    materialize_for_join,
    anti_join,
)
from ledgerflow.operators.schemas import conform_to_schema
from ledgerflow.operators.skew import apply_per_key

# Keys with more target rows than this are compared by value frequency instead of a row-level join.
MAX_PAIRED_TARGET_ROWS = 16

_STAGED = "_staged"
_HELD = "_held"
_COUNT = "_count"
_CHECKSUM = "_checksum"
_PAIRS = "compared_pairs"


class ValidationFailed(RuntimeError):
    """Raised when an incoming batch or a newly written table fails validation."""


def find_changed_keys(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the keys, including null, whose values or row counts differ between two versions of a table.

    ``change`` is added, removed or changed. ``old_rows`` and ``new_rows`` are the key's row counts in each version.
    """
    combined = old.withColumn("_is_new", F.lit(False)).union(
        conform_to_schema(new, old.schema).withColumn("_is_new", F.lit(True))
    )

    def compare_versions(df: DataFrame) -> DataFrame:
        row_counts = df.groupBy(*old.columns).agg(
            F.count_if(~F.col("_is_new")).alias("_old"),
            F.count_if("_is_new").alias("_new"),
        )
        return row_counts.groupBy(*keys).agg(
            F.sum("_old").alias("old_rows"),
            F.sum("_new").alias("new_rows"),
            F.bool_or(F.col("_old") != F.col("_new")).alias("_differs"),
        )

    change = (
        F.when(F.col("old_rows") == 0, "added")
        .when(F.col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    return (
        apply_per_key(combined, keys, compare_versions)
        .filter("_differs")
        .select(*keys, change.alias("change"), "old_rows", "new_rows")
    )


def check_merged(
    staged: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row with the ``check_inserted`` counts and ``stale_keys``, the present keys whose row sets differ.

    Run this check after every merge. It scans each side once and shuffles only keys and 64-bit row checksums.
    On failure, use ``find_failed_keys`` to identify the keys and ``check_updated`` to identify the columns.
    """
    checksum = _checksum(target, keys)
    staged_checksums = conform_to_schema(staged, target.schema).select(
        *keys, checksum, F.lit(True).alias(_STAGED)
    )
    key_stats = (
        staged_checksums.union(target.select(*keys, checksum, F.lit(False)))
        .groupBy(*keys, _CHECKSUM)
        .agg(
            F.count_if(_STAGED).alias(_STAGED), F.bool_or(~F.col(_STAGED)).alias(_HELD)
        )
        .groupBy(*keys)
        .agg(
            F.sum(_STAGED).alias(_STAGED),
            F.bool_or(_HELD).alias(_HELD),
            F.bool_or((F.col(_STAGED) > 0) != F.col(_HELD)).alias("_differs"),
        )
        .filter(F.col(_STAGED) > 0)
    )
    is_present = not_null(*keys) & F.col(_HELD)
    return key_stats.agg(
        F.count_if(is_present).alias("present_keys"),
        F.count_if(not_null(*keys) & ~F.col(_HELD)).alias("missing_keys"),
        _sum_or_zero(F.when(~not_null(*keys), F.col(_STAGED))).alias("null_key_rows"),
        F.count_if(is_present & F.col("_differs")).alias("stale_keys"),
    )


def find_failed_keys(
    staged: DataFrame, target: DataFrame, keys: Sequence[str], batch: Sequence[str] = ()
) -> DataFrame:
    """Return the staged keys that fail reconciliation, with their ``finding``, ``staged_rows`` and ``target_rows``.

    A key is "missing" if it is null or not in the target, and "different" if its row sets differ, ignoring duplicates.
    """
    checksum = _checksum(target, keys)
    row_count = F.count("*")
    staged_counts = staged.groupBy(*batch, *keys, checksum).agg(
        row_count.alias(_STAGED)
    )
    target_counts = (
        target.filter(not_null(*keys))
        .groupBy(*keys, checksum)
        .agg(row_count.alias(_HELD))
    )
    grouped = staged_counts.join(target_counts, [*keys, _CHECKSUM], "left").groupBy(
        *batch, *keys
    )
    staged_stats = grouped.agg(
        F.sum(_STAGED).alias("staged_rows"),
        row_count.alias("_offered"),
        F.count(_HELD).alias("_found"),
    )
    target_stats = target_counts.groupBy(*keys).agg(
        F.sum(_HELD).alias("target_rows"), row_count.alias(_HELD)
    )
    finding = F.when(F.isnull(_HELD), "missing").when(
        F.col("_found") < F.greatest("_offered", _HELD), "different"
    )
    return (
        staged_stats.join(target_stats, list(keys), "left")
        .select(*batch, *keys, finding.alias("finding"), "staged_rows", "target_rows")
        .fillna(0, ["target_rows"])
        .filter(not_null("finding"))
    )


def check_inserted(
    staged: DataFrame, target: DataFrame, keys: Sequence[str], batch: Sequence[str] = ()
) -> DataFrame:
    """Count the distinct staged keys present in and missing from the target, and the staged rows with a null key.

    ``passed`` is true when a batch has no missing keys and no null keys.
    """
    staged_keys = staged.groupBy(*batch, *keys).agg(F.count("*").alias(_COUNT))
    target_keys = distinct_keys(target, keys).withColumn(_HELD, F.lit(True))
    return (
        staged_keys.join(target_keys, list(keys), "left")
        .groupBy(*batch)
        .agg(
            F.count(_HELD).alias("present_keys"),
            F.count_if(not_null(*keys) & F.col(_HELD).isNull()).alias("missing_keys"),
            _sum_or_zero(F.when(~not_null(*keys), F.col(_COUNT))).alias(
                "null_key_rows"
            ),
        )
        .withColumn(
            "passed", (F.col("missing_keys") == 0) & (F.col("null_key_rows") == 0)
        )
    )


def check_updated(
    staged: DataFrame, target: DataFrame, keys: Sequence[str], batch: Sequence[str] = ()
) -> DataFrame:
    """For each non-key column, count the staged/target row pairs with matching keys and the mismatches among them.

    Comparison is null-safe and NaN equals NaN. The cost stays linear even with duplicate keys on both sides.
    """
    value_cols = [name for name in target.columns if name not in keys]
    target_counts = (
        target.filter(not_null(*keys)).groupBy(*keys).agg(F.count("*").alias(_HELD))
    )
    hot_keys = materialize_for_join(
        target_counts.filter(F.col(_HELD) > MAX_PAIRED_TARGET_ROWS), "crowded-keys"
    )
    if hot_keys.isEmpty():
        return _count_mismatches_by_join(staged, target, keys, batch, value_cols)
    non_hot_mismatches = _count_mismatches_by_join(
        anti_join(staged, hot_keys, keys),
        anti_join(target, hot_keys, keys),
        keys,
        batch,
        value_cols,
    )
    hot_staged = lookup(staged, hot_keys, keys, "inner")
    hot_mismatches = _count_mismatches_by_frequency(
        hot_staged, semi_join(target, hot_keys, keys), keys, batch, value_cols
    )
    return (
        non_hot_mismatches.unionByName(hot_mismatches)
        .groupBy(*batch, "column_name")
        .agg(F.sum(_PAIRS).alias(_PAIRS), F.sum("mismatches").alias("mismatches"))
    )


def _checksum(target: DataFrame, keys: Sequence[str]) -> Column:
    value_cols = [F.col(name) for name in target.columns if name not in keys]
    # xxhash64 skips nulls, so without the null flags, swapping a value with an adjacent null would go undetected.
    return F.xxhash64(*keys, *value_cols, *(col.isNull() for col in value_cols)).alias(
        _CHECKSUM
    )


def _count_mismatches_by_join(
    staged: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    batch: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    joined = lookup(
        staged, target.select(*keys, F.struct(*value_cols).alias(_HELD)), keys
    )
    is_matched = F.col(_HELD).isNotNull()
    mismatch_exprs = [
        F.count_if(
            is_matched & ~F.col(name).eqNullSafe(F.col(f"{_HELD}.{name}"))
        ).alias(name)
        for name in value_cols
    ]
    counts = joined.groupBy(*batch).agg(F.count(_HELD).alias(_PAIRS), *mismatch_exprs)
    by_column = counts.unpivot(
        [*batch, _PAIRS], list(value_cols), "column_name", "mismatches"
    )
    return by_column.select(*batch, "column_name", _PAIRS, "mismatches")


def _count_mismatches_by_frequency(
    staged: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    batch: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Count each staged value's mismatches as its key's target row count minus the target rows with that value."""
    staged_counts = _count_column_values(
        staged, [*batch, *keys, _HELD], value_cols
    ).alias("offered")
    target_counts = _count_column_values(target, keys, value_cols).alias("held")
    join_condition = all_of(
        F.col(f"offered.{name}") == F.col(f"held.{name}")
        for name in (*keys, "column_name", "cell")
    )
    mismatches_per_row = F.col(_HELD) - F.coalesce(f"held.{_COUNT}", F.lit(0))
    return staged_counts.join(target_counts, join_condition, "left").select(
        *(f"offered.{name}" for name in (*batch, "column_name")),
        (F.col(f"offered.{_COUNT}") * F.col(_HELD)).alias(_PAIRS),
        (F.col(f"offered.{_COUNT}") * mismatches_per_row).alias("mismatches"),
    )


def _count_column_values(
    df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Count value frequencies per group and column. Values go in a struct with one field per type to avoid casts."""
    col_types = {name: df.schema[name].dataType for name in value_cols}
    distinct_types = list(dict.fromkeys(col_types.values()))

    def build_cell_struct(name: str) -> Column:
        fields = [
            F.col(name) if dtype == col_types[name] else F.lit(None).cast(dtype)
            for dtype in distinct_types
        ]
        value = F.struct(
            *(field.alias(f"slot_{index}") for index, field in enumerate(fields))
        )
        return F.struct(F.lit(name).alias("column_name"), value.alias("cell"))

    unpivoted = df.select(
        *group_cols, F.inline(F.array(*map(build_cell_struct, value_cols)))
    )
    return unpivoted.groupBy(*group_cols, "column_name", "cell").agg(
        F.count("*").alias(_COUNT)
    )


def _sum_or_zero(counts: Column) -> Column:
    return F.coalesce(F.sum(counts), F.lit(0))
