"""SQL MERGE implemented with joins, for tables that cannot be updated in place.

Rows match on equal keys, and null keys never match. A matched target row is overwritten with all the values of its
source row, including nulls. Unmatched source rows are inserted. No rows are deleted.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.functions.predicates import not_null
from ledgerflow.operators.dedupe import distinct_keys
from ledgerflow.operators.joins import SkewProbe, lookup, semi_join, pair, anti_join
from ledgerflow.operators.schemas import conform_to_schema
from ledgerflow.operators.skew import estimate_input_bytes, replicate_rows
from ledgerflow.session import MAX_PARTITIONS, SHUFFLE_PARTITIONS
from ledgerflow.sources.scratch import materialize

MAX_KEYS_IN_ERROR = 5
# Minimum Parquet input size that justifies the overhead of a separate task.
MIN_BYTES_PER_TASK = 256 << 10

_STAGED = "_staged"
_HELD = "_held"
_TURN = "_turn"
_AS_BEFORE = "_as_before"


class AmbiguousMerge(ValueError):
    """Raised when multiple source rows match one target row, leaving the merge result undefined."""


class TargetDuplicates(NamedTuple):
    """Per-key and total target row counts for source keys that are duplicated in the target."""

    counts: DataFrame
    total: int


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: bool = True,
    insert: bool = True,
    repeats: TargetDuplicates | None = None,
    target_probe: SkewProbe = None,
    source_probe: SkewProbe = None,
) -> DataFrame:
    """Merge ``source`` into ``target`` and return the result. Both must have the same columns.

    Raises ``AmbiguousMerge`` after a key-only scan, before any full row is moved. If the source has one row per
    key, skip that scan by passing ``repeats`` precomputed for its keys or a superset of them.

    An updated row is a copy of its source row, so the full rows of the two sides are never joined. The result is
    the union of the unmatched target rows, the source rows, and one extra copy for each additional target row of a
    key. If the source's keys are small enough to broadcast, neither side's rows are shuffled.
    """
    source = conform_to_schema(source, target.schema)
    if not update:
        return target.unionByName(anti_join(source, target, keys)) if insert else target

    repeats = repeats or find_repeats(target, source, keys)
    unmatched_df = anti_join(target, source, keys, target_probe)
    merged_df = unmatched_df.unionByName(
        source if insert else semi_join(source, target, keys)
    )
    if not repeats.total:
        return merged_df
    extra_copies = lookup(
        source,
        repeats.counts.select(*keys, (F.col(_HELD) - 1).alias(_HELD)),
        keys,
        "inner",
        source_probe,
    )
    return merged_df.unionByName(replicate_rows(extra_copies, _HELD, repeats.total))


def find_repeats(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> TargetDuplicates:
    """Compute and materialize ``TargetDuplicates`` in one key-only scan, or raise ``AmbiguousMerge``."""
    duplicates = materialize(
        _find_duplicate_matches(target, source, keys), "repeated-keys"
    )
    num_ambiguous_keys, num_duplicate_rows = duplicates.agg(
        F.count_if(F.col(_STAGED) > 1), F.sum(_HELD)
    ).first()
    if num_ambiguous_keys:
        sample_keys = (
            duplicates.filter(F.col(_STAGED) > 1)
            .select(*keys)
            .orderBy(*keys)
            .take(MAX_KEYS_IN_ERROR)
        )
        raise AmbiguousMerge(
            f"Several source rows match one target row for {num_ambiguous_keys} values of {'/'.join(keys)}, "
            f"such as {', '.join('/'.join(map(str, row)) for row in sample_keys)}"
        )
    return TargetDuplicates(duplicates, num_duplicate_rows or 0)


def find_new_keys(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct source keys that a merge would insert, including null keys."""
    return distinct_keys(source, keys).join(
        distinct_keys(target, keys), list(keys), "left_anti"
    )


def find_duplicate_keys(
    source: DataFrame, target: DataFrame, keys: Sequence[str], batch: Sequence[str] = ()
) -> DataFrame:
    """Return keys duplicated within a source batch, with their ``staged_rows`` and ``target_rows`` counts.

    ``blocks_merge`` is true if the key exists in the target; otherwise all its rows would be inserted.
    """
    source_duplicates = (
        source.filter(not_null(*keys))
        .groupBy(*batch, *keys)
        .agg(F.count("*").alias("staged_rows"))
        .filter(F.col("staged_rows") > 1)
    )
    target_counts = target.groupBy(*keys).agg(F.count("*").alias("target_rows"))
    return source_duplicates.join(target_counts, list(keys), "left").select(
        *batch,
        *keys,
        "staged_rows",
        F.coalesce("target_rows", F.lit(0)).alias("target_rows"),
        F.col("target_rows").isNotNull().alias("blocks_merge"),
    )


def build_change_log(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    target_probe: SkewProbe = None,
    source_probe: SkewProbe = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return the changes a merge would make: one row per matched row pair and per unmatched source row.

    Adds ``change_type`` (insert, update or unchanged), ``changed_columns`` for updates, and ``old``, a struct of
    the matched target row's values, to the source columns. Source columns that are not in the target must be
    listed in ``carried``, and are passed through without being compared.
    """
    source = conform_to_schema(
        source, StructType([*target.schema, *(source.schema[name] for name in carried)])
    )
    value_cols = [name for name in target.columns if name not in keys]
    current_df = target.select(*keys, F.struct(*value_cols).alias("old"))
    diff_exprs = [
        F.when(~F.col(name).eqNullSafe(F.col(f"old.{name}")), name)
        for name in value_cols
    ]
    changed_cols = F.when(
        F.col("old").isNotNull(), F.nullif(F.concat_ws(",", *diff_exprs), F.lit(""))
    )
    change_type = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("changed_columns").isNull(), "unchanged")
        .otherwise("update")
    )
    joined_df = pair(source, current_df, keys, "left", source_probe, target_probe)
    return joined_df.withColumn("changed_columns", changed_cols).withColumn(
        "change_type", change_type
    )


def classify_sequential_changes(
    target: DataFrame,
    sources: Sequence[DataFrame],
    keys: Sequence[str],
    target_probe: SkewProbe = None,
    source_probe: SkewProbe = None,
) -> DataFrame:
    """Return (turn, change_type) for each change log row that merging ``sources`` in order would produce.

    ``turn`` is the zero-based index of the source. Each source must have unique, non-null keys. After a merge, all
    rows of a key equal its source row, so a recurring key is compared with that row and the target is read only once.
    """
    if len(sources) == 1:
        changes = build_change_log(target, sources[0], keys, target_probe, source_probe)
        return changes.select(F.lit(0).alias("turn"), "change_type")

    staged_df = reduce(
        DataFrame.unionByName,
        (df.withColumn(_TURN, F.lit(index)) for index, df in enumerate(sources)),
    )
    values = F.struct(*(name for name in target.columns if name not in keys))
    # Null for a key's first occurrence. Struct comparison treats null fields as equal.
    matches_previous = values == F.lag(values).over(
        Window.partitionBy(*keys).orderBy(_TURN)
    )
    staged_df = staged_df.repartition(
        _num_comparison_partitions(target, sources), *keys
    ).withColumn(_AS_BEFORE, matches_previous)
    changes = build_change_log(
        target, staged_df, keys, target_probe, source_probe, carried=[_TURN, _AS_BEFORE]
    )
    change_type = (
        F.when(F.isnull(_AS_BEFORE), F.col("change_type"))
        .when(F.col(_AS_BEFORE), "unchanged")
        .otherwise("update")
    )
    return changes.select(F.col(_TURN).alias("turn"), change_type.alias("change_type"))


def _num_comparison_partitions(target: DataFrame, sources: Sequence[DataFrame]) -> int:
    """Scale the partition count with the backlog, so tasks get no more data than for the largest table alone."""
    sizes = [max(estimate_input_bytes(table), 1) for table in (target, *sources)]
    num_partitions = int(target.sparkSession.conf.get(SHUFFLE_PARTITIONS)) * math.ceil(
        sum(sizes) / max(sizes)
    )
    return min(
        num_partitions, math.ceil(sum(sizes) / MIN_BYTES_PER_TASK), MAX_PARTITIONS
    )


def _find_duplicate_matches(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return keys that exist on both sides and are duplicated on at least one, with each side's row count."""
    tagged_keys = source.select(*keys, F.lit(True).alias(_STAGED)).union(
        target.select(*keys, F.lit(False))
    )
    return (
        tagged_keys.filter(not_null(*keys))
        .groupBy(*keys)
        .agg(
            F.count_if(_STAGED).alias(_STAGED), F.count_if(~F.col(_STAGED)).alias(_HELD)
        )
        .filter((F.least(_STAGED, _HELD) > 0) & (F.greatest(_STAGED, _HELD) > 1))
    )
