"""Operators for multiple batches in one DataFrame, identified and ordered by the ``batch`` columns.

Exact duplicates within a batch count once. A row is rejected if its key contains a null, or if its batch has a
conflicting row for the same key. All other rows are accepted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.predicates import not_null
from ledgerflow.operators.joins import lookup, materialize_for_join
from ledgerflow.operators.skew import apply_per_key
from ledgerflow.sources.scratch import materialize

REASON = "reason"
NULL_KEY = "null_key"
CONFLICTING_ROWS = "conflicting_rows"

_ROW = "_row"
_AGREES = "_agrees"
_NEEDED = "_needed"


class PendingBatches:
    """Batches waiting to be merged. The constructor validates their rows once and materializes the result."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], batch: Sequence[str]):
        self._rows = rows
        self._keys = keys
        self._batch = batch
        self._verdicts = materialize(
            apply_per_key(rows.filter(not_null(*keys)), keys, self._judge), "verdicts"
        )

    def winners(self) -> DataFrame:
        """Return the latest accepted row for each key, without the batch columns.

        Merging these rows once is equivalent to merging the batches sequentially.
        """
        return self._verdicts.filter(_AGREES).drop(_AGREES, *self._batch)

    def set_aside(self) -> DataFrame:
        """Return the rejected rows with their original values and a ``reason`` column."""
        join_keys = [*self._keys, *self._batch]
        conflicts = self._verdicts.filter(~F.col(_AGREES)).select(
            *join_keys, F.lit(CONFLICTING_ROWS).alias(REASON)
        )
        reason = F.when(not_null(*self._keys), F.col(REASON)).otherwise(NULL_KEY)
        joined_df = lookup(
            self._rows, materialize_for_join(conflicts, "conflicts"), join_keys
        )
        return joined_df.select(*self._rows.columns, reason.alias(REASON)).filter(
            not_null(REASON)
        )

    def _judge(self, rows: DataFrame) -> DataFrame:
        """Return each key's latest accepted row, plus one row per batch with conflicting values for that key."""
        priority_window = Window.partitionBy(*self._keys).orderBy(
            *map(F.desc, (_AGREES, *self._batch))
        )
        should_keep = (F.row_number().over(priority_window) == 1) | ~F.col(_AGREES)
        return (
            _deduplicate_per_batch(rows, self._keys, self._batch)
            .withColumn(_NEEDED, should_keep)
            .filter(_NEEDED)
            .drop(_NEEDED)
        )


def build_version_history(
    rows: DataFrame, keys: Sequence[str], batch: str
) -> DataFrame:
    """Build an SCD Type 2 history per key, with each version valid from ``from_batch`` until ``to_batch``."""
    values = F.struct(*(name for name in rows.columns if name not in (*keys, batch)))
    window = Window.partitionBy(*keys).orderBy(batch)

    def build_versions(df: DataFrame) -> DataFrame:
        accepted_df = _deduplicate_per_batch(df, keys, [batch]).filter(_AGREES)
        changed_df = accepted_df.withColumn(
            _NEEDED, ~values.eqNullSafe(F.lag(values).over(window))
        ).filter(_NEEDED)
        return changed_df.select(
            *(name for name in rows.columns if name != batch),
            F.col(batch).alias("from_batch"),
            F.lead(batch).over(window).alias("to_batch"),
        )

    return apply_per_key(rows.filter(not_null(*keys)), keys, build_versions)


def get_batch_arrival_times(rows: DataFrame, batch: str, loaded_at: str) -> DataFrame:
    """Return each batch with ``arrived_at``, the latest load time of its rows."""
    return rows.groupBy(batch).agg(F.max(loaded_at).alias("arrived_at"))


def find_out_of_order_overwrites(
    rows: DataFrame, keys: Sequence[str], batch: str, loaded_at: str
) -> DataFrame:
    """Return keys with stale values: those whose ``newest_batch`` by name is not their ``last_loaded_batch``."""
    key_batches = rows.filter(not_null(*keys)).select(*keys, batch)
    return (
        lookup(
            key_batches,
            materialize_for_join(
                get_batch_arrival_times(rows, batch, loaded_at), "arrivals"
            ),
            [batch],
            "inner",
        )
        .groupBy(*keys)
        .agg(
            F.max(batch).alias("newest_batch"),
            F.max(F.struct("arrived_at", batch))[batch].alias("last_loaded_batch"),
        )
        .filter(F.col("newest_batch") != F.col("last_loaded_batch"))
    )


def _deduplicate_per_batch(
    rows: DataFrame, keys: Sequence[str], batch: Sequence[str]
) -> DataFrame:
    """Return one row per key and batch, flagged if conflict-free. This caps a key's rows at the number of batches."""
    # A group's rows are identical if its min equals its max, a check that supports partial aggregation.
    values = F.struct(*(name for name in rows.columns if name not in (*keys, *batch)))
    return (
        rows.groupBy(*keys, *batch)
        .agg(F.min(values).alias(_ROW), (F.min(values) == F.max(values)).alias(_AGREES))
        .select(
            *(
                name if name in (*keys, *batch) else f"{_ROW}.{name}"
                for name in rows.columns
            ),
            _AGREES,
        )
    )
