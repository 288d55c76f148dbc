"""Merge staging tables sequentially and record each merge's row counts in an audit log."""

import hashlib
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerflow.functions.predicates import not_null
from ledgerflow.layouts import BY_CUSTOMER, TEXT, fields
from ledgerflow.operators.batches import PendingBatches
from ledgerflow.operators.dedupe import distinct_keys
from ledgerflow.operators.merge import find_repeats, classify_sequential_changes, upsert
from ledgerflow.operators.schemas import (
    SchemaMismatch,
    compare_schemas,
    conform_to_schema,
)
from ledgerflow.operators.skew import HotKeys, find_hot_keys
from ledgerflow.plans.merging import validate_merge
from ledgerflow.session import run_concurrently
from ledgerflow.sources.catalog import Catalog, CatalogTable
from ledgerflow.sources.journals import Journal
from ledgerflow.sources.namespace import Namespace
from ledgerflow.sources.staging import BATCH_COLUMN
from ledgerflow.sources.tables import create_empty_df

# Maps each merge metric to the change type it counts.
_CHANGE_TYPE_BY_METRIC = {
    "rows_inserted": "insert",
    "rows_changed": "update",
    "rows_unchanged": "unchanged",
}
MERGE_LOG_SCHEMA = fields(
    staging_table=TEXT,
    **dict.fromkeys(
        ["rows_set_aside", *_CHANGE_TYPE_BY_METRIC, "target_rows"], LongType()
    ),
)


def merge_in_order(
    tables: Catalog | Namespace,
    target_name: str,
    staging_names: Sequence[str],
    keys: Sequence[str] = BY_CUSTOMER,
) -> DataFrame:
    """Merge the staging tables that are not yet merged, and return the log row for each of ``staging_names``.

    A missing table or a schema mismatch raises before any merge starts. Rows with a null key and conflicting rows
    with the same key are quarantined. Each merge is validated before it is committed. The quarantine, the log
    (``<target>_merge_log``) and the target are each written once per staging table, so an interrupted run can
    safely be rerun.
    """
    target = tables.table(target_name)
    merge_log = tables.journal(f"{target_name}_merge_log", MERGE_LOG_SCHEMA)
    schema = target.read().schema
    staging_dfs = {name: tables.table(name).read() for name in staging_names}
    for name, df in staging_dfs.items():
        if schema_diff := compare_schemas(df.schema, schema):
            raise SchemaMismatch(schema_diff, name)

    # Classifying a batch does not depend on the target, so it can run concurrently. The writes must be sequential.
    pending = {
        name: conform_to_schema(df, schema)
        for name, df in staging_dfs.items()
        if not target.has(_make_merge_label(name))
    }
    batches = run_concurrently(
        tables.spark,
        [partial(PendingBatches, df, keys, batch=[]) for df in pending.values()],
    )
    if pending:
        _merge_pending_batches(
            tables,
            target_name,
            merge_log,
            dict(zip(pending, batches, strict=True)),
            keys,
        )
    if not staging_dfs:
        return create_empty_df(tables.spark, MERGE_LOG_SCHEMA)
    return merge_log.read().filter(F.col(BATCH_COLUMN).isin(list(staging_dfs)))


def _merge_pending_batches(
    tables: Catalog | Namespace,
    target_name: str,
    merge_log: Journal,
    batches: Mapping[str, PendingBatches],
    keys: Sequence[str],
) -> None:
    """Merge the classified batches in order. Each merge reads the target to rewrite it and to validate the result.

    Accepted rows have unique keys, so a merge preserves the row count of existing keys and adds one row per new key.
    The target's duplicate keys, hot keys and row count are therefore computed once, before the first merge, as are
    the change counts of all batches. A bucketed or skewed target is compared one batch at a time instead: its join
    has a fixed number of tasks, and combining the batches would make each task larger.
    """
    target = tables.table(target_name)
    target_df = target.read()
    staged_keys = distinct_keys(
        reduce(DataFrame.unionByName, (batch.winners() for batch in batches.values())),
        keys,
    )
    duplicates, hot_keys, target_rows = run_concurrently(
        tables.spark,
        [
            partial(find_repeats, target_df, staged_keys, keys),
            partial(find_hot_keys, target_df, keys),
            target_df.count,
        ],
    )
    # Rows with a null key are rewritten but excluded from the comparison.
    non_null_hot_keys = hot_keys and find_hot_keys(
        target_df.filter(not_null(*keys)), keys
    )
    no_hot_keys = HotKeys(hot_keys.fields)
    compare_per_batch = non_null_hot_keys or (
        isinstance(target, CatalogTable) and target.is_bucketed()
    )
    metrics = {}

    for name, batch in batches.items():
        accepted_df = batch.winners()
        label = _make_merge_label(name)
        rejected_df = tables.quarantine(target_name).append(
            batch.set_aside().withColumn(BATCH_COLUMN, F.lit(name)), label
        )
        if name not in metrics:
            metrics = _count_changes(
                target_df,
                {name: batch} if compare_per_batch else batches,
                keys,
                non_null_hot_keys,
            )
        target_rows += metrics[name]["rows_inserted"]
        merge_log.append(
            _build_log_row(
                rejected_df,
                staging_table=name,
                target_rows=target_rows,
                **metrics[name],
            ),
            label,
        )
        merged_df = upsert(
            target_df,
            accepted_df,
            keys,
            repeats=duplicates,
            target_probe=hot_keys,
            source_probe=no_hot_keys,
        )
        target_df = target.replace(
            merged_df, label, check=partial(validate_merge, accepted_df, keys=keys)
        )


def _make_merge_label(staging_name: str) -> str:
    return hashlib.sha256(staging_name.encode()).hexdigest()[:24]


def _count_changes(
    target_df: DataFrame,
    batches: Mapping[str, PendingBatches],
    keys: Sequence[str],
    hot_keys: HotKeys,
) -> dict[str, dict[str, int]]:
    """Count the rows each batch will insert, update or leave unchanged once the preceding batches are merged."""
    accepted_dfs = [batch.winners() for batch in batches.values()]
    changes_df = classify_sequential_changes(
        target_df, accepted_dfs, keys, hot_keys, HotKeys(hot_keys.fields)
    )
    count_exprs = (
        F.count_if(
            (F.col("turn") == index) & (F.col("change_type") == change_type)
        ).alias(f"{metric}_{index}")
        for index in range(len(batches))
        for metric, change_type in _CHANGE_TYPE_BY_METRIC.items()
    )
    counts = changes_df.agg(*count_exprs).first()
    return {
        name: {metric: counts[f"{metric}_{index}"] for metric in _CHANGE_TYPE_BY_METRIC}
        for index, name in enumerate(batches)
    }


def _build_log_row(rejected_df: DataFrame, **values: str | int) -> DataFrame:
    count_df = rejected_df.distinct().agg(F.count("*").alias("rows_set_aside"))
    log_df = count_df.withColumns(
        {name: F.lit(value) for name, value in values.items()}
    )
    return log_df.select(
        *(F.col(field.name).cast(field.dataType) for field in MERGE_LOG_SCHEMA)
    )
