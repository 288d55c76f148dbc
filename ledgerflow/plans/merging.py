"""Merge data into stored tables.

A failed or rejected merge leaves the table unchanged. A merge is skipped if the table already has its ``label``.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from ledgerflow.layouts import BY_CUSTOMER
from ledgerflow.operators.batches import PendingBatches
from ledgerflow.operators.merge import upsert
from ledgerflow.operators.profiling import union_reports
from ledgerflow.operators.schemas import conform_to_schema
from ledgerflow.operators.validation import (
    ValidationFailed,
    check_merged,
    check_updated,
    find_failed_keys,
)
from ledgerflow.session import run_concurrently
from ledgerflow.sources.catalog import Catalog
from ledgerflow.sources.journals import compute_content_label
from ledgerflow.sources.namespace import Namespace
from ledgerflow.sources.staging import BATCH_COLUMN, StagingArea
from ledgerflow.sources.tables import Table, create_empty_df

log = logging.getLogger(__name__)


def merge_into(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    label: str | None = None,
    validate: bool = False,
) -> DataFrame:
    """Upsert ``source_df`` into a table, creating it if it does not exist, and return the stored table.

    Raises ``SchemaMismatch`` or ``AmbiguousMerge`` before anything is written. With ``validate``, the
    written rows must pass ``validate_merge`` before they are committed.
    """
    if label and table.has(label):
        return table.read(label)
    check = partial(validate_merge, source_df, keys=keys) if validate else None
    return table.replace(_merged(table, source_df, keys), label, check=check)


def merge_staging_table(
    namespace: Namespace | Catalog,
    target_name: str,
    staging_name: str,
    keys: Sequence[str] = BY_CUSTOMER,
    update: bool = True,
    insert: bool = True,
) -> DataFrame:
    """Merge a staging table into a target table. Both must exist and have the same columns."""
    target = namespace.table(target_name)
    log.info("Merging %s into %s on %s", staging_name, target_name, ", ".join(keys))
    return target.replace(
        upsert(
            target.read(), namespace.table(staging_name).read(), keys, update, insert
        )
    )


def merge_batches(
    namespace: Namespace,
    table_name: str,
    source_df: DataFrame,
    keys: Sequence[str],
    batch: Sequence[str],
    label: str | None = None,
) -> DataFrame:
    """Merge pending batches, ordered by the ``batch`` columns, in a single rewrite of the table.

    Rows with a null key, and rows that conflict on a key within a batch, are quarantined instead of failing the
    merge. They are written first, so a committed merge always has its rejected rows recorded. Replaying a batch
    does not quarantine its rows again.
    """
    table = namespace.table(table_name)
    if label and table.has(label):
        return table.read(label)
    pending = PendingBatches(source_df, keys, batch)

    def write_quarantine() -> None:
        if batch and not label:
            namespace.quarantine(table_name).append_missing(pending.set_aside())
        else:
            namespace.quarantine(table_name).append(
                pending.set_aside(), label or compute_content_label(source_df)
            )

    merged_df, _ = run_concurrently(
        namespace.spark,
        [lambda: _merged(table, pending.winners(), keys), write_quarantine],
    )
    return table.replace(merged_df, label)


def validate_merge(
    staged: DataFrame, target: DataFrame, keys: Sequence[str] = BY_CUSTOMER
) -> None:
    """Raise ``ValidationFailed`` unless every staged key is in the target with its staged values."""
    metrics = check_merged(staged, target, keys).first()
    if metrics.missing_keys or metrics.null_key_rows:
        raise ValidationFailed(
            f"{metrics.missing_keys} staged keys are not in the target, and {metrics.null_key_rows} staged rows have no key"
        )
    if metrics.stale_keys:
        stale_columns = (
            check_updated(staged, target, keys).filter("mismatches > 0").collect()
        )
        mismatch_summary = ", ".join(
            f"{row.column_name} ({row.mismatches} rows)" for row in stale_columns
        )
        raise ValidationFailed(
            f"The target does not carry the staged values of {mismatch_summary}"
        )
    log.info(
        "All %d staged keys are in the target with their values", metrics.present_keys
    )


def record_failures(
    namespace: Namespace | Catalog,
    target_name: str,
    staging_names: Sequence[str],
    keys: Sequence[str] = BY_CUSTOMER,
) -> DataFrame:
    """Overwrite each staging table's ``find_failed_keys`` results and return the stored rows.

    Results are written to ``<target>_findings/<staging table>``, which is empty if the staging table passes.
    """
    target_df = namespace.table(target_name).read()
    batches = {
        name: conform_to_schema(namespace.table(name).read(), target_df.schema)
        for name in staging_names
    }
    failures_df = find_failed_keys(
        union_reports(batches or {"": target_df.limit(0)}, BATCH_COLUMN),
        target_df,
        keys,
        [BATCH_COLUMN],
    )
    findings = StagingArea(
        namespace.folder(f"{target_name}_findings"),
        schema=failures_df.drop(BATCH_COLUMN).schema,
    )
    for passed_name in batches.keys() - findings.stage_all(failures_df):
        findings.namespace.table(passed_name).replace(
            create_empty_df(namespace.spark, findings.schema)
        )
    return findings.read(list(batches)).select(*failures_df.columns)


def _merged(table: Table, source_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    if not table.exists():
        log.info("Creating %s from its first load", table.path)
        return source_df
    log.info("Merging into %s on %s", table.path, ", ".join(keys))
    return upsert(table.read(), source_df, keys)
