"""Curate related tables while enforcing referential integrity."""

from collections.abc import Mapping, Sequence
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerflow.functions.predicates import all_of, is_complete
from ledgerflow.layouts import LAYOUT_A, REFERENCES, TEXT
from ledgerflow.operators.cleaning import KEPT, MISSING_REQUIRED, OUTCOME
from ledgerflow.operators.joins import lookup
from ledgerflow.plans.curation import store_judged
from ledgerflow.session import run_concurrently
from ledgerflow.sources.journals import content_checksum_aggregates
from ledgerflow.sources.namespace import Namespace
from ledgerflow.sources.scratch import materialize
from ledgerflow.specs import Reference, TableSpec

UNKNOWN_PARENT = "unknown_parent"
REJECTED_PARENT = "rejected_parent"

_HAS_VALID_PARENT = "_parent_kept"


def load_with_foreign_key_checks(
    raw_dfs: Mapping[str, DataFrame],
    curated: Namespace,
    layout: Sequence[TableSpec] = LAYOUT_A,
    references: Mapping[str, Reference] = REFERENCES,
) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Overwrite each table with the rows that pass required-value and foreign key checks, and quarantine the rest.

    A rejected row's outcome is ``missing_required`` (null, NaN or empty string), ``unknown_parent`` or
    ``rejected_parent``, so rejections cascade from a customer to their transactions. Returns the stored
    (valid, rejected) DataFrames, keyed by table name.
    """
    specs, classified_dfs = {spec.name: spec for spec in layout}, {}
    # Observe the checksums for the quarantine write labels while materializing the classified rows, to save a scan.
    checksums = {name: Observation() for name in specs}

    def classify(name: str) -> DataFrame:
        reference = references.get(name)
        parent_df = reference and classified_dfs[reference.parent].select(
            specs[reference.parent].key, OUTCOME
        )
        classified_df = _with_outcome(raw_dfs[name], specs[name], reference, parent_df)
        return materialize(
            classified_df.observe(checksums[name], *content_checksum_aggregates()),
            "judged-rows",
        )

    sorter = TopologicalSorter(
        {
            name: [references[name].parent] if name in references else []
            for name in specs
        }
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        classified_dfs |= zip(
            ready,
            run_concurrently(
                curated.spark, [partial(classify, name) for name in ready]
            ),
        )
        sorter.done(*ready)
    write_jobs = [
        partial(store_judged, classified_dfs[name], spec, curated, checksums[name])
        for name, spec in specs.items()
    ]
    return dict(zip(specs, run_concurrently(curated.spark, write_jobs), strict=True))


def _with_outcome(
    df: DataFrame,
    spec: TableSpec,
    reference: Reference | None,
    parent_df: DataFrame | None,
) -> DataFrame:
    non_empty_checks = (
        F.col(name) != ""
        for name in spec.required
        if spec.schema[name].dataType == TEXT
    )
    outcome = F.when(
        ~(is_complete(df.schema, spec.required) & all_of(non_empty_checks)),
        MISSING_REQUIRED,
    )
    if reference is None:
        return df.withColumn(OUTCOME, outcome.otherwise(KEPT))
    parents_by_key = parent_df.toDF(reference.column, OUTCOME).groupBy(reference.column)
    joined_df = lookup(
        df,
        parents_by_key.agg(F.bool_or(F.col(OUTCOME) == KEPT).alias(_HAS_VALID_PARENT)),
        [reference.column],
    )
    outcome = outcome.when(F.isnull(_HAS_VALID_PARENT), UNKNOWN_PARENT).when(
        ~F.col(_HAS_VALID_PARENT), REJECTED_PARENT
    )
    return joined_df.select(*df.columns, outcome.otherwise(KEPT).alias(OUTCOME))
