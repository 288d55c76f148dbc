"""Schema validation and staging of incoming batches."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.profiling import union_reports
from ledgerflow.operators.schemas import compare_schemas, conform_to_schema
from ledgerflow.sources.namespace import Namespace

log = logging.getLogger(__name__)


def stage_compatible_batches(
    namespace: Namespace, target_name: str, candidates: Mapping[str, DataFrame]
) -> DataFrame:
    """Write each candidate that matches the target schema to ``<target>_<candidate>``, in the target's column order.

    Other candidates are rejected and their mismatched columns logged. Returns one row per candidate with the
    counts of missing, extra and mistyped columns, whether it was accepted, and the number of rows written.
    """
    schema = namespace.table(target_name).read().schema
    reports = {}
    for name, df in candidates.items():
        difference = compare_schemas(df.schema, schema)
        if difference:
            log.warning("%s is refused by %s; %s", name, target_name, difference)
            staged = df.limit(0)
        else:
            staged = namespace.table(f"{target_name}_{name}").replace(
                conform_to_schema(df, schema)
            )
        reports[name] = staged.agg(
            F.lit(len(difference.missing)).alias("missing_columns"),
            F.lit(len(difference.extra)).alias("extra_columns"),
            F.lit(len(difference.mistyped)).alias("mistyped_columns"),
            F.lit(not difference).alias("admitted"),
            F.count("*").alias("rows_admitted"),
        )
    return union_reports(reports, "candidate")
