"""Data quality reports for stored tables and landing files."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgerflow.layouts import FEEDS
from ledgerflow.operators.deliveries import check_headers, find_malformed_lines
from ledgerflow.operators.profiling import build_quality_report, union_reports
from ledgerflow.operators.rows import preview
from ledgerflow.sources.landing import read_landing_area
from ledgerflow.sources.namespace import Namespace
from ledgerflow.sources.tables import Table
from ledgerflow.specs import TableSpec

log = logging.getLogger(__name__)


def inspect_table(table: Table, key: str | None = None) -> DataFrame:
    """Log a table's schema and five sample rows, and return its row count, null key count and per-column null counts.

    The key defaults to the first column.
    """
    df = table.read()
    log.info("Schema of %s:\n%s", table.path, df.schema.treeString())
    log.info(
        "Sample of %s:\n%s", table.path, "\n".join(map(str, preview(df).collect()))
    )
    return build_quality_report(df, key or df.columns[0])


def inspect_deliveries(
    landing_root: str, reports: Namespace, feeds: Mapping[str, TableSpec] = FEEDS
) -> tuple[DataFrame, DataFrame]:
    """Check the files at ``<landing_root>/<feed>/<file>`` before they are loaded.

    Writes the raw lines to ``landing_lines``, then writes and returns the ``file_headers`` and ``malformed_lines``
    reports.
    """
    landing_df = read_landing_area(reports.spark, landing_root)
    lines_df = reports.table("landing_lines").replace(
        landing_df, partition_by=("feed",)
    )
    headers_df = check_headers(
        lines_df, {feed: spec.schema for feed, spec in feeds.items()}
    )
    malformed_df = union_reports(
        {
            feed: find_malformed_lines(lines_df, feed, spec.schema)
            for feed, spec in feeds.items()
        },
        "feed",
    )
    return reports.table("file_headers").replace(headers_df), reports.table(
        "malformed_lines"
    ).replace(malformed_df)
