"""Command-line interface for running the jobs from a shell or scheduler."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.functions.temporal import resolve_run_time
from ledgerflow.layouts import (
    ACCOUNTS,
    BY_ACCOUNT,
    BY_CUSTOMER,
    LAYOUT_A,
    LAYOUTS,
    TARGET_NAME,
    TARGET_SCHEMA,
)
from ledgerflow.operators.merge import AmbiguousMerge
from ledgerflow.operators.schemas import SchemaMismatch
from ledgerflow.operators.validation import ValidationFailed, find_changed_keys
from ledgerflow.plans import gold
from ledgerflow.plans.curation import (
    LoadOptions,
    delivery_path,
    load_incremental,
    load_layout,
)
from ledgerflow.plans.daily import run_daily
from ledgerflow.plans.linking import load_with_foreign_key_checks
from ledgerflow.plans.merge_log import merge_in_order
from ledgerflow.plans.merging import merge_batches, merge_staging_table, record_failures
from ledgerflow.plans.nightly import STAGES, NightlyRun
from ledgerflow.plans.quality import inspect_deliveries, inspect_table
from ledgerflow.queries import (
    cleaning,
    curation,
    predictions,
    quality,
    reports,
    streams,
    warehouse,
)
from ledgerflow.queries import gold as gold_queries
from ledgerflow.session import build_session, tune_shuffle_partitions
from ledgerflow.sources.bank import BankTables
from ledgerflow.sources.catalog import Catalog
from ledgerflow.sources.csv import read_csv
from ledgerflow.sources.journals import Journal
from ledgerflow.sources.namespace import Namespace
from ledgerflow.sources.staging import BATCH_COLUMN, StagingArea
from ledgerflow.sources.tables import FolderInUse, Table, TableNotFound
from ledgerflow.streaming.balances import CustomerTotals, merge_staged_batches
from ledgerflow.streaming.ingest import ingest_csv
from ledgerflow.streaming.jobs import STREAMS, BankStream

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

GOLD_BUILDERS = {
    gold.ACCOUNT_TOTALS: gold.build_account_totals,
    gold.BALANCE_SNAPSHOT: gold.build_balance_snapshot,
    gold.DISTINCT_ACCOUNT_TOTALS: gold.build_distinct_account_totals,
}
GRAINS = {"customer": BY_CUSTOMER, "account": BY_ACCOUNT}
TABLE_NAMES = [spec.name for spec in LAYOUT_A]
MAX_DISPLAY_ROWS = 40

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        cleaning,
        curation,
        gold_queries,
        predictions,
        quality,
        reports,
        streams,
        warehouse,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

OPTIONS = {
    "--data": dict(
        required=True, help="folder that holds the bank's tables as <name>.parquet"
    ),
    "--raw": dict(
        required=True,
        help="folder that holds <table>.csv, as a file or a folder of files",
    ),
    "--curated": dict(required=True, help="folder of the curated tables"),
    "--gold": dict(required=True, help="folder of the gold tables"),
    "--warehouse": dict(
        required=True, help="folder of the target and its staging tables"
    ),
    "--target": dict(
        default=TARGET_NAME, help="name of the target table (default: %(default)s)"
    ),
    "--staging": dict(required=True, help="name of the staging table"),
    "--grain": dict(
        choices=GRAINS,
        default="customer",
        help="what a target row stands for (default: %(default)s)",
    ),
    "--layout": dict(
        choices=LAYOUTS,
        default="a",
        help="layout of the CSV files (default: %(default)s)",
    ),
    "--at": dict(
        type=datetime.fromisoformat,
        help="time of the run in ISO format, UTC unless stated (default: now)",
    ),
    "--progress": dict(
        required=True, help="folder in which the stream records how far it has come"
    ),
    "--every": dict(
        help="keep running at this interval, such as '5 minutes', instead of stopping when caught up"
    ),
    "--multi-line": dict(
        action="store_true", help="allow line breaks inside quoted fields"
    ),
    "--check-header": dict(
        action="store_true", help="fail on a header that does not fit the schema"
    ),
    "--strict-dates": dict(
        action="store_true", help="fail on a date that does not fit its pattern"
    ),
    "--max-dropped": dict(
        type=float,
        default=1.0,
        help="fail if a greater share of the rows is dropped, such as 0.1",
    ),
    "--output": dict(
        help="table to replace with the result (default: show its first rows)"
    ),
}
LOAD_OPTIONS = ("--multi-line", "--check-header", "--strict-dates", "--max-dropped")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command. Return 0 on success, or 1 if the job rejected its input or failed validation."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerflow").setLevel(logging.INFO)
    spark = spark or build_session(f"ledgerflow {arguments.command}")
    tune_shuffle_partitions(spark, _get_input_paths(spark, arguments))
    try:
        arguments.run(spark, arguments)
    except (
        AmbiguousMerge,
        FolderInUse,
        SchemaMismatch,
        TableNotFound,
        ValidationFailed,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _check_deliveries(spark: SparkSession, arguments: Arguments) -> None:
    """Write header and malformed-line reports for landed files. Fail on a header mismatch."""
    headers_df, malformed_df = inspect_deliveries(
        arguments.landing, Namespace(spark, arguments.output)
    )
    malformed_df.groupBy("feed", "reason").count().orderBy("feed", "reason").show(
        MAX_DISPLAY_ROWS, truncate=False
    )
    if mismatch_count := headers_df.filter("NOT header_ok").count():
        raise ValidationFailed(
            f"{mismatch_count} files lack their feed's header; see file_headers in {arguments.output}"
        )


def _curate(spark: SparkSession, arguments: Arguments) -> None:
    """Load raw CSV files into curated tables."""
    specs = [
        spec for spec in LAYOUTS[arguments.layout] if spec.name in arguments.tables
    ]
    curated = Namespace(spark, arguments.curated)
    options = _build_load_options(arguments)
    if arguments.incremental:
        for spec in specs:
            load_incremental(spec, delivery_path(arguments.raw, spec), curated, options)
    else:
        load_layout(spark, arguments.raw, curated.path, specs, options)


def _curate_linked(spark: SparkSession, arguments: Arguments) -> None:
    """Load all five tables from CSV with foreign key checks, and quarantine invalid rows."""
    layout = LAYOUTS[arguments.layout]
    raw_dfs = {
        spec.name: read_csv(
            spark, delivery_path(arguments.raw, spec), spec.schema, arguments.multi_line
        )
        for spec in layout
    }
    load_with_foreign_key_checks(raw_dfs, Namespace(spark, arguments.curated), layout)


def _ingest(spark: SparkSession, arguments: Arguments) -> None:
    """Append newly landed CSV files to a curated Parquet directory, each exactly once."""
    spec = next(
        spec for spec in LAYOUTS[arguments.layout] if spec.name == arguments.table
    )
    ingest_csv(
        spark,
        arguments.landing,
        spec,
        arguments.output,
        arguments.progress,
        arguments.every,
    ).awaitTermination()


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Incrementally update a table with the transactions or account changes received since the last run."""
    bank = BankTables(spark, arguments.data)
    output = Namespace(spark, arguments.gold)
    start_query = getattr(
        BankStream(bank, output, arguments.progress, arguments.every), arguments.table
    )
    start_query().awaitTermination()


def _totals(spark: SparkSession, arguments: Arguments) -> None:
    """Output the current customer totals maintained by 'stream customer_totals'."""
    _write_or_show(
        CustomerTotals(Namespace(spark, arguments.gold)).read(), arguments.output
    )


def _quality(spark: SparkSession, arguments: Arguments) -> None:
    """Report a table's schema, five sample rows, row count, null keys and null counts per column."""
    inspect_table(Table(spark, arguments.path), arguments.key).show(truncate=False)


def _gold(spark: SparkSession, arguments: Arguments) -> None:
    """Build gold tables from the curated accounts and customers."""
    for name in arguments.tables:
        GOLD_BUILDERS[name](
            Namespace(spark, arguments.curated), Namespace(spark, arguments.gold)
        )


def _create_target(spark: SparkSession, arguments: Arguments) -> None:
    """Create an empty target table if it does not exist."""
    _get_warehouse(spark, arguments).table(arguments.target).create_if_absent(
        TARGET_SCHEMA
    )


def _stage(spark: SparkSession, arguments: Arguments) -> None:
    """Write a Parquet batch to a staging table, publish it for merging, and print its name."""
    print(
        _get_staging_area(spark, arguments).deliver(
            Table(spark, arguments.path).read(), resolve_run_time(arguments.at)
        )
    )


def _merge(spark: SparkSession, arguments: Arguments) -> None:
    """Merge one staging table into the target."""
    merge_staging_table(
        _get_warehouse(spark, arguments),
        arguments.target,
        arguments.staging,
        GRAINS[arguments.grain],
    )


def _merge_in_order(spark: SparkSession, arguments: Arguments) -> None:
    """Merge staging tables sequentially, each only once, and output the merge log."""
    tables = _get_warehouse(spark, arguments)
    keys = GRAINS[arguments.grain]
    _write_or_show(
        merge_in_order(tables, arguments.target, arguments.staging, keys),
        arguments.output,
    )


def _validate(spark: SparkSession, arguments: Arguments) -> None:
    """Validate that the target contains a staging table's rows, and record the keys that fail."""
    tables = _get_warehouse(spark, arguments)
    keys = GRAINS[arguments.grain]
    failures_df = record_failures(tables, arguments.target, [arguments.staging], keys)
    if counts := failures_df.groupBy("finding").count().collect():
        summary = " and ".join(
            f"{count} {finding}" for finding, count in sorted(counts)
        )
        raise ValidationFailed(
            f"Staged keys: {summary}; see {tables.folder(f'{arguments.target}_findings').path}"
        )


def _catch_up(spark: SparkSession, arguments: Arguments) -> None:
    """Merge all staging tables into the target at once, using the latest batch for each key."""
    staging = _get_staging_area(spark, arguments)
    merge_batches(
        staging.namespace,
        arguments.target,
        staging.read(staging.names()),
        GRAINS[arguments.grain],
        [BATCH_COLUMN],
    )


def _merge_arrivals(spark: SparkSession, arguments: Arguments) -> None:
    """Merge the staging tables published since the last run."""
    staging = _get_staging_area(spark, arguments)
    merge_staged_batches(
        staging, arguments.progress, GRAINS[arguments.grain], arguments.every
    ).awaitTermination()


def _daily(spark: SparkSession, arguments: Arguments) -> None:
    """Stage the curated balances, merge them into the target and validate it."""
    curated = Namespace(spark, arguments.curated)
    namespace = Namespace(spark, arguments.warehouse)
    run_daily(
        curated,
        namespace,
        resolve_run_time(arguments.at),
        arguments.target,
        GRAINS[arguments.grain],
    )


def _nightly(spark: SparkSession, arguments: Arguments) -> None:
    """Run the pipeline from raw CSV to the validated target. Pass the same --at to resume an interrupted run."""
    namespaces = [
        Namespace(spark, path)
        for path in (arguments.curated, arguments.gold, arguments.warehouse)
    ]
    pipeline = NightlyRun(
        arguments.raw,
        *namespaces,
        resolve_run_time(arguments.at),
        arguments.target,
        _build_load_options(arguments),
    )
    pipeline.run(arguments.until)


def _superseded(spark: SparkSession, arguments: Arguments) -> None:
    """Print a table's superseded data directories."""
    for store in (Table(spark, arguments.path), Journal(spark, arguments.path)):
        for path in store.superseded_paths():
            print(path)


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a predefined query."""
    _write_or_show(QUERIES[arguments.name](spark, arguments.data), arguments.output)


def _sql(spark: SparkSession, arguments: Arguments) -> None:
    """Run Spark SQL against the tables in a directory."""
    tables = Namespace(spark, arguments.folder, seeds=arguments.folder)
    _write_or_show(tables.sql(arguments.statement), arguments.output)


def _diff(spark: SparkSession, arguments: Arguments) -> None:
    """List the keys whose rows differ between two tables, or between two versions of a table."""
    old_df, new_df = (
        Table(spark, path).read() for path in (arguments.older, arguments.path)
    )
    _write_or_show(find_changed_keys(old_df, new_df, arguments.keys), arguments.output)


def _get_input_paths(spark: SparkSession, arguments: Arguments) -> list[str]:
    """Return the data paths of a command's main inputs."""
    paths = [
        path
        for name, path in vars(arguments).items()
        if name in ("raw", "landing", "folder", "data", "path")
    ]
    tables = [Table(spark, path) for path in paths]
    if "curated" in arguments:
        tables.append(Namespace(spark, arguments.curated).table(ACCOUNTS.name))
    if vars(arguments).get("warehouse"):
        tables.append(Namespace(spark, arguments.warehouse).table(arguments.target))
    return [table.data_path() for table in tables if table.exists()]


def _write_or_show(df: DataFrame, table_path: str | None) -> None:
    if table_path:
        Table(df.sparkSession, table_path).replace(df)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_load_options(arguments: Arguments) -> LoadOptions:
    return LoadOptions(
        arguments.multi_line,
        arguments.check_header,
        arguments.strict_dates,
        arguments.max_dropped,
    )


def _get_warehouse(spark: SparkSession, arguments: Arguments) -> Namespace | Catalog:
    return (
        Catalog(spark) if arguments.catalog else Namespace(spark, arguments.warehouse)
    )


def _get_staging_area(spark: SparkSession, arguments: Arguments) -> StagingArea:
    return StagingArea(Namespace(spark, arguments.warehouse), arguments.target)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Arguments], None], *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        return subparser

    def add_warehouse_options(
        subparser: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        group = subparser.add_mutually_exclusive_group(required=True)
        group.add_argument("--warehouse", help=OPTIONS["--warehouse"]["help"])
        group.add_argument(
            "--catalog",
            action="store_true",
            help="take names as database.table in Spark's catalog",
        )
        return subparser

    check_parser = add_command("check-deliveries", _check_deliveries)
    check_parser.add_argument(
        "--landing", required=True, help="folder that holds <feed>/<file>"
    )
    check_parser.add_argument(
        "--output", required=True, help="folder of the report tables"
    )

    curate_parser = add_command(
        "curate", _curate, "--raw", "--curated", "--layout", *LOAD_OPTIONS
    )
    curate_parser.add_argument(
        "--tables",
        nargs="+",
        choices=TABLE_NAMES,
        default=TABLE_NAMES,
        help="default: all five",
    )
    curate_parser.add_argument(
        "--incremental",
        action="store_true",
        help="merge by primary key instead of replacing",
    )

    add_command(
        "curate-linked",
        _curate_linked,
        "--raw",
        "--curated",
        "--layout",
        "--multi-line",
    )

    ingest_parser = add_command("ingest", _ingest, "--layout", "--progress", "--every")
    ingest_parser.add_argument("table", choices=TABLE_NAMES)
    ingest_parser.add_argument(
        "--landing", required=True, help="folder in which the CSV files land"
    )
    ingest_parser.add_argument(
        "--output", required=True, help="Parquet folder to append to"
    )

    add_command(
        "stream", _stream, "--data", "--gold", "--progress", "--every"
    ).add_argument("table", choices=STREAMS)
    add_command("totals", _totals, "--gold", "--output")

    quality_parser = add_command("quality", _quality)
    quality_parser.add_argument("path", help="a table, or plain Parquet data")
    quality_parser.add_argument("--key", help="the key column (default: the first)")

    gold_parser = add_command("gold", _gold, "--curated", "--gold")
    gold_parser.add_argument(
        "--tables",
        nargs="+",
        choices=GOLD_BUILDERS,
        default=GOLD_BUILDERS,
        help="default: all three",
    )

    add_warehouse_options(add_command("create-target", _create_target, "--target"))
    add_command("stage", _stage, "--warehouse", "--target", "--at").add_argument(
        "path", help="the batch, as Parquet"
    )
    add_warehouse_options(
        add_command("merge", _merge, "--target", "--staging", "--grain")
    )
    add_warehouse_options(
        add_command("validate", _validate, "--target", "--staging", "--grain")
    )
    in_order_parser = add_warehouse_options(
        add_command(
            "merge-in-order", _merge_in_order, "--target", "--grain", "--output"
        )
    )
    in_order_parser.add_argument(
        "staging", nargs="+", help="names of the staging tables"
    )
    add_command("catch-up", _catch_up, "--warehouse", "--target", "--grain")
    add_command(
        "merge-arrivals",
        _merge_arrivals,
        "--warehouse",
        "--target",
        "--grain",
        "--progress",
        "--every",
    )
    add_command(
        "daily", _daily, "--curated", "--warehouse", "--target", "--grain", "--at"
    )

    nightly_parser = add_command(
        "nightly",
        _nightly,
        "--raw",
        "--curated",
        "--gold",
        "--warehouse",
        "--target",
        "--at",
        *LOAD_OPTIONS,
    )
    nightly_parser.add_argument(
        "--until", choices=STAGES, default=STAGES[-1], help="stop after this stage"
    )

    add_command("superseded", _superseded).add_argument("path", help="a table")

    diff_parser = add_command("diff", _diff, "--output")
    diff_parser.add_argument(
        "older", help="a table, or one of the folders that 'superseded' prints"
    )
    diff_parser.add_argument("path", help="the newer table")
    diff_parser.add_argument(
        "--keys",
        nargs="+",
        default=BY_CUSTOMER,
        help="the key columns (default: customer_id)",
    )

    sql_parser = add_command("sql", _sql, "--output")
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--folder", required=True, help="folder of the tables that the statement names"
    )

    query_parser = add_command("query", _query, "--data", "--output")
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of the queries below"
    )
    query_parser.epilog = "queries:\n" + "\n".join(
        f"  {name}: {QUERIES[name].__doc__}" for name in sorted(QUERIES)
    )
    return parser
