"""Queries that load CSV files into curated tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from ledgerflow import layouts
from ledgerflow.analytics.identity import unify_customers
from ledgerflow.functions.money import finite_or_null
from ledgerflow.functions.temporal import TIMESTAMP_PATTERN
from ledgerflow.operators.cleaning import KEPT, OUTCOME, curate
from ledgerflow.operators.deliveries import read_by_header
from ledgerflow.operators.profiling import (
    count_rows_and_keys,
    null_count,
    union_reports,
)
from ledgerflow.plans import curation
from ledgerflow.plans.curation import (
    LoadResult,
    delivery_path,
    load_layout,
    load_with_quarantine,
)
from ledgerflow.plans.linking import load_with_foreign_key_checks
from ledgerflow.plans.publishing import GOLD, publish
from ledgerflow.queries.workspace import EXPORT_LOAD_OPTIONS, Workspace
from ledgerflow.sources.bank import BankTables
from ledgerflow.sources.csv import read_csv, write_csv
from ledgerflow.specs import Conversion, Rule, TableSpec

VALIDATED_PAYMENTS_SPEC = replace(
    layouts.LOAN_PAYMENTS,
    rules=(
        Rule("bad_date", "payment_date IS NOT NULL"),
        Rule("not_positive", "amount > 0"),
    ),
    unique=True,
)
# Slash-separated dates are excluded because they are ambiguous: 03/05 could be in March or May.
UNAMBIGUOUS_TIMESTAMP_FORMATS = (
    TIMESTAMP_PATTERN,
    "yyyy-M-d[ HH:mm:ss[.SSSSSS]]",
    "yyyy-M-d'T'HH:mm:ss[.SSSSSS]",
)
LOAD_METRICS_SCHEMA = layouts.fields(
    load_no=IntegerType(),
    table_name=layouts.TEXT,
    row_count=LongType(),
    money_total=layouts.NUMBER,
)


def curate_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five layout A extracts and return row and null date counts for each curated table."""
    load_results = _load_extracts(spark, data_dir, *layouts.LAYOUT_A)
    return union_reports(
        {
            spec.name: load_results[spec.name].rows.agg(
                F.count("*").alias("row_count"),
                sum(map(null_count, spec.date_columns)).alias("null_dates"),
            )
            for spec in layouts.LAYOUT_A
        }
    )


def curate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accounts extract, drop rows missing either ID or the balance, and parse the opening date."""
    return _load_extracts(spark, data_dir, layouts.ACCOUNTS)["accounts"].rows


def curate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customers extract, drop rows missing the ID or email, and parse the date of birth."""
    return _load_extracts(spark, data_dir, layouts.CUSTOMERS)["customers"].rows


def curate_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the loans extract, drop rows missing either ID or the amount, and parse the start and end dates."""
    return _load_extracts(spark, data_dir, layouts.LOANS)["loans"].rows


def curate_loan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the loan payments extract, drop rows missing either ID or the amount, and parse the payment date."""
    return _load_extracts(spark, data_dir, layouts.LOAN_PAYMENTS)["loan_payments"].rows


def curate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transactions extract, drop rows missing either ID or the amount, and parse the timestamp."""
    return _load_extracts(spark, data_dir, layouts.TRANSACTIONS)["transactions"].rows


def csv_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the layout A account landing files, including those with malformed lines or the wrong layout."""
    workspace = Workspace(spark, data_dir)
    spec = layouts.ACCOUNTS
    workspace.deliver_feeds("a", [spec])
    raw_path = delivery_path(workspace.raw, spec)
    curated_path = workspace.curated.table(spec.name).path
    return curation.csv_to_curated(
        spark, raw_path, curated_path, spec.schema, spec.required, spec.conversions
    ).rows


def curate_misfiled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the layout A account landing files, using headers to detect and recover misrouted layout B files."""
    workspace = Workspace(spark, data_dir)
    spec = layouts.ACCOUNTS
    raw_df = read_by_header(
        workspace.bank.landing_lines(),
        "a_accounts",
        spec.schema,
        layouts.B_ACCOUNTS.schema,
    )
    return workspace.curated.table(spec.name).replace(curate(raw_df, spec))


def curate_with_fallback_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate transactions, also accepting T separators, fractional seconds, and date-only or unpadded values."""
    conversion = Conversion(
        "transaction_date", UNAMBIGUOUS_TIMESTAMP_FORMATS, "timestamp"
    )
    return BankTables(spark, data_dir).curated(
        replace(layouts.TRANSACTIONS, conversions=[conversion])
    )


def clean_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five layout B feeds and count the rows read, rows written and distinct keys written for each."""
    load_results = _load_feeds(spark, data_dir, *layouts.LAYOUT_B)
    counts = {
        f"b_{spec.name}": count_rows_and_keys(
            load_results[spec.name].rows, spec.key
        ).select(
            F.lit(load_results[spec.name].rows_read).cast("long").alias("rows_read"),
            F.col("row_count").alias("rows_written"),
            "distinct_keys",
        )
        for spec in layouts.LAYOUT_B
    }
    return union_reports(counts, "feed")


def clean_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the layout B account files, dropping only the records without an account ID."""
    return _load_feeds(spark, data_dir, layouts.B_ACCOUNTS)["accounts"].rows


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the layout B customer files, dropping only the records without a customer ID."""
    return _load_feeds(spark, data_dir, layouts.B_CUSTOMERS)["customers"].rows


def clean_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the layout B loan files, dropping only the records without a loan ID."""
    return _load_feeds(spark, data_dir, layouts.B_LOANS)["loans"].rows


def clean_loan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the layout B payment files, dropping only the records without a payment ID."""
    return _load_feeds(spark, data_dir, layouts.B_LOAN_PAYMENTS)["loan_payments"].rows


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the layout B transaction files, dropping only the records without a transaction ID."""
    return _load_feeds(spark, data_dir, layouts.B_TRANSACTIONS)["transactions"].rows


def curate_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate loan payments with all optional rules, quarantine failures, and count rows by payment and outcome."""
    workspace = Workspace(spark, data_dir)
    valid_df, rejected_df = load_with_quarantine(
        workspace.bank.raw(VALIDATED_PAYMENTS_SPEC),
        VALIDATED_PAYMENTS_SPEC,
        workspace.curated,
    )
    outcomes = rejected_df.select("payment_id", OUTCOME).union(
        valid_df.select("payment_id", F.lit(KEPT))
    )
    return outcomes.groupBy("payment_id", OUTCOME).agg(F.count("*").alias("row_count"))


def curate_linked_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the five tables with foreign key checks and count rows and distinct keys by table and outcome."""
    workspace = Workspace(spark, data_dir)
    load_results = load_with_foreign_key_checks(
        {spec.name: workspace.bank.raw(spec) for spec in layouts.LAYOUT_A},
        workspace.curated,
    )
    outcomes = {
        name: rejected_df.select(
            F.col(valid_df.columns[0]).alias("key"), OUTCOME
        ).union(valid_df.select(valid_df[0], F.lit(KEPT)))
        for name, (valid_df, rejected_df) in load_results.items()
    }
    agg_exprs = F.count("*").alias("row_count"), F.count_distinct("key").alias(
        "distinct_keys"
    )
    return union_reports(outcomes).groupBy("table_name", OUTCOME).agg(*agg_exprs)


def publish_plain_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish curated and gold tables, then a new accounts extract, and return per-load metrics from the Parquet."""
    workspace = Workspace(spark, data_dir)
    paths = {
        spec.name: f"{workspace.curated.path}/{spec.name}" for spec in layouts.LAYOUT_A
    } | {GOLD: workspace.gold.path}
    workspace.deliver_extracts(layouts.LAYOUT_A)
    initial_extracts = {
        spec.name: delivery_path(workspace.raw, spec) for spec in layouts.LAYOUT_A
    }
    updated_extracts = {"accounts": f"{workspace.raw}/new_accounts.csv"}
    write_csv(
        workspace.bank.account_updates().drop("batch_date"),
        updated_extracts["accounts"],
    )

    metrics_journal, schemas = (
        workspace.warehouse.journal("published_figures", LOAD_METRICS_SCHEMA),
        {},
    )
    for load_no, extracts in enumerate((initial_extracts, updated_extracts), start=1):
        schemas |= {
            name: df.schema
            for name, df in publish(
                spark, extracts, paths, options=EXPORT_LOAD_OPTIONS
            ).items()
        }
        # Every path is listed and read after each load. The explicit schema only skips the schema inference job.
        published_dfs = {
            name: spark.read.schema(schemas[name]).parquet(path)
            for name, path in paths.items()
        }
        metrics_df = union_reports(
            {name: _compute_load_metrics(df) for name, df in published_dfs.items()}
        )
        metrics_journal.append(metrics_df.select(F.lit(load_no).alias("load_no"), "*"))
    return metrics_journal.read()


def unify_customer_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per customer, combining layout A's name and contact details with layout B's postal address."""
    workspace = Workspace(spark, data_dir)
    spec = layouts.B_CUSTOMERS
    workspace.deliver_feeds("b", [spec])
    layout_a_df = (
        workspace.curated.folder("a")
        .table(spec.name)
        .replace(workspace.bank.curated(layouts.CUSTOMERS))
    )
    layout_b_df = load_layout(
        spark, workspace.raw, workspace.curated.folder("b").path, [spec]
    )[spec.name].rows
    return workspace.curated.table("unified_customers").replace(
        unify_customers(layout_a_df, layout_b_df)
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the layout A transaction files with their declared schema, keeping malformed records."""
    return _scan_feed(spark, data_dir, "a", layouts.TRANSACTIONS)


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the layout B payment files, parsing timestamps and amounts on read and keeping all records."""
    return _scan_feed(spark, data_dir, "b", layouts.B_LOAN_PAYMENTS)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw accounts with the schema stored in their Parquet files."""
    return BankTables(spark, data_dir).stored("raw_accounts")


def parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw loans table with its curated rows and read it back."""
    loans_table = Workspace(spark, data_dir).warehouse.table("raw_loans")
    loans_table.replace(curate(loans_table.read(), layouts.LOANS))
    return loans_table.read()


def _compute_load_metrics(rows: DataFrame) -> DataFrame:
    amount_col = next(
        (
            finite_or_null(name)
            for name in ("balance", "amount")
            if name in rows.columns
        ),
        F.lit(0.0),
    )
    return rows.agg(
        F.count("*").alias("row_count"),
        F.coalesce(F.sum(amount_col), F.lit(0.0)).alias("money_total"),
    )


def _load_extracts(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> dict[str, LoadResult]:
    workspace = Workspace(spark, data_dir)
    workspace.deliver_extracts(specs)
    return load_layout(
        spark, workspace.raw, workspace.curated.path, specs, EXPORT_LOAD_OPTIONS
    )


def _load_feeds(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> dict[str, LoadResult]:
    workspace = Workspace(spark, data_dir)
    workspace.deliver_feeds("b", specs)
    return load_layout(spark, workspace.raw, workspace.curated.path, specs)


def _scan_feed(
    spark: SparkSession, data_dir: str, layout: str, spec: TableSpec
) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    workspace.deliver_feeds(layout, [spec])
    return read_csv(spark, delivery_path(workspace.raw, spec), spec.schema)
