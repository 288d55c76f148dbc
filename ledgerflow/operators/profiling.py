"""Data quality profiling. Null counts work with any schema and take a single scan."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import column
from ledgerflow.functions.predicates import is_finite, not_null, null_flag
from ledgerflow.functions.text import mask_digits
from ledgerflow.operators.cleaning import build_conversion_exprs
from ledgerflow.operators.dedupe import distinct_keys
from ledgerflow.operators.skew import apply_per_key
from ledgerflow.specs import Conversion


def union_reports(
    reports: Mapping[str, DataFrame], name: str = "table_name"
) -> DataFrame:
    """Union reports with the same schema, adding a leading ``name`` column that identifies each one."""
    return reduce(
        DataFrame.unionByName,
        (report.select(F.lit(key).alias(name), "*") for key, report in reports.items()),
    )


def null_count(name: str) -> Column:
    """Count the nulls in a column. NaN and blank strings do not count as null."""
    return F.count(null_flag(name))


def count_rows(rows: DataFrame) -> DataFrame:
    return rows.agg(F.count("*").alias("row_count"))


def count_nulls(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row with the null count of each column, keeping the column names."""
    return rows.agg(*(null_count(name).alias(name) for name in columns or rows.columns))


def count_rows_and_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return one row with ``row_count`` and ``distinct_keys``. The distinct count excludes nulls."""
    return rows.agg(
        F.count("*").alias("row_count"),
        F.count_distinct(column(key)).alias("distinct_keys"),
    )


def build_quality_report(rows: DataFrame, key: str) -> DataFrame:
    """Return one row with ``total_rows``, ``null_key_rows`` and the null count of each column."""
    return rows.agg(
        F.count("*").alias("total_rows"),
        null_count(key).alias("null_key_rows"),
        *(null_count(name).alias(name) for name in rows.columns),
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type, row count and null count."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_position"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            null_count(name).alias("null_count"),
        )
        for position, (name, data_type) in enumerate(rows.dtypes, start=1)
    ]
    return rows.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Find duplicate non-null keys. ``distinct_rows`` is 1 for exact duplicates and higher for conflicting rows."""

    def count_duplicates(df: DataFrame) -> DataFrame:
        row_counts = df.groupBy(*map(column, rows.columns)).agg(
            F.count("*").alias("_copies")
        )
        by_key = row_counts.groupBy(column(key).alias("key_value"))
        return by_key.agg(
            F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows")
        )

    return apply_per_key(rows.filter(not_null(key)), [key], count_duplicates).filter(
        F.col("row_count") > 1
    )


def count_orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return one row counting child rows with a null foreign ``key`` and those with no matching parent.

    Both sides are reduced to one row per key before the join.
    """
    child_counts = child.groupBy(key).agg(F.count("*").alias("_rows"))
    parent_keys = distinct_keys(parent, [key]).withColumn("_known", F.lit(True))
    is_orphan = not_null(key) & F.col("_known").isNull()

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_rows"))), F.lit(0))

    return child_counts.join(parent_keys, key, "left").agg(
        count_rows_where(F.lit(True)).alias("child_rows"),
        count_rows_where(~not_null(key)).alias("null_references"),
        count_rows_where(is_orphan).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )


def compute_distribution_drift(
    rows: DataFrame,
    baseline: DataFrame,
    batch: str,
    value_col: str,
    bin_edges: Sequence[float],
) -> DataFrame:
    """Return each batch's count of finite values and the drift of their binned distribution from the baseline.

    ``bin_edges`` are inclusive lower bounds in ascending order. ``drift`` is the population stability index (PSI);
    up to 0.1 is commonly considered stable. Each bin gets a pseudocount of 0.5 so the PSI stays finite for empty bins.
    """
    bin_id = sum((column(value_col) >= edge).cast("int") for edge in bin_edges).alias(
        "_band"
    )
    bins = range(len(bin_edges) + 1)
    proportions = F.array(
        *(
            (F.count_if(F.col("_band") == i) + 0.5) / (F.count("_band") + len(bins) / 2)
            for i in bins
        )
    )
    baseline_proportions = (
        baseline.filter(is_finite(value_col)).select(bin_id).agg(proportions).scalar()
    )
    psi_terms = F.zip_with(
        "_shares",
        "_usual",
        lambda actual, expected: (actual - expected) * F.log(actual / expected),
    )
    return (
        rows.filter(is_finite(value_col))
        .select(batch, bin_id)
        .groupBy(batch)
        .agg(F.count("*").alias("value_count"), proportions.alias("_shares"))
        .withColumn("_usual", baseline_proportions)
        .select(
            batch,
            "value_count",
            F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term).alias(
                "drift"
            ),
        )
    )


def profile_invalid_date_formats(
    raw: DataFrame, conversions: Sequence[Conversion]
) -> DataFrame:
    """Group values that fail to parse by column and digit pattern, with a count and an example of each."""
    parse_failures = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(parsed.isNull(), column(name)).alias("text"),
        )
        for name, parsed in build_conversion_exprs(conversions).items()
    ]
    return (
        raw.select(F.inline(F.array(*parse_failures)))
        .filter(not_null("text"))
        .groupBy("column_name", mask_digits("text").alias("shape"))
        .agg(F.count("*").alias("cell_count"), F.min("text").alias("lowest_value"))
    )
