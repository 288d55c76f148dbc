"""Clean and validate raw rows against a table specification."""

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import column
from ledgerflow.functions.predicates import is_complete
from ledgerflow.functions.temporal import parse_date, parse_timestamp
from ledgerflow.operators.dedupe import flag_first_per_key, deduplicate_by_key
from ledgerflow.operators.rows import derive_columns, filter_valid_rows, require
from ledgerflow.specs import Conversion, Rule, TableSpec

OUTCOME = "outcome"
KEPT = "kept"
MISSING_REQUIRED = "missing_required"
DUPLICATE = "duplicate"

_PARSERS = {"date": parse_date, "timestamp": parse_timestamp}
_RAW, _FIRST = "_raw", "_first"


def curate(raw_df: DataFrame, spec: TableSpec, strict: bool = False) -> DataFrame:
    """Drop incomplete rows, parse dates, apply validation rules, and deduplicate by key if ``spec.unique`` is set.

    An unparseable date becomes null, and its row is kept unless a rule rejects it. With ``strict`` it fails the job.
    """
    df = parse_temporal_columns(
        require(raw_df, spec.required), spec.conversions, strict
    )
    df = filter_valid_rows(df, [_rule_condition(rule) for rule in spec.rules])
    return deduplicate_by_key(df, [spec.key]) if spec.unique else df


def parse_temporal_columns(
    df: DataFrame, conversions: Sequence[Conversion], strict: bool = False
) -> DataFrame:
    """Parse string columns in place. Target types other than date or timestamp are skipped with a warning."""
    return derive_columns(df, build_conversion_exprs(conversions, strict))


def build_conversion_exprs(
    conversions: Sequence[Conversion], strict: bool = False
) -> dict[str, Column]:
    """Return a parse expression for each column that has a supported conversion."""
    exprs = {}
    for name, pattern, target_type in conversions:
        type_name = (
            target_type.typeName()
            if hasattr(target_type, "typeName")
            else str(target_type).lower()
        )
        if parse := _PARSERS.get(type_name):
            *preferred_fmts, last_fmt = (
                [pattern] if isinstance(pattern, str) else pattern
            )
            exprs[name] = F.coalesce(
                *(parse(name, fmt) for fmt in preferred_fmts),
                parse(name, last_fmt, strict),
            )
        else:
            warnings.warn(
                f"{name} is left unchanged: {type_name} is neither date nor timestamp",
                stacklevel=3,
            )
    return exprs


def classify_rows(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return every raw row with its original values and the first ``outcome`` that applies.

    In order of precedence: ``missing_required``, the reason of a failed rule, ``duplicate`` or ``kept``.
    """
    missing_reason = F.when(
        ~is_complete(raw_df.schema, spec.required), MISSING_REQUIRED
    )
    parsed_df = parse_temporal_columns(
        raw_df.withColumns({_RAW: F.struct("*"), OUTCOME: missing_reason}),
        spec.conversions,
    )
    violations = [
        F.when(~_rule_condition(rule).eqNullSafe(True), rule.reason)
        for rule in spec.rules
    ]
    classified_df = parsed_df.select(
        f"{_RAW}.*", F.coalesce(OUTCOME, *violations, F.lit(KEPT)).alias(OUTCOME)
    )
    if not spec.unique:
        return classified_df
    is_valid = F.col(OUTCOME) == KEPT
    outcome = F.when(is_valid & ~F.col(_FIRST), DUPLICATE).otherwise(F.col(OUTCOME))
    return (
        flag_first_per_key(classified_df, [spec.key], _FIRST, order=[~is_valid])
        .withColumn(OUTCOME, outcome)
        .drop(_FIRST)
    )


def unparseable_dates(spec: TableSpec) -> Column:
    """Return a per-row count of non-null date values that fail to parse."""
    exprs = build_conversion_exprs(spec.conversions)
    return sum(
        (
            (column(name).isNotNull() & exprs[name].isNull()).cast("int")
            for name in exprs
        ),
        F.lit(0),
    )


def compute_curation_metrics(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count rows read, dropped as incomplete and kept, plus unparseable dates in kept rows, in a single scan."""
    has_required = is_complete(raw_df.schema, spec.required)
    return raw_df.agg(
        F.count("*").alias("rows_read"),
        F.count_if(~has_required).alias("rows_dropped"),
        F.count_if(has_required).alias("rows_kept"),
        F.coalesce(
            F.sum(F.when(has_required, unparseable_dates(spec))), F.lit(0)
        ).alias("unparseable_dates"),
    )


def _rule_condition(rule: Rule) -> Column:
    return F.expr(rule.condition) if isinstance(rule.condition, str) else rule.condition
