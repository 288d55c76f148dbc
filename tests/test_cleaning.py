"""Tests for row curation and profiling. The corrupt values are synthetic."""

import math
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql.types import DateType, IntegerType, TimestampType

from ledgerflow.layouts import NUMBER, TEXT, fields
from ledgerflow.operators import profiling
from ledgerflow.operators.cleaning import (
    compute_curation_metrics,
    parse_temporal_columns,
    curate,
    classify_rows,
)
from ledgerflow.operators.rows import preview, with_load_timestamp
from ledgerflow.specs import Conversion, Rule, TableSpec
from tests.support import assert_rows, collect_rows

DAY, WRITTEN = date(2024, 3, 5), "2024-03-05"
PAYMENTS_SPEC = TableSpec(
    "payments",
    fields(id=TEXT, amount=NUMBER, day=TEXT),
    required=("id", "amount"),
    conversions=[Conversion("day", "yyyy-MM-dd", "date")],
)
PAYMENTS_SPEC_WITH_RULES = replace(
    PAYMENTS_SPEC,
    rules=[Rule("old", "day > '2024-01-01'"), Rule("not_positive", "amount > 0")],
    unique=True,
)
EXPECTED_OUTCOMES = [
    (None, 1.0, WRITTEN, "missing_required"),
    ("P1", math.nan, "junk", "missing_required"),
    ("P1", -1.0, "junk", "old"),
    ("P1", -1.0, WRITTEN, "not_positive"),
    ("P1", 2.0, WRITTEN, "kept"),
    ("P1", 2.0, WRITTEN, "duplicate"),
    ("P1", 3.0, WRITTEN, "duplicate"),
    (" ", math.inf, WRITTEN, "kept"),
]


@pytest.fixture
def raw(frame):
    return frame([row[:3] for row in EXPECTED_OUTCOMES], PAYMENTS_SPEC.schema)


def test_curate_drops_only_rows_missing_required_values(raw):
    expected = [
        (key, amount, DAY if day == WRITTEN else None)
        for key, amount, day, _ in EXPECTED_OUTCOMES[2:]
    ]
    assert_rows(curate(raw, PAYMENTS_SPEC), expected)
    assert_rows(compute_curation_metrics(raw, PAYMENTS_SPEC), [(8, 2, 6, 1)])


def test_curate_with_schema_only_spec_is_noop(raw):
    assert_rows(curate(raw, TableSpec("payments", PAYMENTS_SPEC.schema)), raw)


def test_classify_rows_labels_every_row_consistently_with_curate(raw, either_size):
    assert_rows(classify_rows(raw, PAYMENTS_SPEC_WITH_RULES), EXPECTED_OUTCOMES)
    assert_rows(
        curate(raw, PAYMENTS_SPEC_WITH_RULES), [("P1", 2.0, DAY), (" ", math.inf, DAY)]
    )


def test_spec_rejects_unknown_columns():
    with pytest.raises(ValueError, match="payments has no column named balance"):
        replace(PAYMENTS_SPEC, required=["balance"])


@pytest.mark.parametrize(
    ("target", "expected"),
    [(DateType, DAY), (DateType(), DAY), (TimestampType, datetime(2024, 3, 5))],
)
def test_conversion_accepts_type_instance_or_class(frame, target, expected):
    assert_rows(
        parse_temporal_columns(
            frame([(WRITTEN,)], "day string"), [("day", "yyyy-MM-dd", target)]
        ),
        [(expected,)],
    )


def test_conversion_uses_first_matching_pattern(frame):
    conversion = Conversion("day", ["yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy"], "date")
    dates_df = frame(
        [(WRITTEN,), ("03/05/2024",), ("13/05/2024",), ("junk",)], "day string"
    )
    assert_rows(
        parse_temporal_columns(dates_df, [conversion]),
        [(DAY,), (DAY,), (date(2024, 5, 13),), (None,)],
    )


def test_unsupported_target_type_warns_and_leaves_column_unchanged(raw):
    with pytest.warns(UserWarning, match="day is left unchanged"):
        assert_rows(parse_temporal_columns(raw, [("day", "yyyy", IntegerType)]), raw)


def test_profiles_count_nulls_but_not_nan_or_blanks(raw):
    assert_rows(profiling.build_quality_report(raw, "id"), [(8, 1, 1, 0, 0)])
    assert_rows(profiling.build_quality_report(raw.limit(0), "id"), [(0, 0, 0, 0, 0)])
    expected = [
        ("a.b", 1, "string", 8, 1),
        ("c d", 2, "double", 8, 0),
        ("e`", 3, "string", 8, 0),
    ]
    assert_rows(profiling.column_profile(raw.toDF("a.b", "c d", "e`")), expected)


def test_load_timestamp_is_constant_across_actions(raw):
    timestamps_df = with_load_timestamp(raw).select("last_updated")
    assert (
        len({*collect_rows(timestamps_df), *collect_rows(timestamps_df.distinct())})
        == 1
    )


def test_preview_returns_up_to_five_rows_by_default(spark):
    preview_rows = collect_rows(preview(spark.range(100)))
    assert len(set(preview_rows)) == len(preview_rows) == 5
    assert preview(spark.range(3)).count() == 3
    assert collect_rows(preview(spark.range(100, 0, -1), 2, ["id"])) == [(1,), (2,)]
