"""Tests for column expressions. The malformed dates and contact details are synthetic."""

import math
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.errors import SparkRuntimeException

from ledgerflow.functions import money, predicates, temporal, text
from ledgerflow.functions.columns import column
from tests.support import assert_rows, collect_rows


@pytest.fixture
def check(frame):
    """Provide a helper asserting that an expression over column ``x`` maps each key of ``cases`` to its value."""

    def assert_expression(expression, cases, data_type="string"):
        input_df = frame([(value,) for value in cases], f"x {data_type}")
        assert_rows(input_df.select("x", expression.alias("y")), cases.items())

    return assert_expression


def test_parse_date_requires_valid_date_in_exact_format(check):
    invalid_inputs = [
        "2023-02-29",
        "2024-3-5",
        " 2024-03-05",
        "2024-03-05\n",
        "2024-03-05 x",
        "+2024-03-05",
        "",
        None,
    ]
    check(
        temporal.parse_date("x"),
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_inputs)},
    )


def test_parse_date_with_custom_pattern(check):
    invalid_inputs = ["2024-03-05", "05.03.+12024", "05.03.-2024"]
    check(
        temporal.parse_date("x", "dd.MM.yyyy"),
        {"05.03.2024": date(2024, 3, 5), **dict.fromkeys(invalid_inputs)},
    )


def test_parse_timestamp_uses_utc_during_session_timezone_dst_gap(check):
    invalid_inputs = [
        "2024-03-10",
        "2024-03-10T02:30:00",
        "2024-03-10 02:30:00.5",
        "2024-03-10 24:00:00",
    ]
    cases = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(invalid_inputs),
    }
    check(temporal.parse_timestamp("x"), cases)


@pytest.mark.parametrize(
    ("pattern", "written"),
    [
        ("yyyy-MM-dd", "2024-03-10"),
        ("yyyyMMdd_HHmm", "20240310_0000"),
        ("yyyy-MM-dd HH:mmXXX", "2024-03-10 02:00+02:00"),
    ],
)
def test_parse_timestamp_with_custom_pattern_assumes_utc_unless_offset_given(
    check, pattern, written
):
    check(
        temporal.parse_timestamp("x", pattern),
        {written: datetime(2024, 3, 10), "unknown": None},
    )


def test_strict_parsing_raises_on_malformed_input_but_allows_null(frame, check):
    check(
        temporal.parse_date("x", strict=True),
        {"2024-03-05": date(2024, 3, 5), None: None},
    )
    with pytest.raises(
        SparkRuntimeException, match="'2024-3-5' does not fit the pattern yyyy-MM-dd"
    ):
        frame([("2024-3-5",)], "x string").select(
            temporal.parse_date("x", strict=True)
        ).collect()


def test_parse_loose_timestamp_accepts_year_first_formats(check):
    cases = {
        "2024-3-5": datetime(2024, 3, 5),
        "2024-03-05T10:15": datetime(2024, 3, 5, 10, 15),
        "2024-03-05 10:15:30.25": datetime(2024, 3, 5, 10, 15, 30, 250_000),
        "2024-03-05T10:15:00Z": datetime(2024, 3, 5, 10, 15),
        "2024-03-05T01:00:00+02:00": datetime(2024, 3, 4, 23),
    }
    invalid_inputs = [
        "03/05/2024",
        "2023-02-30",
        "1234",
        "12:30",
        "2024-03-05 25:00:00",
    ]
    check(
        temporal.parse_loose_timestamp("x"), {**cases, **dict.fromkeys(invalid_inputs)}
    )


def test_utc_date_ignores_session_timezone(check):
    before_midnight = datetime(1969, 12, 31, 23, 59, 59)
    after_midnight = datetime(2024, 3, 10, 1)
    check(
        temporal.utc_date("x"),
        {
            before_midnight: before_midnight.date(),
            after_midnight: after_midnight.date(),
        },
        "timestamp",
    )


def test_naive_run_time_is_treated_as_utc():
    aware_time = datetime(2025, 1, 12, 4, tzinfo=timezone(timedelta(hours=2)))
    assert temporal.resolve_run_time(aware_time) == temporal.resolve_run_time(
        datetime(2025, 1, 12, 2)
    )


def test_nan_is_positive_but_not_finite(check):
    check(
        predicates.is_positive("x"),
        {1.0: True, 0.0: False, -1.0: False, math.nan: True},
        "double",
    )
    check(
        predicates.is_finite("x"),
        {1.0: True, math.nan: False, -math.inf: False, None: None},
        "double",
    )


def test_credits_and_debits_are_non_negative(check):
    check(money.credit("x"), {5.0: 5.0, -5.0: 0.0}, "double")
    check(money.debit("x"), {5.0: 0.0, -5.0: 5.0}, "double")


def test_text_normalization(check):
    check(
        text.normalize_email("x"),
        {" Ana@Mail.example ": "ana@mail.example", "none": None},
    )
    check(text.normalize_phone("x"), {"+999 (100) 12-34": "9991001234", "n/a": None})
    check(text.mask_digits("x"), {"03/05/2024 x": "99/99/9999 x"})
    check(text.extract_words("x"), {"POS Café #12": ["pos", "café"], None: []})


def test_column_escapes_dots_and_backticks(spark):
    assert collect_rows(spark.range(1).toDF("a.b`c").select(column("a.b`c"))) == [(0,)]
