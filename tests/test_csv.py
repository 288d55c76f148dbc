"""Tests for CSV I/O and the landing table. The corrupt lines are synthetic."""

import math
from datetime import datetime

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from ledgerflow.layouts import (
    ACCOUNTS,
    B_ACCOUNTS,
    B_LOAN_PAYMENTS,
    LANDING_SCHEMA,
    NUMBER,
    TEXT,
    fields,
)
from ledgerflow.operators.deliveries import (
    check_headers,
    find_malformed_lines,
    read_by_header,
)
from ledgerflow.sources.csv import read_csv, write_csv
from ledgerflow.sources.landing import lay_out_feed, read_feed, read_landing_area
from tests.support import assert_rows, session_settings

SCHEMA = fields(id=TEXT, amount=NUMBER, note=TEXT)
EXPECTED_ROWS_BY_LINE = {
    "plain,1.5,x": ("plain", 1.5, "x"),
    'grouped,"1,000.5",x': ("grouped", None, "x"),
    "exponent, 1.25E2 ,x": ("exponent", 125.0, "x"),
    **{
        f"suffixed,{number},x": ("suffixed", None, "x")
        for number in ("100D", "5f", "0x1p3", "nan")
    },
    "nan,NaN,NULL": ("nan", math.nan, "NULL"),
    "short": ("short", None, None),
    "long,1,x,extra": ("long", 1.0, "x"),
    'empty,,""': ("empty", None, None),
    " ,-Inf, ": (" ", -math.inf, " "),
    r'quoted,1,"say \"hi\", twice"': ("quoted", 1.0, 'say "hi", twice'),
    ",,": (None, None, None),
}
LINES = ["any,header,names", "", *EXPECTED_ROWS_BY_LINE, "   "]


@pytest.fixture
def landed(frame):
    def build_landing_df(**files):
        rows = [
            (name, line_no, "feed", line)
            for name, lines in files.items()
            for line_no, line in enumerate(lines, 1)
        ]
        return frame(rows, LANDING_SCHEMA)

    return build_landing_df


def test_read_csv_keeps_malformed_records_and_skips_blank_lines(spark, tmp_path):
    (tmp_path / "file.csv").write_text("\n".join(LINES))
    assert_rows(read_csv(spark, str(tmp_path), SCHEMA), EXPECTED_ROWS_BY_LINE.values())


def test_read_feed_matches_read_csv(spark, landed, tmp_path):
    lines_df = landed(one=LINES, other=LINES)
    lay_out_feed(lines_df, "feed", SCHEMA, str(tmp_path / "feed"))
    assert_rows(
        read_csv(spark, str(tmp_path / "feed"), SCHEMA, check_header=True),
        [*EXPECTED_ROWS_BY_LINE.values()] * 2,
    )
    assert_rows(
        read_feed(lines_df, "feed", SCHEMA), [*EXPECTED_ROWS_BY_LINE.values()] * 2
    )


def test_feed_lines_are_written_byte_for_byte(landed, tmp_path):
    records = [
        *EXPECTED_ROWS_BY_LINE,
        "#hash",
        '"unclosed',
        "back\\slash\\",
        "\0nul\0",
        "\ttab\t",
        "Zoë 🙂",
        "x" * 100_000,
    ]
    lay_out_feed(
        landed(file=["header", *records]).coalesce(1),
        "feed",
        SCHEMA,
        str(tmp_path / "feed"),
    )
    (output_file,) = (tmp_path / "feed").glob("*.csv")
    assert output_file.read_bytes().decode().split("\n") == [
        "id,amount,note",
        *records,
        "",
    ]


def test_timestamps_are_parsed_on_read(spark, tmp_path):
    (tmp_path / "file.csv").write_text("header\nP1,L1,2024-3-5,1\nP2,L1,03/05/2024,2\n")
    expected = [("P1", "L1", datetime(2024, 3, 5), 1.0), ("P2", "L1", None, 2.0)]
    assert_rows(read_csv(spark, str(tmp_path), B_LOAN_PAYMENTS.schema), expected)


def test_header_check_rejects_reordered_columns(spark, tmp_path):
    (tmp_path / "file.csv").write_text("id,note,amount\nA,x,1\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, str(tmp_path), SCHEMA, check_header=True).collect()


_texts = st.none() | st.text(" ,\"'\\\n\r\t\0#aé🙂", max_size=6)


@given(st.lists(st.tuples(_texts, st.none() | st.floats(), _texts), min_size=40))
@example(
    [
        ("\\", 0.1, '\\"'),
        ("a\rb", 5e-324, "\r"),
        ("\0", None, '"'),
        ("", None, "x" * 100_000),
    ]
)
def test_csv_round_trip_preserves_values_except_empty_strings(
    spark, frame, tmp_path_factory, rows
):
    output_dir = str(tmp_path_factory.mktemp("export") / "rows")
    write_csv(frame(rows, SCHEMA), output_dir)
    expected = [(key or None, amount, note or None) for key, amount, note in rows]
    assert_rows(read_csv(spark, output_dir, SCHEMA, multi_line=True), expected)


def test_line_numbers_continue_across_file_splits(spark, tmp_path):
    files = {
        "one/a b+c.csv": [f"line {i}" * (i % 3) for i in range(500)],
        "two/d.csv": ["x", "", "y"],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines_df = read_landing_area(spark, str(tmp_path))
    expected = [
        (name, line_no, name[:3], line)
        for name in files
        for line_no, line in enumerate(files[name], 1)
    ]
    assert lines_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in LANDING_SCHEMA
    ]
    assert_rows(lines_df, expected)


def test_header_check_ignores_case_but_not_column_order(landed):
    lines_df = landed(shouting=["ID,AMOUNT,NOTE", "a", " "], swapped=["id,note,amount"])
    expected = [
        ("feed", "shouting", "ID,AMOUNT,NOTE", True, 1),
        ("feed", "swapped", "id,note,amount", False, 0),
    ]
    assert_rows(check_headers(lines_df, {"feed": SCHEMA}), expected)


def test_malformed_lines_report_first_failure_reason(landed):
    reasons = {
        'P1,"L,1",2024-03-05,': None,
        "P1,L1,junk": "too_few_fields",
        "P1,L1,junk,1,": "too_many_fields",
        "P1,L1,junk,$5": "bad_timestamp",
        "P1,L1,,$5": "bad_number",
    }
    malformed_df = find_malformed_lines(
        landed(file=["header", *reasons]), "feed", B_LOAN_PAYMENTS.schema
    )
    assert_rows(
        malformed_df.select("line", "reason"),
        [(line, reason) for line, reason in reasons.items() if reason],
    )


def test_misrouted_file_schema_is_detected_from_header(landed):
    lines_df = landed(
        renamed=["a,b,c,d,e", "A1,C1,5,savings,2024-03-05"],
        misfiled=["account_id,customer_id,account_type,balance", "A2,C2,credit,-7"],
    )
    expected = [
        ("A1", "C1", 5.0, "savings", "2024-03-05"),
        ("A2", "C2", -7.0, "credit", None),
    ]
    assert_rows(
        read_by_header(lines_df, "feed", ACCOUNTS.schema, B_ACCOUNTS.schema), expected
    )


def test_java_style_numeric_literals_are_reported_as_malformed(landed):
    lines_df = landed(file=["header", "a,100D,x", "b,5f,x", "c,0x1p3,x", "d,1e3,x"])
    malformed_df = find_malformed_lines(lines_df, "feed", SCHEMA).select(
        "line_no", "reason"
    )
    assert_rows(malformed_df, [(line_no, "bad_number") for line_no in (2, 3, 4)])
