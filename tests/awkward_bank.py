"""A small bank dataset of edge cases that satisfies only the required constraints.

All people, contact details and corrupted values are synthetic. In every table, one hot key accounts for about a
third of the rows, one row is duplicated many times, and each column has nulls and edge-case values.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from ledgerflow import layouts
from tests.support import to_arrow_table

SCHEMAS = {
    **{f"raw_{spec.name}": spec.schema for spec in layouts.LAYOUT_A},
    "account_updates": layouts.ACCOUNT_UPDATES_SCHEMA,
    "balance_target": layouts.TARGET_SCHEMA,
    "balance_staging": layouts.STACKED_STAGING_SCHEMA,
    "landing_lines": layouts.LANDING_SCHEMA,
}
FILES_PER_TABLE = 3

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    ' a, "b" ',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "#hash",
    "Zoë 🙂",
    "￮",
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0]
EDGE_CASE_DATES = [
    None,
    "",
    "2023-02-30",
    "2024-3-5",
    "03/05/2024",
    " 2024-03-05",
    "2024-03-05\n",
    "+12024-03-05",
    "2024",
]
EDGE_CASE_TIMESTAMPS = [
    *EDGE_CASE_DATES,
    *(
        "2024-03-05",
        "2024-03-05T10:00:00",
        "2024-03-05 10:00:00.5",
        "2024-03-05 24:00:00",
        "2024-03-05 23:59:60",
    ),
]
NUMBER_FIELDS = [
    "",
    '""',
    "NaN",
    "Inf",
    "-Inf",
    " 12.5 ",
    "1.25E2",
    '"1,000.5"',
    "$5",
    "n/a",
    "12..5",
    "0",
    '"7"',
]
TERM_FIELDS = ["", "36.0", "36 months", "-12", "+6", "0", "601", "99999999999", '"3"']
TIME_FIELDS = [
    *(
        "",
        "2024-03-10",
        "2024-3-5",
        "2024-03-10T02:30:00",
        "2024-03-05 10:00:00.125",
        "2024-03-05T23:00:00Z",
    ),
    *(
        "2024-03-05T01:00:00+02:00",
        "2024-03-05 22:00:00-05:30",
        "2024-03-05 10:15",
        "2024-03-05T10:15Z",
    ),
    *(
        "03/05/2024",
        "2023-02-30",
        "unknown",
        "1234",
        "12:30",
        "2024-03-05 25:00:00",
        '"2024-11-03 01:30:00"',
    ),
]
TEXT_FIELDS = [
    "",
    '""',
    " ",
    "NULL",
    '"a, b"',
    r'"say \"hi\", twice"',
    " Padded ",
    "Zoë 🙂",
    "007",
    "#1",
]


class _RandomDataGenerator(random.Random):
    def mostly(self, default, edge_cases):
        return self.choice(edge_cases) if self.random() < 0.15 else default

    def id(self, prefix: str, count: int) -> str | None:
        number = 0 if self.random() < 0.4 else self.randrange(count)
        return self.mostly(
            f"{prefix}{number}",
            [None, None, "", f"{prefix}{number} ", f"{prefix.lower()}{number}"],
        )

    def text(self, *values: str) -> str | None:
        return self.mostly(self.choice(values), EDGE_CASE_TEXTS)

    def money(self, low: int = -500, high: int = 500) -> float | None:
        edge_cases = (
            EDGE_CASE_NUMBERS if self.random() < 0.1 else [None, math.nan, 0.0, -20.0]
        )
        return self.mostly(self.randrange(low * 100, high * 100) / 100, edge_cases)

    def day(self, days: int = 500) -> date:
        return date(2025, 2, 1) - timedelta(self.randrange(days))

    def date_text(self, days: int = 500) -> str | None:
        return self.mostly(self.day(days).isoformat(), EDGE_CASE_DATES)

    def time_text(self) -> str | None:
        day = self.choice(
            [
                datetime(2024, 3, 9),
                datetime(2024, 3, 10),
                datetime(2024, 9, 30),
                datetime(1969, 12, 31),
            ]
        )
        timestamp = day + timedelta(
            seconds=self.choice(
                [0, 1, 600, 601, 9000, 86399, 86400, self.randrange(200_000)]
            )
        )
        return self.mostly(str(timestamp), EDGE_CASE_TIMESTAMPS)

    def rows(self, count: int, make_row) -> list[tuple]:
        rows = [make_row() for _ in range(count)]
        rows += self.choices(rows, k=count // 8) + [rows[0]] * (count // 8)
        self.shuffle(rows)
        return rows


def write_edge_case_bank(folder: Path, seed: int = 11) -> str:
    rng = _RandomDataGenerator(seed)
    _write(
        folder,
        {
            **_generate_raw_tables(rng),
            **_generate_warehouse_tables(rng),
            "landing_lines": _generate_landing_lines(rng),
        },
    )
    return str(folder)


def write_empty_bank(folder: Path) -> str:
    return write_bank(folder)


def write_bank(folder: Path, **tables: list[tuple]) -> str:
    """Write a bank dataset containing only the given rows, padded with nulls to match each table's schema."""
    padded_tables = {
        name: [
            (*row, *[None] * (len(SCHEMAS[name]) - len(row))) for row in tables[name]
        ]
        for name in tables
    }
    _write(folder, dict.fromkeys(SCHEMAS, []) | padded_tables)
    return str(folder)


def _write(folder: Path, tables: dict[str, list[tuple]]) -> None:
    for name, rows in tables.items():
        (folder / f"{name}.parquet").mkdir()
        for part in range(FILES_PER_TABLE):
            table = to_arrow_table(rows[part::FILES_PER_TABLE], SCHEMAS[name])
            pq.write_table(table, folder / f"{name}.parquet" / f"{part}.parquet")


def _generate_raw_tables(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    def make_customer():
        email = rng.choice(
            [
                "none@post.example",
                f"p{rng.randrange(150)}@mail.example",
                " P1@Mail.example ",
            ]
        )
        phone = rng.choice(
            [
                "+999-000-0000",
                "n/a",
                f"+999 {rng.randrange(150)}",
                f"(999){rng.randrange(150)}",
            ]
        )
        return (
            rng.id("C", 90),
            rng.text("Ana", " ANA", "Anna", "Bo", "Zoë"),
            rng.text("Velmont", "Velmond", "Elmonds", "Велмора", "Велмор", "V"),
            rng.text(email),
            rng.text(phone),
            rng.text("1 Main St", "x" * 5000),
            (
                rng.mostly("1900-01-01", [rng.date_text(2)])
                if rng.random() < 0.4
                else rng.date_text(20)
            ),
        )

    def make_account():
        return (
            rng.id("A", 120),
            rng.id("C", 100),
            rng.money(),
            rng.text("savings", " Savings"),
            rng.date_text(4),
        )

    def make_loan():
        loan_type = rng.text("auto", "AUTO ", "personal")
        status = rng.text("active", "closed", " Defaulted")
        terms = (
            rng.money(-100, 3000),
            rng.money(0, 25),
            rng.date_text(),
            rng.date_text(),
        )
        return rng.id("L", 60), rng.id("C", 100), loan_type, *terms, status

    def make_payment():
        status = rng.text("completed", " Completed ", "failed")
        return (
            rng.id("P", 400),
            rng.id("L", 70),
            rng.date_text(),
            rng.money(-50, 600),
            status,
        )

    def make_transaction():
        amount = rng.choice([-20.0, rng.money()])
        details = rng.text("purchase", "FEE "), rng.text(
            "POS CORNER SHOP #12", "online corner shop", "ATM HAVEN"
        )
        return rng.id("T", 500), rng.id("A", 130), rng.time_text(), amount, *details

    return {
        "raw_customers": rng.rows(200, make_customer),
        "raw_accounts": rng.rows(250, make_account),
        "raw_loans": rng.rows(150, make_loan),
        "raw_loan_payments": rng.rows(400, make_payment),
        "raw_transactions": rng.rows(900, make_transaction),
        "account_updates": rng.rows(200, lambda: (*make_account(), rng.day(5))),
    }


def _generate_warehouse_tables(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    def make_balance_row(customer_id):
        values = [
            "Ana",
            "Velmont",
            "A1",
            5.0,
            "savings",
            date(2020, 1, 1),
            "a@mail.example",
            "1",
            "St",
            None,
            9.0,
        ]
        replacements = {
            str: rng.text("A2"),
            float: rng.money(),
            date: rng.day(2),
            type(None): rng.day(2),
        }
        for index in rng.sample(range(len(values)), rng.choice([0, 0, 1, 4])):
            values[index] = rng.mostly(replacements[type(values[index])], [None])
        return customer_id, *values

    batch_names = [
        f"balance_target_staging_202501{day}_020000" for day in ("01", "02", "03", "04")
    ] + ["../a b/_é", ""]

    def make_staging_row():
        return (
            *make_balance_row(rng.id("C", 70)),
            rng.choice(batch_names),
            datetime(2025, 1, 1) + timedelta(rng.randrange(40)),
        )

    # The latest batch has duplicate keys only for customers missing from the target, so that it can be merged.
    latest_keys = (
        [f"C{number}" for number in range(0, 80, 2)] + ["C999"] * 20 + [None] * 10
    )
    latest_batch_name = "balance_target_staging_20250132_020000"
    arrived_at = datetime(2025, 1, 5)
    return {
        "balance_target": rng.rows(120, lambda: make_balance_row(rng.id("C", 50))),
        "balance_staging": rng.rows(300, make_staging_row)
        + [
            (*make_balance_row(key), latest_batch_name, arrived_at)
            for key in latest_keys
        ],
    }


def _generate_landing_lines(rng: _RandomDataGenerator) -> list[tuple]:
    def make_field(name: str, data_type: str) -> str:
        if name.endswith("_id"):
            return rng.mostly(rng.id(name[0].upper(), 30) or "", TEXT_FIELDS)
        if data_type == "double":
            return rng.choice(
                [f"{rng.randrange(1, 9000) / 100}"] * 2 + [rng.choice(NUMBER_FIELDS)]
            )
        if name.endswith("_date"):
            return rng.choice(["2024-03-10 02:30:00", rng.choice(TIME_FIELDS)])
        return rng.choice(
            ["12", rng.choice(TERM_FIELDS if data_type == "int" else TEXT_FIELDS)]
        )

    def make_line(schema) -> str:
        values = [
            make_field(column.name, column.dataType.simpleString()) for column in schema
        ]
        malformed_rows = [
            [],
            ["   "],
            [""] * len(values),
            values[:-1],
            values[:2],
            [*values, ""],
            [*values, "resent", "1"],
        ]
        return ",".join(rng.mostly(values, malformed_rows))

    rows = [
        ("other/file.csv", 1, "undeclared", "a,b"),
        ("other/file.csv", 2, "undeclared", "1,2"),
    ]
    for feed, spec in layouts.FEEDS.items():
        header = ",".join(spec.schema.names)
        headers = [header, header.upper(), header.replace(",", ", "), "", None]
        for file_index, (first_line, num_lines) in enumerate(
            zip(headers, (90, 20, 0, 10, 10), strict=True)
        ):
            lines = [first_line, *(make_line(spec.schema) for _ in range(num_lines))]
            numbered_lines = enumerate(lines + lines[1:4], start=1)
            rows += [
                (f"{feed}/{file_index}.csv", line_no, feed, text)
                for line_no, text in numbered_lines
                if text is not None
            ]
    mismatched_schema = layouts.B_ACCOUNTS.schema
    misfiled_lines = [
        ",".join(mismatched_schema.names).upper(),
        *(make_line(mismatched_schema) for _ in range(40)),
    ]
    rows += [
        ("a_accounts/misfiled.csv", line_no, "a_accounts", text)
        for line_no, text in enumerate(misfiled_lines, start=1)
    ]
    rng.shuffle(rows)
    return rows
