"""Schemas for the bank's two CSV export layouts and the warehouse balance table.

Fields are listed in file order because CSV columns are mapped by position. The layouts order them differently,
so reading a file with the wrong layout misaligns its columns. Store each layout in a separate directory.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ledgerflow.functions.temporal import DATE_PATTERN, TIMESTAMP_PATTERN
from ledgerflow.specs import Conversion, Reference, TableSpec

TEXT = StringType()
NUMBER = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def fields(*base_fields: StructField, **column_types: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by a nullable field for each keyword argument, in order."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in column_types.items()),
        ]
    )


def _date_conversions(*columns: str) -> tuple[Conversion, ...]:
    return tuple(Conversion(name, DATE_PATTERN, DATE) for name in columns)


# Layout A (default): dates are read as strings and parsed with an exact pattern.
ACCOUNTS = TableSpec(
    "accounts",
    fields(
        account_id=TEXT,
        customer_id=TEXT,
        balance=NUMBER,
        account_type=TEXT,
        opened_date=TEXT,
    ),
    required=("account_id", "customer_id", "balance"),
    conversions=_date_conversions("opened_date"),
)
CUSTOMERS = TableSpec(
    "customers",
    fields(
        customer_id=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        phone=TEXT,
        address=TEXT,
        dob=TEXT,
    ),
    required=("customer_id", "email"),
    conversions=_date_conversions("dob"),
)
LOAN_PAYMENTS = TableSpec(
    "loan_payments",
    fields(
        payment_id=TEXT, loan_id=TEXT, payment_date=TEXT, amount=NUMBER, status=TEXT
    ),
    required=("payment_id", "loan_id", "amount"),
    conversions=_date_conversions("payment_date"),
)
LOANS = TableSpec(
    "loans",
    fields(
        loan_id=TEXT,
        customer_id=TEXT,
        loan_type=TEXT,
        amount=NUMBER,
        interest_rate=NUMBER,
        start_date=TEXT,
        end_date=TEXT,
        status=TEXT,
    ),
    required=("loan_id", "customer_id", "amount"),
    conversions=_date_conversions("start_date", "end_date"),
)
TRANSACTIONS = TableSpec(
    "transactions",
    fields(
        transaction_id=TEXT,
        account_id=TEXT,
        transaction_date=TEXT,
        amount=NUMBER,
        type=TEXT,
        description=TEXT,
    ),
    required=("transaction_id", "account_id", "amount"),
    conversions=(Conversion("transaction_date", TIMESTAMP_PATTERN, TIMESTAMP),),
)
LAYOUT_A = (ACCOUNTS, CUSTOMERS, LOAN_PAYMENTS, LOANS, TRANSACTIONS)

# Layout B: types are applied on read, and only the primary key is required.
B_ACCOUNTS = TableSpec(
    "accounts",
    fields(account_id=TEXT, customer_id=TEXT, account_type=TEXT, balance=NUMBER),
    required=("account_id",),
)
B_CUSTOMERS = TableSpec(
    "customers",
    fields(
        customer_id=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        address=TEXT,
        city=TEXT,
        state=TEXT,
        zip=TEXT,
    ),
    required=("customer_id",),
)
B_LOAN_PAYMENTS = TableSpec(
    "loan_payments",
    fields(
        payment_id=TEXT, loan_id=TEXT, payment_date=TIMESTAMP, payment_amount=NUMBER
    ),
    required=("payment_id",),
)
B_LOANS = TableSpec(
    "loans",
    fields(
        loan_id=TEXT,
        customer_id=TEXT,
        loan_amount=NUMBER,
        interest_rate=NUMBER,
        loan_term=IntegerType(),
    ),
    required=("loan_id",),
)
B_TRANSACTIONS = TableSpec(
    "transactions",
    fields(
        transaction_id=TEXT,
        account_id=TEXT,
        transaction_date=TIMESTAMP,
        transaction_amount=NUMBER,
        transaction_type=TEXT,
    ),
    required=("transaction_id",),
)
LAYOUT_B = (B_ACCOUNTS, B_CUSTOMERS, B_LOAN_PAYMENTS, B_LOANS, B_TRANSACTIONS)

LAYOUTS = {"a": LAYOUT_A, "b": LAYOUT_B}

# Foreign keys by table, shared by both layouts. The customers table has none.
REFERENCES = {
    "accounts": Reference("customer_id", "customers"),
    "loans": Reference("customer_id", "customers"),
    "transactions": Reference("account_id", "accounts"),
    "loan_payments": Reference("loan_id", "loans"),
}

# Landing zone directories. Each receives the files for one table in one layout.
FEEDS = {
    "a_accounts": ACCOUNTS,
    "a_transactions": TRANSACTIONS,
    **{f"b_{spec.name}": spec for spec in LAYOUT_B},
}

# The warehouse's current-state table of customer balances. Its staging tables share the schema.
TARGET_NAME = "balance_target"
TARGET_SCHEMA = fields(
    customer_id=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    account_id=TEXT,
    balance=NUMBER,
    account_type=TEXT,
    opened_date=DATE,
    email=TEXT,
    phone=TEXT,
    address=TEXT,
    dob=DATE,
    total_account_balance=NUMBER,
)
BY_CUSTOMER = ("customer_id",)
BY_ACCOUNT = ("customer_id", "account_id")

# Schemas for the union of staging tables, daily account updates, and landed CSV files (one row per line).
STACKED_STAGING_SCHEMA = fields(
    *TARGET_SCHEMA, staging_table=TEXT, loaded_at=TimestampNTZType()
)
ACCOUNT_UPDATES_SCHEMA = fields(*ACCOUNTS.schema, batch_date=DATE)
LANDING_SCHEMA = fields(file_name=TEXT, line_no=LongType(), feed=TEXT, line=TEXT)
