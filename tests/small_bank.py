"""A bank dataset small enough to verify by hand. All customers and contact details are fictional."""

from datetime import date, datetime
from pathlib import Path

RUN_TIMESTAMP = datetime(2025, 1, 12, 2)
STAGING_NAME = "balance_target_staging_20250112_020000"

FILES = {
    "accounts": [
        "account_id,customer_id,balance,account_type,opened_date",
        "A1,C1,100.0,savings,2020-01-01",
        "A2,C1,-30.0,credit,2023-06-01",
        "A3,C2,5.0,checking,06/01/2023",
        "A4,C9,7.0,checking,2021-01-01",
        "A5,C1,n/a,checking,2024-01-01",
    ],
    "customers": [
        "customer_id,first_name,last_name,email,phone,address,dob",
        'C1,Ana,Velmont,ana@mail.example,1,"1 Main St, Unit 2",1990-02-03',
        "C2,Bo,Elmond,bo@mail.example,,,unknown",
        "C3,Cy,Dorr,,3,3 Main St,1970-01-01",
    ],
    "loans": [
        "loan_id,customer_id,loan_type,amount,interest_rate,start_date,end_date,status",
        "L1,C1,auto,900.0,5.0,2024-01-15,open,active",
    ],
    "loan_payments": [
        "payment_id,loan_id,payment_date,amount,status",
        "P1,L1,2024-02-15,80.0,completed",
    ],
    "transactions": [
        "transaction_id,account_id,transaction_date,amount,type,description"
    ],
}

_ANA_CONTACT = ("ana@mail.example", "1", "1 Main St, Unit 2", date(1990, 2, 3))
ANA_NEWEST_ROW = (
    "C1",
    "Ana",
    "Velmont",
    "A2",
    -30.0,
    "credit",
    date(2023, 6, 1),
    *_ANA_CONTACT,
    70.0,
)
ANA_OLDEST_ROW = (
    "C1",
    "Ana",
    "Velmont",
    "A1",
    100.0,
    "savings",
    date(2020, 1, 1),
    *_ANA_CONTACT,
    70.0,
)
BO_ROW = (
    "C2",
    "Bo",
    "Elmond",
    "A3",
    5.0,
    "checking",
    None,
    "bo@mail.example",
    None,
    None,
    None,
    5.0,
)


def make_balance_row(customer_id: str | None, total_balance: float) -> tuple:
    """Build a target table row with only the customer ID and total balance populated."""
    return customer_id, *[None] * 10, total_balance


def deliver(directory: Path) -> str:
    directory.mkdir()
    for table_name, lines in FILES.items():
        (directory / f"{table_name}.csv").write_text("\n".join(lines) + "\n")
    return str(directory)
