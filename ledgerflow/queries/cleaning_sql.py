"""DuckDB reference SQL for the cleaning queries."""

from ledgerflow.queries import sql_parts as part

CUSTOMERS_WITH_ID = "SELECT * FROM raw_customers WHERE customer_id IS NOT NULL"
COMPLETE_ACCOUNTS = f"SELECT * FROM raw_accounts WHERE {part.IS_COMPLETE['accounts']}"
ACCOUNTS_WITHOUT_ID = "SELECT * FROM raw_accounts WHERE account_id IS NULL"
LOANS_WITH_RATE = "SELECT * FROM raw_loans WHERE interest_rate IS NOT NULL"
POSITIVE_PAYMENTS = "SELECT * FROM raw_loan_payments WHERE amount > 0 OR isnan(amount)"
STATED_TOTALS = (
    "SELECT customer_id, total_account_balance AS total_balance FROM balance_target"
)

LOANS_WITH_TERM = f"""
    SELECT * REPLACE ({part.parse_date_sql("l.start_date")} AS start_date),
        ({part.parse_date_sql("l.end_date")} - {part.parse_date_sql("l.start_date")})::INTEGER AS term_days
    FROM raw_loans l"""

PARSED_BIRTH_DATES = f"SELECT customer_id, dob AS dob_text, {part.parse_date_sql('dob')} AS dob FROM raw_customers"

PARSED_BOOKING_TIMES = f"""
    SELECT transaction_id, transaction_date AS booked_text, {part.parse_timestamp_sql("transaction_date")} AS booked_at
    FROM raw_transactions"""

CONVERTED_LOANS = f"""
    SELECT * REPLACE ({part.parse_date_sql("start_date")} AS start_date, ({part.parse_date_sql("end_date")})::TIMESTAMP AS end_date)
    FROM raw_loans"""

ACCOUNTS_WITH_LOAD_TIMESTAMP = (
    f"SELECT *, TIMESTAMP '2025-01-01 00:00:00' AS last_updated FROM {part.ACCOUNTS}"
)

NULL_COLUMNS_OF_ACCOUNTS = f"""
    SELECT account_id, concat_ws(
        ',', {", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in part.RAW_COLUMNS["accounts"])}
    ) AS null_columns
    FROM raw_accounts"""

DEDUPLICATED_TRANSACTIONS = f"""
    SELECT * FROM {part.curated("transactions")}
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY {part.asc_nulls_first_sql("account_id, transaction_date, amount, type, description")}
    ) = 1"""

DEDUPLICATED_ACCOUNTS = f"""
    SELECT * FROM {part.ACCOUNTS}
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, account_id ORDER BY {part.asc_nulls_first_sql("balance, account_type, opened_date")}
    ) = 1"""
