"""DuckDB reference SQL for the curation queries."""

from ledgerflow.queries import sql_parts as part

CURATED_TABLE_COUNTS = part.union_all(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
        {" + ".join(f"count(*) - count({column})" for column in date_columns)} AS null_dates
    FROM {part.curated_from_csv_sql(table)}"""
    for table, date_columns in part.PARSED_DATES.items()
)
CURATED_ACCOUNTS = f"SELECT * FROM {part.curated_from_csv_sql('accounts')}"
CURATED_CUSTOMERS = f"SELECT * FROM {part.curated_from_csv_sql('customers')}"
CURATED_LOANS = f"SELECT * FROM {part.curated_from_csv_sql('loans')}"
CURATED_LOAN_PAYMENTS = f"SELECT * FROM {part.curated_from_csv_sql('loan_payments')}"
CURATED_TRANSACTIONS = f"SELECT * FROM {part.curated_from_csv_sql('transactions')}"
CURATED_ACCOUNT_FILES = (
    f"SELECT * FROM {part.curated('accounts', part.A_ACCOUNT_RECORDS)}"
)

_ACCOUNT_RECORDS_BY_HEADER = f"""(
    SELECT f[1] AS account_id, f[2] AS customer_id, {part.parse_double_sql("f[if(misfiled, 4, 3)]")} AS balance,
        f[if(misfiled, 3, 4)] AS account_type, if(misfiled, NULL, f[5]) AS opened_date
    FROM (
        SELECT f, file_name IN (
            SELECT file_name FROM landing_lines
            WHERE feed = 'a_accounts' AND line_no = 1 AND lower(line) = 'account_id,customer_id,account_type,balance'
        ) AS misfiled
        FROM {part.feed_records_sql("a_accounts")}))"""
RESCUED_ACCOUNT_FILES = (
    f"SELECT * FROM {part.curated('accounts', _ACCOUNT_RECORDS_BY_HEADER)}"
)

_TIME_OF_DAY_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_UNAMBIGUOUS_TIMESTAMP_PATTERN = (
    rf"\d{{4}}-\d\d?-\d\d?([ T]{_TIME_OF_DAY_PATTERN}(\.\d{{1,6}})?)?"
)
TRANSACTIONS_WITH_FALLBACK_TIMES = f"""
    SELECT * REPLACE (
        if(regexp_full_match(transaction_date, '{_UNAMBIGUOUS_TIMESTAMP_PATTERN}'), try_cast(transaction_date AS TIMESTAMP), NULL)
        AS transaction_date)
    FROM raw_transactions WHERE {part.IS_COMPLETE["transactions"]}"""

CLEANED_FEED_COUNTS = part.union_all(
    f"""SELECT 'b_{table}' AS feed, count(*) AS rows_read, count(f[1]) AS rows_written,
        count(DISTINCT f[1]) AS distinct_keys
    FROM {part.feed_records_sql("b_" + table)}""" for table in part.RAW_COLUMNS
)
CLEANED_ACCOUNTS = (
    f"SELECT * FROM {part.B_ACCOUNT_RECORDS} WHERE account_id IS NOT NULL"
)
CLEANED_CUSTOMERS = (
    f"SELECT * FROM {part.B_CUSTOMER_RECORDS} WHERE customer_id IS NOT NULL"
)
CLEANED_LOANS = f"SELECT * FROM {part.B_LOAN_RECORDS} WHERE loan_id IS NOT NULL"
CLEANED_LOAN_PAYMENTS = (
    f"SELECT * FROM {part.B_PAYMENT_RECORDS} WHERE payment_id IS NOT NULL"
)
CLEANED_TRANSACTIONS = (
    f"SELECT * FROM {part.B_TRANSACTION_RECORDS} WHERE transaction_id IS NOT NULL"
)

PAYMENT_OUTCOMES = f"""
    WITH judged AS (
        SELECT payment_id, CASE
            WHEN NOT {part.IS_COMPLETE["loan_payments"]} THEN 'missing_required'
            WHEN {part.parse_date_sql("payment_date")} IS NULL THEN 'bad_date'
            WHEN amount <= 0 THEN 'not_positive' END AS rejection
        FROM raw_loan_payments
    ), numbered AS (SELECT *, row_number() OVER (PARTITION BY payment_id, rejection) AS copy FROM judged)
    SELECT payment_id, coalesce(rejection, if(copy = 1, 'kept', 'duplicate')) AS outcome, count(*) AS row_count
    FROM numbered GROUP BY ALL"""

SCANNED_TRANSACTION_FILES = f"SELECT * FROM {part.A_TRANSACTION_RECORDS}"
SCANNED_PAYMENT_FILES = f"SELECT * FROM {part.B_PAYMENT_RECORDS}"
STORED_ACCOUNTS = "SELECT * FROM raw_accounts"
REPLACED_LOANS = f"SELECT * FROM {part.curated('loans')}"


def _published_metrics_sql(load_no: int, accounts_sql: str) -> str:
    tables = {table: part.curated_from_csv_sql(table) for table in part.RAW_COLUMNS} | {
        "accounts": accounts_sql
    }
    tables["gold"] = f"({accounts_sql} JOIN {tables['customers']} USING (customer_id))"
    amount_exprs = {"accounts": "balance", "gold": "balance", "customers": "0::DOUBLE"}
    return part.union_all(
        f"""SELECT {load_no} AS load_no, '{table}' AS table_name, count(*) AS row_count,
            coalesce(sum(money) FILTER (isfinite(money)), 0) AS money_total
        FROM (SELECT {amount_exprs.get(table, "amount")} AS money FROM {table_sql})"""
        for table, table_sql in tables.items()
    )


PUBLISHED_METRICS = part.union_all(
    _published_metrics_sql(load_no, part.curated_from_csv_sql("accounts", source))
    for load_no, source in enumerate(("raw_accounts", "account_updates"), start=1)
)


def _foreign_key_check_cte(
    table: str, foreign_key: str | None = None, parent_table: str | None = None
) -> str:
    primary_key = part.RAW_COLUMNS[table][0]
    parent_checks = f"""
        WHEN NOT EXISTS (FROM {parent_table} WHERE id = {foreign_key}) THEN 'unknown_parent'
        WHEN NOT EXISTS (FROM {parent_table} WHERE id = {foreign_key} AND outcome = 'kept') THEN 'rejected_parent'"""
    return f"""{table} AS (
        SELECT '{table}' AS table_name, {primary_key} AS id, CASE
            WHEN NOT {part.IS_COMPLETE[table]} OR '' IN ({primary_key}, {foreign_key or "email"}) THEN 'missing_required'
            {parent_checks if parent_table else ""} ELSE 'kept' END AS outcome
        FROM raw_{table})"""


FOREIGN_KEY_OUTCOMES = f"""
    WITH {_foreign_key_check_cte("customers")}, {_foreign_key_check_cte("accounts", "customer_id", "customers")},
    {_foreign_key_check_cte("loans", "customer_id", "customers")}, {_foreign_key_check_cte("transactions", "account_id", "accounts")},
    {_foreign_key_check_cte("loan_payments", "loan_id", "loans")}
    SELECT table_name, outcome, count(*) AS row_count, count(DISTINCT id) AS distinct_keys
    FROM ({part.union_all(f"FROM {table}" for table in part.RAW_COLUMNS)}) GROUP BY ALL"""

UNIFIED_CUSTOMERS = f"""
    WITH a AS (
        SELECT *, count(*) OVER (PARTITION BY customer_id) AS n FROM {part.CUSTOMERS}
        QUALIFY row_number() OVER (PARTITION BY customer_id
            ORDER BY {part.asc_nulls_first_sql("first_name, last_name, email, phone, address, dob")}) = 1
    ), b AS (
        SELECT *, count(*) OVER (PARTITION BY customer_id) AS n FROM ({CLEANED_CUSTOMERS})
        QUALIFY row_number() OVER (PARTITION BY customer_id
            ORDER BY {part.asc_nulls_first_sql("first_name, last_name, address, city, state, zip")}) = 1)
    SELECT customer_id, if(a.n IS NULL, b.first_name, a.first_name) AS first_name,
        if(a.n IS NULL, b.last_name, a.last_name) AS last_name, email, phone, dob,
        if(b.n IS NULL, a.address, b.address) AS address, city, state, zip,
        coalesce(a.n, 0) AS a_rows, coalesce(b.n, 0) AS b_rows
    FROM a FULL JOIN b USING (customer_id)"""
