"""DuckDB SQL fragments shared by the ``_sql`` modules.

The reference queries favor simplicity over scalability and are independent of the library's own specs.
They expect the bank's tables to be registered as views, and return timezone-naive UTC timestamps.
"""


def parse_date_sql(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') THEN try_strptime({expr}, '%Y-%m-%d')::DATE END"


def parse_timestamp_sql(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END"


def parse_lenient_timestamp_sql(expr: str) -> str:
    pattern = r"^ *(\d{4}-\d\d?-\d\d?)(?:[ T]((?:[01]?\d|2[0-3]):\d\d?(?::\d\d?(?:\.\d*)?)?)(?:Z|([+-]\d\d:\d\d))?)? *$"
    date_part, time_part, offset = (
        f"nullif(regexp_extract({expr}, '{pattern}', {group}), '')"
        for group in (1, 2, 3)
    )
    return f"""(try_cast({date_part} AS DATE) + try_cast(coalesce({time_part}, '0:0:0') AS TIME)
        - (coalesce(ltrim({offset}, '+'), '00:00') || ':00')::INTERVAL)"""


def parse_double_sql(expr: str) -> str:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *|NaN|-?Inf"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast(trim({expr}) AS DOUBLE) END"


def parse_integer_sql(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d+') THEN try_cast({expr} AS INTEGER) END"


def feed_records_sql(feed: str) -> str:
    """Build a subquery that parses each CSV record of a feed into a list ``f`` of unquoted fields."""
    return rf"""(
        SELECT *, [
            nullif(CASE WHEN x LIKE '"%"' THEN regexp_replace(x[2:-2], '\\(["\\])', '\1', 'g') ELSE x END, '')
            FOR x IN regexp_extract_all(',' || line, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1)
        ] AS f
        FROM landing_lines WHERE feed = '{feed}' AND line_no <> 1 AND trim(line, ' ') <> '')"""


def normalize_text_sql(expr: str) -> str:
    return f"lower(trim({expr}, ' '))"


def union_all(queries) -> str:
    return "\nUNION ALL\n".join(queries)


def asc_nulls_first_sql(columns: str) -> str:
    """Build an ORDER BY list that sorts the comma-separated columns ascending, with nulls first."""
    return ", ".join(f"{name.strip()} NULLS FIRST" for name in columns.split(","))


RAW_COLUMNS = {
    "accounts": "account_id customer_id balance account_type opened_date".split(),
    "customers": "customer_id first_name last_name email phone address dob".split(),
    "loan_payments": "payment_id loan_id payment_date amount status".split(),
    "loans": "loan_id customer_id loan_type amount interest_rate start_date end_date status".split(),
    "transactions": "transaction_id account_id transaction_date amount type description".split(),
}
IS_COMPLETE = {
    "accounts": "(account_id IS NOT NULL AND customer_id IS NOT NULL AND coalesce(NOT isnan(balance), false))",
    "customers": "(customer_id IS NOT NULL AND email IS NOT NULL)",
    "loan_payments": "(payment_id IS NOT NULL AND loan_id IS NOT NULL AND coalesce(NOT isnan(amount), false))",
    "loans": "(loan_id IS NOT NULL AND customer_id IS NOT NULL AND coalesce(NOT isnan(amount), false))",
    "transactions": "(transaction_id IS NOT NULL AND account_id IS NOT NULL AND coalesce(NOT isnan(amount), false))",
}
PARSED_DATES = {
    "accounts": {"opened_date": parse_date_sql("opened_date")},
    "customers": {"dob": parse_date_sql("dob")},
    "loan_payments": {"payment_date": parse_date_sql("payment_date")},
    "loans": {
        "start_date": parse_date_sql("start_date"),
        "end_date": parse_date_sql("end_date"),
    },
    "transactions": {"transaction_date": parse_timestamp_sql("transaction_date")},
}


def curated(table: str, source: str | None = None) -> str:
    date_exprs = ", ".join(
        f"{expr} AS {name}" for name, expr in PARSED_DATES[table].items()
    )
    return f"(SELECT * REPLACE ({date_exprs}) FROM {source or 'raw_' + table} WHERE {IS_COMPLETE[table]})"


def curated_from_csv_sql(table: str, source: str | None = None) -> str:
    """Build a subquery that curates a raw table after a CSV round trip, which turns empty strings into nulls."""
    string_columns = [
        name
        for name in RAW_COLUMNS[table]
        if name not in ("balance", "amount", "interest_rate")
    ]
    nullif_exprs = ", ".join(f"nullif({name}, '') AS {name}" for name in string_columns)
    return curated(
        table, f"(SELECT * REPLACE ({nullif_exprs}) FROM {source or 'raw_' + table})"
    )


def accepted_rows_sql(source: str, keys: str, batch: str) -> str:
    """Build a subquery that drops exact duplicates, then keeps rows whose keys are non-null and unique per batch."""
    keys_not_null = " AND ".join(
        f"{key.strip()} IS NOT NULL" for key in keys.split(",")
    )
    return f"""(SELECT * FROM (SELECT DISTINCT * FROM {source}) WHERE {keys_not_null}
        QUALIFY count(*) OVER (PARTITION BY {batch}, {keys}) = 1)"""


def winners(source: str, keys: str, batch: str) -> str:
    newest_first = ", ".join(f"{name.strip()} DESC" for name in batch.split(","))
    return f"""(SELECT * EXCLUDE ({batch}) FROM {accepted_rows_sql(source, keys, batch)}
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {newest_first}) = 1)"""


def upsert_sql(target: str, source: str, keys: str) -> str:
    """Build a query that keeps unmatched target rows, updates every matched one, and adds unmatched source rows."""
    return f"""
        WITH t AS {target}, s AS {source}
        SELECT * FROM t ANTI JOIN s USING ({keys})
        UNION ALL SELECT s.* FROM s LEFT JOIN t USING ({keys})"""


ACCOUNTS = curated("accounts")
CUSTOMERS = curated("customers")
ACCOUNT_UPDATES = curated("accounts", "account_updates")
VALID_TRANSACTIONS = f"(SELECT * FROM {curated('transactions')} WHERE isfinite(amount) AND transaction_date IS NOT NULL)"

TARGET_COLUMNS = (
    "customer_id first_name last_name account_id balance account_type opened_date email phone address dob "
    "total_account_balance"
).split()
TARGET = "(SELECT * FROM balance_target)"
BATCHES = "(SELECT * EXCLUDE (loaded_at) FROM balance_staging)"
NEWEST_BATCH = """(SELECT * EXCLUDE (staging_table, loaded_at) FROM balance_staging
    WHERE staging_table = (SELECT max(staging_table) FROM balance_staging))"""

A_ACCOUNT_RECORDS = f"""(SELECT f[1] AS account_id, f[2] AS customer_id, {parse_double_sql("f[3]")} AS balance,
    f[4] AS account_type, f[5] AS opened_date FROM {feed_records_sql("a_accounts")})"""
A_TRANSACTION_RECORDS = f"""(SELECT f[1] AS transaction_id, f[2] AS account_id, f[3] AS transaction_date,
    {parse_double_sql("f[4]")} AS amount, f[5] AS type, f[6] AS description FROM {feed_records_sql("a_transactions")})"""
B_ACCOUNT_RECORDS = f"""(SELECT f[1] AS account_id, f[2] AS customer_id, f[3] AS account_type,
    {parse_double_sql("f[4]")} AS balance FROM {feed_records_sql("b_accounts")})"""
B_CUSTOMER_RECORDS = f"""(SELECT f[1] AS customer_id, f[2] AS first_name, f[3] AS last_name, f[4] AS address,
    f[5] AS city, f[6] AS state, f[7] AS zip FROM {feed_records_sql("b_customers")})"""
B_LOAN_RECORDS = f"""(SELECT f[1] AS loan_id, f[2] AS customer_id, {parse_double_sql("f[3]")} AS loan_amount,
    {parse_double_sql("f[4]")} AS interest_rate, {parse_integer_sql("f[5]")} AS loan_term FROM {feed_records_sql("b_loans")})"""
B_PAYMENT_RECORDS = f"""(SELECT f[1] AS payment_id, f[2] AS loan_id, {parse_lenient_timestamp_sql("f[3]")} AS payment_date,
    {parse_double_sql("f[4]")} AS payment_amount FROM {feed_records_sql("b_loan_payments")})"""
B_TRANSACTION_RECORDS = f"""(SELECT f[1] AS transaction_id, f[2] AS account_id,
    {parse_lenient_timestamp_sql("f[3]")} AS transaction_date, {parse_double_sql("f[4]")} AS transaction_amount, f[5] AS transaction_type
    FROM {feed_records_sql("b_transactions")})"""
