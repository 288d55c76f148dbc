"""DuckDB reference SQL for the data quality queries."""

from ledgerflow.queries import sql_parts as part


def _null_counts_sql(table: str) -> str:
    return ", ".join(
        f"count(*) - count(t.{column}) AS {column}"
        for column in part.RAW_COLUMNS[table]
    )


ACCOUNT_QUALITY = f"""
    SELECT count(*) AS total_rows, count(*) - count(t.account_id) AS null_key_rows, {_null_counts_sql("accounts")}
    FROM {part.ACCOUNTS} t"""

CURATED_TRANSACTION_COUNT = (
    f"SELECT count(*) AS row_count FROM {part.curated('transactions')}"
)
NULL_ACCOUNT_IDS = (
    "SELECT count(*) AS null_key_rows FROM raw_accounts WHERE account_id IS NULL"
)
TRANSACTION_NULLS = f"SELECT {_null_counts_sql('transactions')} FROM raw_transactions t"
STAGED_CUSTOMER_IDS = "SELECT DISTINCT customer_id FROM balance_staging"

COLUMN_PROFILES = part.union_all(
    f"""SELECT 'raw_{table}' AS table_name, '{column}' AS column_name, {position} AS column_position,
        replace(lower(typeof(min({column}))), 'varchar', 'string') AS data_type,
        count(*) AS row_count, count(*) - count({column}) AS null_count
    FROM raw_{table}"""
    for table, columns in part.RAW_COLUMNS.items()
    for position, column in enumerate(columns, start=1)
)

CURATION_COUNTS = part.union_all(
    f"""SELECT '{table}' AS table_name, count(*) AS rows_read,
        count(*) FILTER (NOT complete) AS rows_dropped, count(*) FILTER (complete) AS rows_kept,
        {" + ".join(f"count({column}) FILTER (complete AND {parse_expr} IS NULL)" for column, parse_expr in date_exprs.items())}
            AS unparseable_dates
    FROM (SELECT *, {part.IS_COMPLETE[table]} AS complete FROM raw_{table})"""
    for table, date_exprs in part.PARSED_DATES.items()
)

REJECTED_DATE_SHAPES = part.union_all(
    f"""SELECT 'raw_{table}' AS table_name, '{column}' AS column_name, regexp_replace({column}, '[0-9]', '9', 'g') AS shape,
        count(*) AS cell_count, min({column}) AS lowest_value
    FROM raw_{table} WHERE {column} IS NOT NULL AND {parse_expr} IS NULL GROUP BY shape"""
    for table, date_exprs in part.PARSED_DATES.items()
    for column, parse_expr in date_exprs.items()
)

DUPLICATE_KEYS = part.union_all(
    f"""SELECT 'raw_{table}' AS table_name, {key} AS key_value, count(*) AS row_count,
        count(DISTINCT row({", ".join(non_key_columns)})) AS distinct_rows
    FROM raw_{table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"""
    for table, (key, *non_key_columns) in part.RAW_COLUMNS.items()
)

ORPHAN_COUNTS = part.union_all(
    f"""SELECT '{child}' AS child_table, count(*) AS child_rows, count(*) - count(c.{key}) AS null_references,
        count(c.{key}) FILTER (p.{key} IS NULL) AS orphan_rows,
        count(DISTINCT c.{key}) FILTER (p.{key} IS NULL) AS orphan_keys
    FROM {child} c LEFT JOIN (SELECT DISTINCT {key} FROM {parent}) p ON c.{key} = p.{key}"""
    for child, key, parent in [
        ("raw_accounts", "customer_id", "raw_customers"),
        ("raw_loans", "customer_id", "raw_customers"),
        ("raw_transactions", "account_id", "raw_accounts"),
        ("raw_loan_payments", "loan_id", "raw_loans"),
    ]
)

FILE_HEADERS = """
    WITH declared (feed, expected) AS (VALUES
        ('a_accounts', 'account_id,customer_id,balance,account_type,opened_date'),
        ('a_transactions', 'transaction_id,account_id,transaction_date,amount,type,description'),
        ('b_accounts', 'account_id,customer_id,account_type,balance'),
        ('b_customers', 'customer_id,first_name,last_name,address,city,state,zip'),
        ('b_loan_payments', 'payment_id,loan_id,payment_date,payment_amount'),
        ('b_loans', 'loan_id,customer_id,loan_amount,interest_rate,loan_term'),
        ('b_transactions', 'transaction_id,account_id,transaction_date,transaction_amount,transaction_type')
    ), files AS (
        SELECT feed, file_name, max(line) FILTER (line_no = 1) AS header,
            count(*) FILTER (line_no <> 1 AND trim(line, ' ') <> '') AS record_count
        FROM landing_lines GROUP BY ALL
    )
    SELECT feed, file_name, header, coalesce(lower(header) = expected, false) AS header_ok, record_count
    FROM files LEFT JOIN declared USING (feed)"""

MALFORMED_TRANSACTION_LINES = f"""
    SELECT file_name, line_no, CASE
        WHEN len(f) < 5 THEN 'too_few_fields'
        WHEN len(f) > 5 THEN 'too_many_fields'
        WHEN f[3] IS NOT NULL AND {part.parse_lenient_timestamp_sql("f[3]")} IS NULL THEN 'bad_timestamp'
        WHEN f[4] IS NOT NULL AND {part.parse_double_sql("f[4]")} IS NULL THEN 'bad_number' END AS reason, line
    FROM {part.feed_records_sql("b_transactions")} WHERE reason IS NOT NULL"""

_BALANCE_BUCKET = (
    "len([edge FOR edge IN [-1000, 0, 100, 1000, 10000, 100000] IF balance >= edge])"
)
_BUCKET_SHARE = f"(count(*) FILTER ({_BALANCE_BUCKET} = band) + 0.5) / (count(*) + 3.5)"
BALANCE_DRIFT = f"""
    WITH usual AS (
        SELECT band, {_BUCKET_SHARE} AS expected
        FROM (SELECT balance, unnest(range(7)) AS band FROM raw_accounts WHERE isfinite(balance)) GROUP BY band
    ), delivered AS (
        SELECT batch_date, band, count(*) AS value_count, {_BUCKET_SHARE} AS share
        FROM (SELECT *, unnest(range(7)) AS band FROM account_updates WHERE isfinite(balance)) GROUP BY batch_date, band
    )
    SELECT batch_date, value_count, sum((share - expected) * ln(share / expected)) AS drift
    FROM delivered JOIN usual USING (band) GROUP BY ALL"""
