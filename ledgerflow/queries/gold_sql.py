"""DuckDB reference SQL for the gold queries."""

from ledgerflow.queries import sql_parts as part


def _account_totals_sql(accounts_sql: str, customers_sql: str) -> str:
    return f"""
        SELECT customer_id, a.* EXCLUDE (customer_id, total_balance), c.* EXCLUDE (customer_id), total_balance
        FROM (SELECT *, sum(balance) OVER (PARTITION BY customer_id) AS total_balance FROM {accounts_sql}) a
        JOIN {customers_sql} c USING (customer_id)"""


ACCOUNT_TOTALS = _account_totals_sql(part.ACCOUNTS, part.CUSTOMERS)

LAYOUT_B_ACCOUNT_TOTALS = _account_totals_sql(
    f"(SELECT * FROM {part.B_ACCOUNT_RECORDS} WHERE account_id IS NOT NULL)",
    part.B_CUSTOMER_RECORDS,
)

_UPDATES = (
    f"(SELECT account_id, customer_id, balance, batch_date FROM {part.ACCOUNT_UPDATES})"
)
_UPDATED_ACCOUNTS = part.upsert_sql(
    f"(SELECT account_id, customer_id, balance FROM {part.ACCOUNTS})",
    part.winners(_UPDATES, "account_id", "batch_date"),
    "account_id",
)
REFRESHED_ACCOUNT_TOTALS = _account_totals_sql(
    f"({_UPDATED_ACCOUNTS})", f"(SELECT customer_id, email FROM {part.CUSTOMERS})"
)

OWNED_ACCOUNTS = f"""
    SELECT customer_id, a.* EXCLUDE (customer_id), c.* EXCLUDE (customer_id)
    FROM {part.ACCOUNTS} a JOIN {part.CUSTOMERS} c USING (customer_id)"""

OWNED_ACCOUNTS_WITH_PAIRED_TOTAL = f"""
    SELECT *, sum(balance) OVER (PARTITION BY customer_id) AS total_balance FROM ({OWNED_ACCOUNTS})"""

SNAPSHOT_WITHOUT_LOAD_TIME = f"""
    SELECT customer_id, first_name, last_name, email, phone, address, dob,
        account_id, balance, account_type, opened_date, total_balance
    FROM ({OWNED_ACCOUNTS_WITH_PAIRED_TOTAL})
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, account_id
        ORDER BY {part.asc_nulls_first_sql("first_name, last_name, email, phone, address, dob")},
            {part.asc_nulls_first_sql("balance, account_type, opened_date")}
    ) = 1"""

DISTINCT_ACCOUNT_TOTALS = f"""
    SELECT *, sum(balance) OVER (PARTITION BY customer_id) AS total_balance
    FROM (SELECT customer_id, account_id, min(balance) AS balance FROM ({OWNED_ACCOUNTS}) GROUP BY ALL)"""

RAW_ACCOUNTS_WITH_TOTAL = """
    SELECT customer_id, * EXCLUDE (customer_id),
        if(customer_id IS NULL, NULL, sum(balance) OVER (PARTITION BY customer_id)) AS total_balance
    FROM raw_accounts"""

CUSTOMER_TOTALS = f"SELECT customer_id, sum(balance) AS total_balance FROM {part.ACCOUNTS} GROUP BY ALL"
PAIRED_CUSTOMER_TOTALS = f"SELECT customer_id, sum(balance) AS total_balance FROM ({OWNED_ACCOUNTS}) GROUP BY ALL"

CONTROL_TOTALS = f"""
    WITH judged AS (
        SELECT balance, CASE
            WHEN NOT {part.IS_COMPLETE["accounts"]} THEN 'dropped'
            WHEN customer_id IN (SELECT customer_id FROM {part.CUSTOMERS}) THEN 'in_gold'
            ELSE 'no_owner' END AS fate
        FROM raw_accounts
    )
    SELECT f.fate, count(j.fate) AS row_count, coalesce(sum(balance) FILTER (isfinite(balance)), 0) AS balance_total
    FROM (VALUES ('dropped'), ('in_gold'), ('no_owner')) f (fate) LEFT JOIN judged j ON f.fate = j.fate
    GROUP BY ALL"""

INFLATED_TOTALS = f"""
    SELECT customer_id, customer_rows, account_rows, distinct_accounts, total_before_pairing,
        total_balance AS total_after_pairing
    FROM (SELECT customer_id, count(*) AS customer_rows FROM {part.CUSTOMERS} GROUP BY ALL)
    JOIN (
        SELECT customer_id, count(*) AS account_rows, count(DISTINCT account_id) AS distinct_accounts,
            sum(balance) AS total_before_pairing
        FROM {part.ACCOUNTS} GROUP BY ALL
    ) USING (customer_id)
    JOIN ({PAIRED_CUSTOMER_TOTALS}) USING (customer_id)
    WHERE customer_rows > 1 OR account_rows > distinct_accounts"""

TOTAL_DRIFT = f"""
    SELECT customer_id, stated_total, total_balance AS computed_total, CASE
        WHEN a.customer_id IS NULL THEN 'only_target'
        WHEN t.customer_id IS NULL THEN 'only_accounts'
        WHEN abs(stated_total - total_balance) < 0.005 THEN 'equal'
        ELSE 'different' END AS verdict
    FROM (
        SELECT customer_id, max(total_account_balance) FILTER (isfinite(total_account_balance)) AS stated_total
        FROM balance_target WHERE customer_id IS NOT NULL GROUP BY ALL
    ) t FULL JOIN ({CUSTOMER_TOTALS}) a USING (customer_id)"""
