"""DuckDB SQL reference queries for the final results of the streaming jobs."""

from ledgerflow.queries import sql_parts as part

_ARRIVING_BATCHES = """(
    SELECT * EXCLUDE (loaded_at), max(loaded_at) OVER (PARTITION BY staging_table) AS arrived_at
    FROM balance_staging)"""
TARGET_AFTER_ARRIVALS = part.upsert_sql(
    part.TARGET,
    part.winners(_ARRIVING_BATCHES, "customer_id", "arrived_at, staging_table"),
    "customer_id",
)

INGESTED_TRANSACTIONS = (
    f"SELECT * FROM {part.curated('transactions', part.A_TRANSACTION_RECORDS)}"
)
DISTINCT_TRANSACTIONS = (
    "SELECT DISTINCT * FROM raw_transactions WHERE transaction_id IS NOT NULL"
)

DAILY_TOTALS = f"""
    SELECT transaction_date::DATE AS booking_date, {part.normalize_text_sql("type")} AS transaction_type,
        count(*) AS transaction_count, sum(greatest(amount, 0)) AS credits, sum(greatest(-amount, 0)) AS debits
    FROM {part.VALID_TRANSACTIONS} GROUP BY ALL"""

OWNED_TRANSACTIONS = f"""
    SELECT transaction_id, account_id, customer_id, transaction_date, amount
    FROM {part.curated("transactions")}
    LEFT JOIN (SELECT DISTINCT account_id, customer_id FROM {part.ACCOUNTS}) USING (account_id)"""

CURRENT_CUSTOMER_TOTALS = f"""
    WITH current_rows AS (
        SELECT * FROM (SELECT * FROM {part.ACCOUNTS} UNION ALL BY NAME SELECT * FROM {part.ACCOUNT_UPDATES})
        QUALIFY row_number() OVER (
            PARTITION BY account_id ORDER BY batch_date DESC NULLS LAST, balance, customer_id
        ) = 1
    )
    SELECT customer_id, count(*) AS account_count, sum(balance) AS total_balance FROM current_rows GROUP BY ALL"""

DELIVERY_QUALITY = f"""
    SELECT batch_date, count(*) AS row_count, count(*) - count(account_id) AS null_key_rows,
        count(*) FILTER (NOT {part.IS_COMPLETE["accounts"]}) AS rejected_rows,
        count(opened_date) - count({part.parse_date_sql("opened_date")}) AS unparseable_dates
    FROM account_updates GROUP BY ALL"""
