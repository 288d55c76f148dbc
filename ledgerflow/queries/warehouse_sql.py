"""DuckDB SQL reference queries for the warehouse jobs."""

from ledgerflow.queries import sql_parts as part

_VALUE_COLUMNS = part.TARGET_COLUMNS[1:]


def _guard_ambiguous_merge_sql(merge_sql: str) -> str:
    is_ambiguous = f"""EXISTS (
        SELECT 1 FROM {part.NEWEST_BATCH} SEMI JOIN balance_target USING (customer_id)
        GROUP BY customer_id HAVING count(*) > 1)"""
    return f"SELECT * FROM ({merge_sql}) WHERE NOT {is_ambiguous} UNION ALL SELECT * FROM balance_target WHERE {is_ambiguous}"


TARGET_ROWS = "SELECT * FROM balance_target"
NEWEST_BATCH_ROWS = f"SELECT * FROM {part.NEWEST_BATCH}"

STAGING_INVENTORY = r"""
    SELECT staging_table,
        try_strptime(regexp_extract(staging_table, '\d{8}_\d{6}$'), '%Y%m%d_%H%M%S') AS staged_at,
        count(*) AS row_count, count(DISTINCT customer_id) AS customer_count
    FROM balance_staging GROUP BY ALL"""

UPSERTED_TARGET = _guard_ambiguous_merge_sql(
    part.upsert_sql(part.TARGET, part.NEWEST_BATCH, "customer_id")
)

UPDATED_TARGET = _guard_ambiguous_merge_sql(
    part.upsert_sql(
        part.TARGET,
        f"(SELECT * FROM {part.NEWEST_BATCH} SEMI JOIN balance_target USING (customer_id))",
        "customer_id",
    )
)

INSERT_ONLY_TARGET = f"""
    SELECT * FROM balance_target
    UNION ALL SELECT * FROM {part.NEWEST_BATCH} ANTI JOIN balance_target USING (customer_id)"""

TARGET_AFTER_BACKFILL = part.upsert_sql(
    part.TARGET,
    part.winners(part.BATCHES, "customer_id", "staging_table"),
    "customer_id",
)

TARGET_BY_ACCOUNT = part.upsert_sql(
    part.TARGET,
    part.winners(part.BATCHES, "customer_id, account_id", "staging_table"),
    "customer_id, account_id",
)

LATEST_DELIVERED_ACCOUNTS = (
    f"SELECT * FROM {part.winners(part.ACCOUNT_UPDATES, 'account_id', 'batch_date')}"
)
UPDATED_ACCOUNTS = part.upsert_sql(
    part.ACCOUNTS, f"({LATEST_DELIVERED_ACCOUNTS})", "account_id"
)

_DAILY_ROWS = f"""(
    SELECT {", ".join(part.TARGET_COLUMNS)}
    FROM (SELECT *, sum(balance) OVER (PARTITION BY customer_id) AS total_account_balance FROM {part.ACCOUNTS})
    JOIN {part.CUSTOMERS} USING (customer_id)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY opened_date DESC NULLS LAST, {part.asc_nulls_first_sql("account_id, balance, account_type")},
            {part.asc_nulls_first_sql("first_name, last_name, email, phone, address, dob")}
    ) = 1)"""
TARGET_AFTER_DAILY_LOAD = part.upsert_sql(part.TARGET, _DAILY_ROWS, "customer_id")

_NIGHTLY_COUNTS = part.union_all(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT customer_id) AS customer_count FROM {name}"
    for name in ("curated_accounts", "curated_customers", "gold", "staging", "target")
)
NIGHTLY_TABLE_COUNTS = f"""
    WITH curated_accounts AS {part.curated_from_csv_sql("accounts")},
    curated_customers AS {part.curated_from_csv_sql("customers")},
    gold AS (SELECT customer_id FROM curated_accounts JOIN curated_customers USING (customer_id)),
    staging AS (SELECT DISTINCT customer_id FROM gold),
    target AS (
        SELECT customer_id FROM balance_target
        UNION ALL SELECT customer_id FROM staging ANTI JOIN balance_target USING (customer_id)
    )
    {_NIGHTLY_COUNTS}"""

NEW_STAGED_CUSTOMERS = "SELECT DISTINCT customer_id FROM balance_staging ANTI JOIN balance_target USING (customer_id)"

NEW_CUSTOMERS_OF_NEWEST_BATCH = f"""
    SELECT DISTINCT customer_id FROM {part.NEWEST_BATCH} ANTI JOIN balance_target USING (customer_id)"""

INSERT_CHECKS = """
    SELECT staging_table, count(DISTINCT t.customer_id) AS present_keys,
        count(DISTINCT s.customer_id) - present_keys AS missing_keys,
        count(*) - count(s.customer_id) AS null_key_rows, missing_keys = 0 AND null_key_rows = 0 AS passed
    FROM balance_staging s
    LEFT JOIN (SELECT DISTINCT customer_id FROM balance_target) t ON s.customer_id = t.customer_id
    GROUP BY staging_table"""

UPDATE_CHECKS = part.union_all(
    f"""SELECT staging_table, '{name}' AS column_name, count(t.customer_id) AS compared_pairs,
        count(t.customer_id) FILTER (s.{name} IS DISTINCT FROM t.{name}) AS mismatches
    FROM balance_staging s LEFT JOIN balance_target t ON s.customer_id = t.customer_id GROUP BY staging_table"""
    for name in _VALUE_COLUMNS
)

DUPLICATE_STAGED_CUSTOMERS = """
    SELECT staging_table, customer_id, count(*) AS staged_rows,
        coalesce(any_value(held), 0) AS target_rows, target_rows > 0 AS blocks_merge
    FROM balance_staging
    LEFT JOIN (SELECT customer_id, count(*) AS held FROM balance_target GROUP BY ALL) USING (customer_id)
    WHERE customer_id IS NOT NULL GROUP BY staging_table, customer_id HAVING count(*) > 1"""

NEWEST_BATCH_CHANGES = f"""
    WITH pairs AS (
        SELECT s.customer_id, s.account_id, t.customer_id IS NOT NULL AS is_match,
            concat_ws(',', {", ".join(f"if(s.{name} IS DISTINCT FROM t.{name}, '{name}', NULL)" for name in _VALUE_COLUMNS)}) AS differing,
            t.total_account_balance AS old_total, s.total_account_balance AS new_total
        FROM {part.NEWEST_BATCH} s LEFT JOIN balance_target t ON s.customer_id = t.customer_id
    )
    SELECT customer_id, account_id,
        CASE WHEN NOT is_match THEN 'insert' WHEN differing = '' THEN 'unchanged' ELSE 'update' END AS change_type,
        if(change_type = 'update', differing, NULL) AS changed_columns, old_total, new_total
    FROM pairs"""

CUSTOMERS_CHANGED_BY_BACKFILL = f"""
    WITH earlier AS {part.TARGET}, later AS ({TARGET_AFTER_BACKFILL}),
    differing AS ((FROM earlier EXCEPT ALL FROM later) UNION ALL (FROM later EXCEPT ALL FROM earlier)),
    counted AS (
        SELECT customer_id,
            (SELECT count(*) FROM earlier e WHERE e.customer_id IS NOT DISTINCT FROM d.customer_id) AS old_rows,
            (SELECT count(*) FROM later l WHERE l.customer_id IS NOT DISTINCT FROM d.customer_id) AS new_rows
        FROM (SELECT DISTINCT customer_id FROM differing) d
    )
    SELECT customer_id, CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END
        AS change, old_rows, new_rows
    FROM counted"""

LATE_ARRIVAL_OVERWRITES = """
    SELECT customer_id, max(staging_table) AS newest_batch,
        last(staging_table ORDER BY arrived_at, staging_table) AS last_loaded_batch
    FROM (SELECT *, max(loaded_at) OVER (PARTITION BY staging_table) AS arrived_at FROM balance_staging)
    WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING newest_batch <> last_loaded_batch"""

CUSTOMER_VERSIONS = f"""
    WITH starts AS (
        SELECT * FROM {part.accepted_rows_sql(part.BATCHES, "customer_id", "staging_table")}
        WINDOW w AS (PARTITION BY customer_id ORDER BY staging_table)
        QUALIFY {" OR ".join(f"{name} IS DISTINCT FROM lag({name}) OVER w" for name in part.TARGET_COLUMNS)}
    )
    SELECT * EXCLUDE (staging_table), staging_table AS from_batch,
        lead(staging_table) OVER (PARTITION BY customer_id ORDER BY staging_table) AS to_batch
    FROM starts"""

_ROW_STRUCT = f"struct_pack({', '.join(_VALUE_COLUMNS)})"

FAILED_CUSTOMERS = f"""
    WITH staged AS (
        SELECT staging_table, customer_id, count(*) AS staged_rows, list_sort(list(DISTINCT {_ROW_STRUCT})) AS staged
        FROM balance_staging GROUP BY staging_table, customer_id
    ), held AS (
        SELECT customer_id, count(*) AS held_rows, list_sort(list(DISTINCT {_ROW_STRUCT})) AS held
        FROM balance_target GROUP BY customer_id)
    SELECT staging_table, customer_id, if(held_rows IS NULL, 'missing', 'different') AS finding, staged_rows,
        coalesce(held_rows, 0) AS target_rows
    FROM staged LEFT JOIN held USING (customer_id) WHERE staged.staged IS DISTINCT FROM held.held"""

# A customer's pre-merge values come from their previous accepted row, falling back to the initial target rows.
MERGE_EFFECTS = f"""
    WITH accepted AS (
        SELECT staging_table, customer_id, {_ROW_STRUCT} AS incoming,
            lag({_ROW_STRUCT}) OVER (PARTITION BY customer_id ORDER BY staging_table) AS earlier
        FROM {part.accepted_rows_sql(part.BATCHES, "customer_id", "staging_table")}
    ), met AS (
        SELECT staging_table, customer_id, incoming, coalesce(earlier, original) AS held
        FROM accepted LEFT JOIN (SELECT customer_id, {_ROW_STRUCT} AS original FROM balance_target) USING (customer_id)
    ), batches AS (SELECT staging_table, count(*) AS n FROM (SELECT DISTINCT * FROM {part.BATCHES}) GROUP BY ALL
    ), effects AS (
        SELECT staging_table, n - count(DISTINCT customer_id) AS rows_set_aside,
            count(customer_id) - count(held) AS rows_inserted,
            count(held) FILTER (held IS DISTINCT FROM incoming) AS rows_changed,
            count(held) FILTER (held IS NOT DISTINCT FROM incoming) AS rows_unchanged
        FROM batches LEFT JOIN met USING (staging_table) GROUP BY staging_table, n)
    SELECT *,
        (SELECT count(*) FROM balance_target) + sum(rows_inserted) OVER (ORDER BY staging_table)::BIGINT AS target_rows
    FROM effects"""
