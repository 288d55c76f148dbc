"""Map each query that has a SQL reference implementation to its SQL statement."""

from ledgerflow.queries import (
    cleaning,
    cleaning_sql,
    curation,
    curation_sql,
    gold,
    gold_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    warehouse,
    warehouse_sql,
)

REFERENCE_SQL = {
    curation.curate_all_tables: curation_sql.CURATED_TABLE_COUNTS,
    curation.curate_accounts: curation_sql.CURATED_ACCOUNTS,
    curation.curate_customers: curation_sql.CURATED_CUSTOMERS,
    curation.curate_loans: curation_sql.CURATED_LOANS,
    curation.curate_loan_payments: curation_sql.CURATED_LOAN_PAYMENTS,
    curation.curate_transactions: curation_sql.CURATED_TRANSACTIONS,
    curation.csv_to_curated: curation_sql.CURATED_ACCOUNT_FILES,
    curation.curate_misfiled_accounts: curation_sql.RESCUED_ACCOUNT_FILES,
    curation.curate_with_fallback_dates: curation_sql.TRANSACTIONS_WITH_FALLBACK_TIMES,
    curation.clean_all_tables: curation_sql.CLEANED_FEED_COUNTS,
    curation.clean_accounts: curation_sql.CLEANED_ACCOUNTS,
    curation.clean_customers: curation_sql.CLEANED_CUSTOMERS,
    curation.clean_loans: curation_sql.CLEANED_LOANS,
    curation.clean_loan_payments: curation_sql.CLEANED_LOAN_PAYMENTS,
    curation.clean_transactions: curation_sql.CLEANED_TRANSACTIONS,
    curation.curate_with_quarantine: curation_sql.PAYMENT_OUTCOMES,
    curation.curate_linked_tables: curation_sql.FOREIGN_KEY_OUTCOMES,
    curation.publish_plain_tables: curation_sql.PUBLISHED_METRICS,
    curation.unify_customer_layouts: curation_sql.UNIFIED_CUSTOMERS,
    curation.csv_scan: curation_sql.SCANNED_TRANSACTION_FILES,
    curation.csv_scan_typed: curation_sql.SCANNED_PAYMENT_FILES,
    curation.parquet_scan: curation_sql.STORED_ACCOUNTS,
    curation.parquet_overwrite: curation_sql.REPLACED_LOANS,
    cleaning.drop_null_key: cleaning_sql.CUSTOMERS_WITH_ID,
    cleaning.drop_missing_required: cleaning_sql.COMPLETE_ACCOUNTS,
    cleaning.filter_is_null: cleaning_sql.ACCOUNTS_WITHOUT_ID,
    cleaning.filter_not_null: cleaning_sql.LOANS_WITH_RATE,
    cleaning.filter_positive_amount: cleaning_sql.POSITIVE_PAYMENTS,
    cleaning.project_alias: cleaning_sql.STATED_TOTALS,
    cleaning.derive_column: cleaning_sql.LOANS_WITH_TERM,
    cleaning.parse_date: cleaning_sql.PARSED_BIRTH_DATES,
    cleaning.parse_timestamp: cleaning_sql.PARSED_BOOKING_TIMES,
    cleaning.convert_temporal: cleaning_sql.CONVERTED_LOANS,
    cleaning.stamp_load_time: cleaning_sql.ACCOUNTS_WITH_LOAD_TIMESTAMP,
    cleaning.null_flags: cleaning_sql.NULL_COLUMNS_OF_ACCOUNTS,
    cleaning.dedupe_primary_key: cleaning_sql.DEDUPLICATED_TRANSACTIONS,
    cleaning.dedupe_composite_key: cleaning_sql.DEDUPLICATED_ACCOUNTS,
    quality.quality_report: quality_sql.ACCOUNT_QUALITY,
    quality.row_count: quality_sql.CURATED_TRANSACTION_COUNT,
    quality.null_key_count: quality_sql.NULL_ACCOUNT_IDS,
    quality.null_profile: quality_sql.TRANSACTION_NULLS,
    quality.distinct_keys: quality_sql.STAGED_CUSTOMER_IDS,
    quality.column_profile: quality_sql.COLUMN_PROFILES,
    quality.curation_audit: quality_sql.CURATION_COUNTS,
    quality.unparseable_dates_report: quality_sql.REJECTED_DATE_SHAPES,
    quality.duplicate_key_report: quality_sql.DUPLICATE_KEYS,
    quality.orphan_reference_report: quality_sql.ORPHAN_COUNTS,
    quality.delivery_balance_drift: quality_sql.BALANCE_DRIFT,
    quality.csv_header_check: quality_sql.FILE_HEADERS,
    quality.csv_malformed_lines: quality_sql.MALFORMED_TRANSACTION_LINES,
    gold.gold_account_totals: gold_sql.ACCOUNT_TOTALS,
    gold.gold_snapshot_dedupe_first: gold_sql.DISTINCT_ACCOUNT_TOTALS,
    gold.gold_account_totals_from_csv: gold_sql.LAYOUT_B_ACCOUNT_TOTALS,
    gold.gold_incremental_refresh: gold_sql.REFRESHED_ACCOUNT_TOTALS,
    gold.join_inner: gold_sql.OWNED_ACCOUNTS,
    gold.join_total_left: gold_sql.RAW_ACCOUNTS_WITH_TOTAL,
    gold.join_total_inner: gold_sql.OWNED_ACCOUNTS_WITH_PAIRED_TOTAL,
    gold.sum_by_customer: gold_sql.CUSTOMER_TOTALS,
    gold.sum_after_join: gold_sql.PAIRED_CUSTOMER_TOTALS,
    gold.balance_control_totals: gold_sql.CONTROL_TOTALS,
    gold.gold_total_reconciliation: gold_sql.INFLATED_TOTALS,
    gold.target_gold_drift: gold_sql.TOTAL_DRIFT,
    warehouse.table_scan: warehouse_sql.TARGET_ROWS,
    warehouse.create_target: warehouse_sql.NEWEST_BATCH_ROWS,
    warehouse.stage_batch: warehouse_sql.NEWEST_BATCH_ROWS,
    warehouse.stage_batches: warehouse_sql.STAGING_INVENTORY,
    warehouse.merge_upsert: warehouse_sql.UPSERTED_TARGET,
    warehouse.merge_update_matched: warehouse_sql.UPDATED_TARGET,
    warehouse.merge_insert_unmatched: warehouse_sql.INSERT_ONLY_TARGET,
    warehouse.apply_staged_batches: warehouse_sql.TARGET_AFTER_BACKFILL,
    warehouse.merge_by_account: warehouse_sql.TARGET_BY_ACCOUNT,
    warehouse.merge_curated_by_key: warehouse_sql.UPDATED_ACCOUNTS,
    warehouse.merge_or_create: warehouse_sql.LATEST_DELIVERED_ACCOUNTS,
    warehouse.daily_balance_upsert: warehouse_sql.TARGET_AFTER_DAILY_LOAD,
    warehouse.nightly_run_with_restart: warehouse_sql.NIGHTLY_TABLE_COUNTS,
    warehouse.new_staged_customers: warehouse_sql.NEW_STAGED_CUSTOMERS,
    warehouse.new_keys_anti_join: warehouse_sql.NEW_CUSTOMERS_OF_NEWEST_BATCH,
    warehouse.validate_inserts: warehouse_sql.INSERT_CHECKS,
    warehouse.validate_updates: warehouse_sql.UPDATE_CHECKS,
    warehouse.validation_failures: warehouse_sql.FAILED_CUSTOMERS,
    warehouse.catalog_merge_log: warehouse_sql.MERGE_EFFECTS,
    warehouse.merge_cardinality_check: warehouse_sql.DUPLICATE_STAGED_CUSTOMERS,
    warehouse.merge_change_log: warehouse_sql.NEWEST_BATCH_CHANGES,
    warehouse.target_version_diff: warehouse_sql.CUSTOMERS_CHANGED_BY_BACKFILL,
    warehouse.late_batch_overwrites: warehouse_sql.LATE_ARRIVAL_OVERWRITES,
    warehouse.balance_history: warehouse_sql.CUSTOMER_VERSIONS,
    reports.customer_position: reports_sql.CUSTOMER_POSITIONS,
    reports.top_customers_by_balance: reports_sql.TOP_CUSTOMERS,
    reports.similar_customer_pairs: reports_sql.SIMILAR_CUSTOMERS,
    reports.customer_identity_clusters: reports_sql.IDENTITY_CLUSTERS,
    reports.loan_repayment_status: reports_sql.REPAYMENT_STATUS,
    reports.loan_portfolio_summary: reports_sql.PORTFOLIO_SUMMARY,
    reports.loan_amortization_schedule: reports_sql.AMORTIZATION_SCHEDULES,
    reports.loan_interest_rollforward: reports_sql.ROLLED_FORWARD_DEBTS,
    reports.loan_roll_rates: reports_sql.ROLL_RATES,
    reports.account_monthly_statement: reports_sql.MONTHLY_STATEMENTS,
    reports.account_average_balance: reports_sql.AVERAGE_BALANCES,
    reports.account_running_total: reports_sql.RUNNING_TOTALS,
    reports.dormant_accounts: reports_sql.DORMANT_ACCOUNTS,
    reports.repeated_charges: reports_sql.REPEATED_CHARGES,
    reports.transaction_velocity: reports_sql.BUSIEST_DAYS,
    streams.incremental_upsert: streams_sql.TARGET_AFTER_ARRIVALS,
    streams.stream_csv_ingest: streams_sql.INGESTED_TRANSACTIONS,
    streams.stream_dedupe_transactions: streams_sql.DISTINCT_TRANSACTIONS,
    streams.stream_daily_totals: streams_sql.DAILY_TOTALS,
    streams.stream_enrich_transactions: streams_sql.OWNED_TRANSACTIONS,
    streams.stream_customer_totals: streams_sql.CURRENT_CUSTOMER_TOTALS,
    streams.stream_batch_quality: streams_sql.DELIVERY_QUALITY,
}
