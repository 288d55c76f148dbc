"""DuckDB SQL reference queries for the business reports."""

from ledgerflow.queries import sql_parts as part

_DISTINCT_VALID_TRANSACTIONS = f"(SELECT DISTINCT * FROM {part.VALID_TRANSACTIONS})"

_COMPLETED_PAYMENTS = f"""(
    SELECT DISTINCT * FROM {part.curated("loan_payments")}
    WHERE isfinite(amount) AND payment_date <= DATE '2024-12-31' AND {part.normalize_text_sql("status")} = 'completed')"""

CUSTOMER_POSITIONS = f"""
    WITH a AS (SELECT DISTINCT * FROM raw_accounts WHERE account_id IS NOT NULL AND isfinite(balance)),
    l AS (SELECT DISTINCT * FROM raw_loans WHERE loan_id IS NOT NULL AND isfinite(amount)),
    t AS (SELECT * FROM raw_transactions WHERE transaction_id IS NOT NULL AND isfinite(amount)),
    held AS (SELECT customer_id, count(DISTINCT account_id) AS n, sum(balance) AS total FROM a GROUP BY ALL),
    lent AS (SELECT customer_id, count(DISTINCT loan_id) AS n, sum(amount) AS total FROM l GROUP BY ALL),
    moved AS (
        SELECT customer_id, count(DISTINCT transaction_id) AS n, max({part.parse_timestamp_sql("transaction_date")}) AS latest
        FROM (SELECT DISTINCT customer_id, account_id FROM a) JOIN t USING (account_id) GROUP BY ALL
    )
    SELECT customer_id, coalesce(held.n, 0) AS account_count, coalesce(held.total, 0) AS balance_total,
        coalesce(lent.n, 0) AS loan_count, coalesce(lent.total, 0) AS loan_total,
        coalesce(moved.n, 0) AS transaction_count, moved.latest AS last_transaction_at
    FROM (SELECT DISTINCT customer_id FROM {part.CUSTOMERS})
    LEFT JOIN held USING (customer_id) LEFT JOIN lent USING (customer_id) LEFT JOIN moved USING (customer_id)"""

TOP_CUSTOMERS = f"""
    WITH totals AS (
        SELECT {part.normalize_text_sql("account_type")} AS account_type, customer_id, round(sum(balance), 2) AS total_balance
        FROM (SELECT DISTINCT * FROM raw_accounts WHERE {part.IS_COMPLETE["accounts"]})
        SEMI JOIN {part.CUSTOMERS} USING (customer_id) GROUP BY 1, 2
    )
    SELECT account_type,
        (row_number() OVER (PARTITION BY account_type ORDER BY total_balance DESC, customer_id))::INT AS balance_rank,
        customer_id, total_balance
    FROM totals QUALIFY balance_rank <= 100"""

# DuckDB's levenshtein counts bytes, so first map each code point in a pair of names to a single ASCII character.
SIMILAR_CUSTOMERS = f"""
    WITH people AS (
        SELECT DISTINCT customer_id, {part.parse_date_sql("dob")} AS born,
            string_split({part.normalize_text_sql("first_name")} || ' ' || {part.normalize_text_sql("last_name")}, '') AS letters
        FROM raw_customers WHERE first_name IS NOT NULL AND last_name IS NOT NULL
    ), pairs AS (
        SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, a.letters AS one, b.letters AS other,
            list_sort(list_distinct(a.letters || b.letters)) AS alphabet
        FROM people a JOIN people b ON a.born = b.born AND a.customer_id < b.customer_id
    )
    SELECT customer_id_a, customer_id_b, min(levenshtein(
        array_to_string([chr(list_position(alphabet, x)) FOR x IN one], ''),
        array_to_string([chr(list_position(alphabet, x)) FOR x IN other], '')
    ))::INT AS distance
    FROM pairs GROUP BY ALL HAVING distance <= 2"""

IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE contacts AS (
        SELECT customer_id, {part.normalize_text_sql("email")} AS contact FROM raw_customers WHERE contains(email, '@')
        UNION SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') FROM raw_customers
    ), shared AS (
        SELECT * FROM contacts WHERE customer_id IS NOT NULL AND contact <> ''
        QUALIFY count(*) OVER (PARTITION BY contact) <= 10
    ), links AS (
        SELECT DISTINCT a.customer_id AS one, b.customer_id AS other FROM shared a JOIN shared b USING (contact)
    ), reach (customer_id, reached) AS (
        SELECT DISTINCT customer_id, customer_id FROM raw_customers WHERE customer_id IS NOT NULL
        UNION SELECT customer_id, other FROM reach JOIN links ON reached = one
    )
    SELECT customer_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL"""

REPAYMENT_STATUS = f"""
    SELECT loan_id, principal, count(payment_id) AS payment_count, coalesce(sum(amount), 0) AS paid_total,
        max(payment_date) AS last_payment_date, (DATE '2024-12-31' - max(payment_date))::INT AS days_since_payment
    FROM (SELECT loan_id, max(amount) AS principal FROM {part.curated("loans")} WHERE isfinite(amount) GROUP BY ALL)
    LEFT JOIN {_COMPLETED_PAYMENTS} USING (loan_id) GROUP BY loan_id, principal"""

PORTFOLIO_SUMMARY = f"""
    WITH loans AS (
        SELECT {part.normalize_text_sql("loan_type")} AS loan_type, {part.normalize_text_sql("status")} AS status, amount, interest_rate
        FROM (SELECT DISTINCT * FROM raw_loans) WHERE {part.IS_COMPLETE["loans"]} AND isfinite(amount) AND amount > 0
    )
    SELECT CASE grouping(loan_type, status) WHEN 0 THEN 'detail' WHEN 1 THEN 'type' ELSE 'all' END AS summary_level,
        loan_type, status, count(*) AS loan_count, sum(amount) AS principal,
        sum(amount * interest_rate) FILTER (isfinite(interest_rate)) / sum(amount) FILTER (isfinite(interest_rate))
            AS weighted_rate
    FROM loans GROUP BY ROLLUP (loan_type, status) HAVING count(*) > 0"""

AMORTIZATION_SCHEDULES = f"""
    WITH loans AS (
        SELECT DISTINCT loan_id, loan_amount AS p, interest_rate, loan_term AS n FROM {part.B_LOAN_RECORDS}
        WHERE loan_id IS NOT NULL AND isfinite(loan_amount) AND loan_amount > 0
            AND interest_rate BETWEEN 0 AND 100 AND loan_term BETWEEN 1 AND 600
    ), instalments AS (SELECT *, interest_rate / 1200 AS r, unnest(range(1, n + 1)) AS k FROM loans),
    debts AS (
        SELECT *, if(r = 0, p * (n - k) / n, p * ((1 + r) ** n - (1 + r) ** k) / ((1 + r) ** n - 1)) AS remaining,
            if(r = 0, p * (n - k + 1) / n, p * ((1 + r) ** n - (1 + r) ** (k - 1)) / ((1 + r) ** n - 1)) AS earlier
        FROM instalments
    )
    SELECT loan_id, k::INT AS instalment, r * earlier + earlier - remaining AS payment, r * earlier AS interest,
        remaining
    FROM debts"""

ROLLED_FORWARD_DEBTS = f"""
    WITH RECURSIVE loans AS (
        SELECT DISTINCT loan_id, amount, interest_rate, {part.parse_date_sql("start_date")} AS started FROM raw_loans
        WHERE loan_id IS NOT NULL AND isfinite(amount) AND amount > 0
            AND isfinite(interest_rate) AND interest_rate BETWEEN 0 AND 100 AND started <= DATE '2024-12-31'
    ), paid AS (
        SELECT loan_id, date_trunc('month', payment_date)::DATE AS month, sum(amount) AS total
        FROM {_COMPLETED_PAYMENTS} GROUP BY ALL
    ), debts AS (
        SELECT *, date_trunc('month', started)::DATE AS month, amount AS debt, false AS repaid FROM loans
        UNION ALL
        SELECT d.loan_id, amount, interest_rate, started, (d.month + INTERVAL 1 MONTH)::DATE,
            debt * (1 + interest_rate / 1200) - coalesce(total, 0) AS next_debt, next_debt < 1
        FROM debts d LEFT JOIN paid p ON d.loan_id = p.loan_id AND p.month = (d.month + INTERVAL 1 MONTH)::DATE
        WHERE NOT repaid AND d.month < DATE '2024-12-01'
    )
    SELECT loan_id, amount, interest_rate, started AS start_date, if(repaid, 0, debt) AS owed,
        if(repaid, month, NULL) AS repaid_month
    FROM debts WHERE repaid OR month = DATE '2024-12-01'"""

ROLL_RATES = f"""
    WITH loans AS (
        SELECT loan_id, date_trunc('month', min(start_date)) AS started, max(amount) AS principal,
            bool_or({part.normalize_text_sql("status")} = 'closed') AS closed
        FROM {part.curated("loans")} WHERE isfinite(amount) AND start_date IS NOT NULL GROUP BY loan_id
    ), paid AS (
        SELECT loan_id, date_trunc('month', payment_date) AS paid_in FROM {_COMPLETED_PAYMENTS} WHERE amount > 0
    ), months AS (
        SELECT *, unnest(generate_series(
            started, if(closed, (SELECT max(paid_in) FROM paid p WHERE p.loan_id = l.loan_id), DATE '2024-12-01'),
            INTERVAL 1 MONTH)) AS month
        FROM loans l
    ), stages AS (
        SELECT m.loan_id, principal, month,
            least(date_diff('month', greatest(started, max(paid_in)), month), 4)::INT AS to_stage
        FROM months m LEFT JOIN paid p ON p.loan_id = m.loan_id AND paid_in <= month
        GROUP BY m.loan_id, principal, started, month
    ), moves AS (SELECT *, lag(to_stage) OVER (PARTITION BY loan_id ORDER BY month) AS from_stage FROM stages)
    SELECT month::DATE AS month_start, from_stage, to_stage, count(*) AS loan_count, sum(principal) AS principal,
        count(*) / sum(count(*)) OVER (PARTITION BY month, from_stage) AS roll_rate
    FROM moves WHERE from_stage IS NOT NULL GROUP BY month, from_stage, to_stage"""

MONTHLY_STATEMENTS = f"""
    SELECT account_id, date_trunc('month', transaction_date)::DATE AS month_start, count(*) AS transaction_count,
        round(sum(greatest(amount, 0)), 2) AS credits, round(sum(greatest(-amount, 0)), 2) AS debits,
        round(sum(sum(amount)) OVER (PARTITION BY account_id ORDER BY month_start), 2) AS cumulative_net
    FROM {_DISTINCT_VALID_TRANSACTIONS} GROUP BY account_id, month_start"""

AVERAGE_BALANCES = f"""
    WITH days AS (
        SELECT account_id, min(balance) AS year_end, DATE '2024-01-01' + unnest(range(366))::INT AS day
        FROM {part.ACCOUNTS} WHERE isfinite(balance) GROUP BY account_id
    ), moves AS (
        SELECT account_id, transaction_date::DATE AS day, sum(amount) AS net FROM {_DISTINCT_VALID_TRANSACTIONS} GROUP BY ALL
    ), balances AS (
        SELECT account_id, day, year_end - coalesce(sum(net) OVER later_days, 0) AS balance
        FROM days LEFT JOIN moves USING (account_id, day)
        WINDOW later_days AS (PARTITION BY account_id ORDER BY day ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
    )
    SELECT account_id, date_trunc('month', day)::DATE AS month_start, arg_max(balance, day) AS closing_balance,
        avg(balance) AS average_balance
    FROM balances GROUP BY ALL"""

RUNNING_TOTALS = f"""
    SELECT account_id, transaction_id, transaction_date, amount,
        round(sum(amount) OVER (PARTITION BY account_id ORDER BY transaction_date, transaction_id), 2) AS running_total
    FROM {_DISTINCT_VALID_TRANSACTIONS}"""

DORMANT_ACCOUNTS = f"""
    SELECT account_id, max(transaction_date) AS last_transaction_at
    FROM (SELECT DISTINCT account_id FROM {part.ACCOUNTS}) LEFT JOIN {part.VALID_TRANSACTIONS} USING (account_id)
    GROUP BY ALL HAVING count(*) FILTER (transaction_date >= TIMESTAMP '2024-10-01') = 0"""

REPEATED_CHARGES = f"""
    WITH charges AS (
        SELECT account_id, amount, description, transaction_id, min(transaction_date) AS booked_at
        FROM {part.VALID_TRANSACTIONS} WHERE amount < 0 GROUP BY ALL
    )
    SELECT account_id, transaction_id, lag(transaction_id) OVER w AS previous_id, amount,
        date_diff('second', lag(booked_at) OVER w, booked_at) AS gap_seconds
    FROM charges WINDOW w AS (PARTITION BY account_id, amount, description ORDER BY booked_at, transaction_id)
    QUALIFY gap_seconds <= 600"""

BUSIEST_DAYS = f"""
    WITH counted AS (
        SELECT account_id, transaction_date, count(*) OVER (
            PARTITION BY account_id ORDER BY transaction_date RANGE INTERVAL 86399 SECONDS PRECEDING
        ) AS recent
        FROM {_DISTINCT_VALID_TRANSACTIONS}
    )
    SELECT account_id, max(recent) AS peak_count,
        first(transaction_date ORDER BY recent DESC, transaction_date) AS peak_at, count(*) AS transaction_count
    FROM counted GROUP BY ALL"""
