WITH active AS MATERIALIZED (
    SELECT account_id, txn_date AS date_key, count(*) AS rows_of_day, sum(credit_amount - debit_amount) AS flow,
        last(balance ORDER BY _loaded_at, statement_id, seq) FILTER (balance IS NOT NULL) AS last_balance
    FROM {{stg_transactions}}
    GROUP BY ALL
), days AS (
    SELECT account_id, unnest(generate_series(min(date_key), max(date_key), INTERVAL 1 DAY))::DATE AS date_key
    FROM active
    GROUP BY account_id
)
SELECT account_id, date_key,
    last_value(last_balance IGNORE NULLS) OVER (PARTITION BY account_id ORDER BY date_key) AS closing_balance,
    coalesce(rows_of_day, 0) AS txn_count, coalesce(flow, 0) AS net_flow
FROM days LEFT JOIN active USING (account_id, date_key)
