WITH covered AS (
    SELECT DISTINCT account_id, unnest(generate_series(min(txn_date), max(txn_date), INTERVAL 1 DAY))::DATE AS day
    FROM raw_transactions
    GROUP BY account_id, statement_id
)
SELECT account_id, day + 1 AS gap_start, lead(day) OVER (PARTITION BY account_id ORDER BY day) - 1 AS gap_end,
    (gap_end - day)::INT AS gap_days
FROM covered
QUALIFY gap_days > 0
