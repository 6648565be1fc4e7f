WITH paid AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month_start, year(txn_date) * 12 + month(txn_date)
        - dense_rank() OVER (PARTITION BY account_id, merchant, debit_amount ORDER BY month_start) AS run
    FROM {{stg_transactions}}
    WHERE debit_amount > 0 AND merchant != ''
)
SELECT account_id, merchant, debit_amount, min(month_start) AS first_month, max(month_start) AS last_month,
    count(DISTINCT month_start)::INT AS months, count(*) AS payments
FROM paid
GROUP BY account_id, merchant, debit_amount, run
HAVING months >= 3
