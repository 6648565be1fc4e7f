WITH all_loads AS MATERIALIZED (
    SELECT * FROM raw_transactions UNION ALL BY NAME SELECT * FROM {{load_statements}}
), runs AS (
    SELECT *, 1 AS run FROM {{fct_transactions}}
    UNION ALL
    (WITH raw_transactions AS (SELECT * FROM all_loads) SELECT *, 2 FROM {{fct_transactions}})
)
SELECT account_id, date_trunc('month', txn_date)::DATE AS month, count(*) AS txn_count,
    count(*) FILTER (run = 2) AS inserted, count(*) FILTER (is_anomaly) AS anomalies, sum(credit_amount) AS income,
    sum(debit_amount) AS expense
FROM (SELECT * FROM runs QUALIFY run = min(run) OVER (PARTITION BY transaction_id))
GROUP BY ALL
