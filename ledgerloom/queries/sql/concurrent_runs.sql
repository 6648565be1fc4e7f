WITH second_loads AS {{second_run_loads}}, runs AS (
    (WITH raw_transactions AS (FROM second_loads) SELECT *, 1 AS run FROM {{fct_transactions}})
    UNION ALL
    SELECT *, 2 FROM {{fct_transactions}}
), both_tables AS (
    (SELECT * FROM runs QUALIFY run = min(run) OVER (PARTITION BY transaction_id))
    UNION ALL BY NAME
    SELECT account_id, _loaded_at FROM raw_transactions
)
SELECT account_id, date_trunc('month', _loaded_at)::DATE AS load_month, count(*) - count(run) AS rows_landed,
    count(run) AS fact_rows, count(*) FILTER (is_anomaly) AS anomalies, coalesce(sum(debit_amount), 0) AS expense
FROM both_tables
GROUP BY ALL
