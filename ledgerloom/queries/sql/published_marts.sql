WITH second_loads AS {{second_run_loads}},
early AS MATERIALIZED (WITH raw_transactions AS (FROM second_loads) SELECT * FROM {{fct_transactions}}),
staged AS MATERIALIZED (
    SELECT 1 AS run_no, * FROM early
    UNION ALL SELECT 2, * FROM {{fct_transactions}}
    UNION ALL SELECT 3, * FROM {{fct_full_refresh}}
), facts AS (
    SELECT * FROM staged WHERE run_no != 2 OR transaction_id NOT IN (SELECT transaction_id FROM early)
    UNION ALL SELECT 2, * FROM early
)
SELECT run_no, 'fct_transactions' AS table_name, count(*) AS row_count, count(DISTINCT transaction_id) AS key_count,
    sum(debit_amount) AS control_total, count(*) FILTER (is_anomaly) AS anomalies
FROM facts GROUP BY run_no
UNION ALL
SELECT run_no, 'dim_date', max(txn_date) - min(txn_date) + 1 AS n, n, NULL, NULL FROM staged GROUP BY run_no
UNION ALL
SELECT run_no, 'dim_merchant', count(DISTINCT [merchant]), count(DISTINCT merchant_key), NULL, NULL
FROM staged GROUP BY run_no
UNION ALL
SELECT run_no, 'dim_category', count(DISTINCT category) AS n, n, NULL, NULL FROM staged GROUP BY run_no
UNION ALL
SELECT run_no, 'agg_monthly_summary', count(DISTINCT date_trunc('month', txn_date)) AS n, n, sum(debit_amount), NULL
FROM facts GROUP BY run_no
UNION ALL
SELECT run_no, 'agg_category_spend', count(DISTINCT category) AS n, n,
    sum(if(debit_amount > 0, debit_amount, credit_amount)), NULL
FROM facts GROUP BY run_no
