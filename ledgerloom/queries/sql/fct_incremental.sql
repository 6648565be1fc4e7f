WITH first_loads AS {{first_run_loads}}, second_loads AS {{second_run_loads}}, runs AS (
    (WITH raw_transactions AS (SELECT * FROM first_loads) SELECT *, 1 AS run FROM {{fct_transactions}})
    UNION ALL
    (WITH raw_transactions AS (SELECT * FROM second_loads) SELECT *, 2 FROM {{fct_full_refresh}})
    UNION ALL
    SELECT *, 3 FROM {{fct_full_refresh}}
)
SELECT * EXCLUDE (run) FROM runs QUALIFY run = min(run) OVER (PARTITION BY transaction_id)
