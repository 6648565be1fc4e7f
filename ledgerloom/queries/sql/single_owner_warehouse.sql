-- Giving all rows one account gives the single owner's reloads and baseline. Only the id has to be made anew.
WITH owned AS (SELECT * REPLACE (0 AS account_id) FROM raw_transactions), ids AS (
    SELECT DISTINCT concat(txn_date, '|', narration, '|', debit, '|', credit) AS named FROM owned
), runs AS (
    (
        WITH raw_transactions AS (SELECT * FROM owned WHERE _loaded_at < TIMESTAMPTZ '2025-07-01 00:00:00+00')
        SELECT *, 1 AS run FROM {{fct_transactions}}
    )
    UNION ALL
    (WITH raw_transactions AS (SELECT * FROM owned) SELECT *, 2 FROM {{fct_transactions}})
)
SELECT md5(named) AS transaction_id, runs.* EXCLUDE (account_id, transaction_id, run)
FROM runs JOIN ids ON runs.transaction_id = md5('0|' || named)
QUALIFY run = min(run) OVER (PARTITION BY named)
