WITH owned AS (
    SELECT DISTINCT statement_id, account_id, txn_date, narration, debit, credit, balance,
        first(account_id) OVER (
            PARTITION BY txn_date, narration, debit, credit, balance ORDER BY _loaded_at, statement_id
        ) AS owner
    FROM raw_transactions
    WHERE balance > 0
)
SELECT statement_id, account_id, count(*) AS distinct_rows, count(*) FILTER (owner != account_id) AS foreign_rows,
    min(owner) FILTER (owner != account_id) AS other_account_id
FROM owned
GROUP BY statement_id, account_id
HAVING foreign_rows > 0
