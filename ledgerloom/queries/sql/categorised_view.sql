WITH built_from AS {{second_run_loads}}
SELECT statement_id, seq, _loaded_at, account_id, transaction_id, txn_date, merchant, debit_amount, credit_amount,
    category, stored_category
FROM (WITH category_rules AS (SELECT * FROM revised_rules) SELECT * FROM {{categorised_transactions}})
LEFT JOIN (
    WITH raw_transactions AS (SELECT * FROM built_from)
    SELECT DISTINCT transaction_id, category AS stored_category FROM {{categorised_transactions}}
) USING (transaction_id)
