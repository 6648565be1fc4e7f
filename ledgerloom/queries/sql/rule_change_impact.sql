SELECT old.category AS old_category, new.category AS new_category, count(*) AS txn_count,
    sum(if(old.debit_amount > 0, old.debit_amount, old.credit_amount)) AS total_amount,
    count(DISTINCT old.account_id) AS accounts
FROM {{categorised_transactions}} AS old
JOIN (WITH category_rules AS (SELECT * FROM revised_rules) SELECT * FROM {{categorised_transactions}}) AS new
    USING (statement_id, seq, _loaded_at)
GROUP BY ALL
