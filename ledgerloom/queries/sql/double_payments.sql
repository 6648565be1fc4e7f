SELECT account_id, txn_date, merchant, debit_amount, count(DISTINCT balance) AS payments,
    debit_amount * (payments - 1) AS excess_amount
FROM {{stg_transactions}}
WHERE debit_amount > 0 AND merchant != ''
GROUP BY account_id, txn_date, merchant, debit_amount
HAVING payments >= 2
