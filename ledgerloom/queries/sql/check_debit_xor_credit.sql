SELECT transaction_id, debit_amount, credit_amount FROM {{stg_transactions}}
WHERE least(debit_amount, credit_amount) > 0
