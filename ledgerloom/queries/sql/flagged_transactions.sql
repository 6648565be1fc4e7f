SELECT account_id,
    row_number() OVER (PARTITION BY account_id ORDER BY debit_amount DESC, transaction_id, merchant NULLS FIRST)::INT
        AS rank,
    transaction_id, txn_date, merchant, category, debit_amount
FROM {{fct_transactions}}
WHERE is_anomaly
QUALIFY rank <= 100
