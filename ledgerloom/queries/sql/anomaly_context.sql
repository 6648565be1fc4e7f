SELECT DISTINCT transaction_id, account_id, txn_date, coalesce(merchant, '') AS merchant, category, debit_amount,
    avg(nullif(debit_amount, 0)) OVER (PARTITION BY account_id) AS mean_debit, debit_amount / mean_debit AS times_mean
FROM {{fct_transactions}}
QUALIFY is_anomaly
