SELECT account_id, transaction_id, txn_date, value_date, merchant, narration, ref_no, debit_amount, credit_amount,
    balance, category, bank_name, statement_period_start, statement_period_end,
    md5(coalesce(merchant, '')) AS merchant_key, md5(category) AS category_key, is_anomaly, _loaded_at
FROM {{scored_transactions}}
