SELECT CASE WHEN account_id IS NOT NULL THEN 'account' WHEN bank_name IS NOT NULL THEN 'bank' ELSE 'all' END AS scope,
    account_id, bank_name, sum(credit_amount) AS income, sum(debit_amount) AS expense, income - expense AS net,
    count(*) AS txn_count, count(*) FILTER (is_anomaly) AS anomalies
FROM {{fct_transactions}}
GROUP BY GROUPING SETS ((account_id), (bank_name), ())
