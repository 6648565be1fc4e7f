SELECT account_id, date_trunc('month', txn_date)::DATE AS month, sum(debit_amount) AS spend, count(*) AS payments
FROM {{categorised_transactions}}
WHERE category = 'Food & Dining' AND debit_amount > 0
GROUP BY ALL
