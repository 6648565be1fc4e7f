SELECT row_number() OVER (ORDER BY sum(debit_amount) DESC, merchant)::INT AS rank, merchant,
    sum(debit_amount) AS total_spend, count(*) AS payments, count(DISTINCT account_id) AS accounts
FROM {{categorised_transactions}}
WHERE category = 'Other Expense' AND debit_amount > 0 AND merchant IS NOT NULL
GROUP BY merchant
QUALIFY rank <= 100
