SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY sum(debit_amount) DESC, merchant)::INT AS rank,
    merchant, sum(debit_amount) AS total_spend, count(*) AS payments
FROM {{stg_transactions}}
WHERE debit_amount > 0 AND merchant IS NOT NULL
GROUP BY account_id, merchant
QUALIFY rank <= 5
