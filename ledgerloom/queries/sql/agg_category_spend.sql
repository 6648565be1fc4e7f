SELECT category, category_group, sum(if(debit_amount > 0, debit_amount, credit_amount)) AS total_amount,
    count(*) AS txn_count, rank() OVER (ORDER BY total_amount DESC)::INT AS rank
FROM {{categorised_transactions}} JOIN {{dim_category}} ON category = category_name
GROUP BY category, category_group
