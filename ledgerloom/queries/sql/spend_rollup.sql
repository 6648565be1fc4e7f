SELECT quarter_label, category, day_type, sum(debit_amount) AS spend, count(*) AS payments,
    count(DISTINCT account_id) AS accounts
FROM (
    SELECT *, year || '-Q' || quarter AS quarter_label, if(is_weekend, 'weekend', 'weekday') AS day_type
    FROM {{categorised_transactions}} JOIN {{dim_date}} ON txn_date = date_key
    WHERE debit_amount > 0
)
GROUP BY CUBE (quarter_label, category, day_type)
