SELECT month_start AS month, month_name, quarter, year, sum(credit_amount) AS income, sum(debit_amount) AS expense,
    sum(credit_amount) - sum(debit_amount) AS net, count(*) AS txn_count
FROM {{stg_transactions}} JOIN {{dim_date}} ON txn_date = date_key
GROUP BY ALL
