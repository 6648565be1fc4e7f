SELECT day AS date_key, year(day)::INT AS year, quarter(day)::INT AS quarter, month(day)::INT AS month,
    monthname(day) AS month_name, date_trunc('month', day)::DATE AS month_start, day(day)::INT AS day_of_month,
    dayname(day) AS day_name, dayofweek(day)::INT + 1 AS day_of_week, isodow(day) > 5 AS is_weekend
FROM (SELECT unnest(generate_series(min(txn_date), max(txn_date), INTERVAL 1 DAY))::DATE AS day FROM raw_transactions)
