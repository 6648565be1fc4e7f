WITH history AS MATERIALIZED {{merchant_scd2}}, ends AS (
    SELECT merchant, arg_min(category, valid_from) AS first_category, arg_max(category, valid_from) AS category_now
    FROM history
    GROUP BY merchant
), payments AS (
    SELECT *, timezone('UTC', txn_date::TIMESTAMP) AS moment
    FROM {{stg_transactions}} JOIN ends USING (merchant)
    WHERE debit_amount > 0
)
SELECT date_trunc('month', txn_date)::DATE AS month, coalesce(category, first_category) AS category_then, category_now,
    sum(debit_amount) AS spend, count(*) AS payments
FROM payments ASOF LEFT JOIN history ON payments.merchant = history.merchant AND moment >= valid_from
GROUP BY ALL
