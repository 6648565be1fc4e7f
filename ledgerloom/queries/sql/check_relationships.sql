WITH fact AS MATERIALIZED {{fct_incremental}}
SELECT 'merchant_key' AS column_name, transaction_id, merchant_key AS key_value, count(*) AS fact_rows
FROM fact ANTI JOIN {{dim_merchant}} USING (merchant_key)
GROUP BY ALL
UNION ALL
SELECT 'category_key', transaction_id, category_key, count(*)
FROM fact
ANTI JOIN (WITH category_rules AS (SELECT * FROM revised_rules) SELECT * FROM {{dim_category}}) USING (category_key)
GROUP BY ALL
