WITH tested AS MATERIALIZED {{tested_values}}, fact AS MATERIALIZED {{fct_transactions}},
rejected AS MATERIALIZED {{check_accepted_values}}, results AS (
    SELECT 'not_null' AS check_name, table_name, column_name, count(*) - count(value) AS failures
    FROM tested GROUP BY ALL
    UNION ALL
    SELECT 'unique', table_name, column_name, count(*) FILTER (copies > 1)
    FROM (SELECT table_name, column_name, value, count(value) AS copies FROM tested WHERE must_be_unique GROUP BY ALL)
    GROUP BY ALL
    UNION ALL
    SELECT 'accepted_values', 'fct_transactions', 'category', count(*) FROM rejected WHERE column_name = 'category'
    UNION ALL
    SELECT 'accepted_values', 'dim_category', 'category_group', count(*) FROM rejected WHERE column_name != 'category'
    UNION ALL
    SELECT 'relationships', 'fct_transactions', 'merchant_key', count(*)
    FROM fact ANTI JOIN {{dim_merchant}} USING (merchant_key)
    UNION ALL
    SELECT 'relationships', 'fct_transactions', 'category_key', count(*)
    FROM fact ANTI JOIN {{dim_category}} USING (category_key)
    UNION ALL
    SELECT 'debit_xor_credit', 'fct_transactions', '', count(*) FROM {{check_debit_xor_credit}}
)
SELECT *, if(failures = 0, 'pass', 'error') AS status FROM results
