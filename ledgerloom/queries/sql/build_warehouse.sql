SELECT 'fct_transactions' AS table_name, count(*) AS row_count, sum(debit_amount) AS control_total
FROM {{fct_transactions}}
UNION ALL SELECT 'dim_date', count(*), NULL FROM {{dim_date}}
UNION ALL SELECT 'dim_merchant', count(*), NULL FROM {{dim_merchant}}
UNION ALL SELECT 'dim_category', count(*), NULL FROM {{dim_category}}
UNION ALL SELECT 'agg_monthly_summary', count(*), sum(expense) FROM {{agg_monthly_summary}}
UNION ALL SELECT 'agg_category_spend', count(*), sum(total_amount) FROM {{agg_category_spend}}
UNION ALL SELECT 'merchant_history', count(*), NULL FROM {{dominant_category}}
UNION ALL SELECT 'test_results', 36, NULL
