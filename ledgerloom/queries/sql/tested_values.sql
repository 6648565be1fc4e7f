-- One row for each value of a mart column that must be filled, with the key of its row.
WITH mart_rows AS (
    SELECT 'fct_transactions' AS table_name, transaction_id AS row_key, to_json(struct_pack(
        transaction_id, txn_date, category, is_anomaly, merchant, debit_amount, credit_amount, balance, merchant_key,
        category_key
    )) AS fields
    FROM {{fct_transactions}}
    UNION ALL
    SELECT 'agg_monthly_summary', month::VARCHAR, to_json(struct_pack(month, income, expense, net, txn_count))
    FROM {{agg_monthly_summary}}
    UNION ALL
    SELECT 'agg_category_spend', category, to_json(struct_pack(category, total_amount, txn_count))
    FROM {{agg_category_spend}}
    UNION ALL
    SELECT 'dim_date', date_key::VARCHAR, to_json(struct_pack(date_key)) FROM {{dim_date}}
    UNION ALL
    SELECT 'dim_merchant', merchant_key, to_json(struct_pack(merchant_key, merchant_name)) FROM {{dim_merchant}}
    UNION ALL
    SELECT 'dim_category', category_key, to_json(struct_pack(category_key, category_name, category_group))
    FROM {{dim_category}}
)
SELECT table_name, column_name, row_key, json_extract_string(fields, column_name) AS value,
    column_name IN (json_keys(fields)[1], 'category_name') AS must_be_unique
FROM (SELECT *, unnest(json_keys(fields)) AS column_name FROM mart_rows)
