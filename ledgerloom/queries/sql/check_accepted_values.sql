SELECT 'fct_transactions' AS table_name, 'category' AS column_name, category AS bad_value, count(*) AS occurrences
FROM {{categorised_transactions}}
WHERE category NOT IN (
    'Food & Dining', 'Transport', 'Shopping', 'Bills & Utilities', 'Health', 'Insurance', 'Entertainment',
    'Finance & EMI', 'Salary / Income', 'Other Income', 'Other Expense'
)
GROUP BY ALL
UNION ALL
SELECT 'dim_category', 'category_group', category_group, count(*)
FROM {{dim_category}}
WHERE category_group NOT IN ('Income', 'Expense')
GROUP BY ALL
