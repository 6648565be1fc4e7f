SELECT DISTINCT md5(category) AS category_key, category AS category_name,
    if(category IN ('Salary / Income', 'Other Income'), 'Income', 'Expense') AS category_group
FROM {{categorised_transactions}}
