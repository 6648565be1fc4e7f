SELECT staged.*, coalesce(
    first(category ORDER BY priority, category), if(max(credit_amount) > 0, 'Other Income', 'Other Expense')
) AS category
FROM {{stg_transactions}} AS staged
LEFT JOIN {{usable_rules}} ON contains(lower(narration), keyword) AND (credit_amount > 0 OR NOT requires_credit)
GROUP BY ALL
