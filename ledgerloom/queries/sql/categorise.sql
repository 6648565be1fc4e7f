SELECT statement_id, seq,
    coalesce(first(category ORDER BY priority, category), if(credit > 0, 'Other Income', 'Other Expense')) AS category
FROM parsed_transactions
LEFT JOIN {{usable_rules}} ON contains(lower(narration), keyword) AND (credit > 0 OR NOT requires_credit)
GROUP BY statement_id, seq, credit
