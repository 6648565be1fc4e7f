SELECT statement_id, sum(debit) AS total_spend, sum(credit) AS total_income, sum(credit) - sum(debit) AS net_cash_flow,
    coalesce(avg(debit) FILTER (debit > 0), 0) AS avg_expense, max(debit) AS largest_expense,
    max(credit) AS largest_credit, count(*) AS txn_count, count(*) FILTER (debit > 0) AS expense_count,
    count(*) FILTER (credit > 0) AS income_count
FROM {{kept_rows}}
GROUP BY statement_id
