SELECT statement_id, min(txn_date) AS period_start, max(txn_date) AS period_end, sum(debit) AS total_spend,
    sum(credit) AS total_income, sum(credit) - sum(debit) AS net_cash_flow, count(*) AS transactions,
    count(*) FILTER (is_anomaly) AS anomalies, top_category
FROM {{statement_ledger}}
JOIN (SELECT statement_id, category AS top_category FROM {{category_summary}} WHERE rank = 1) USING (statement_id)
GROUP BY ALL
