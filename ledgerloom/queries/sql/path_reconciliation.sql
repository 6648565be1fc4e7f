SELECT statement_id, count(*) AS ledger_rows, count(fact.transaction_id) AS fact_rows,
    count(*) FILTER (report.merchant != fact.merchant) AS merchant_diffs,
    count(*) FILTER (report.category != fact.category) AS category_diffs,
    count(*) FILTER (report.is_anomaly > fact.is_anomaly) AS report_only_flags,
    count(*) FILTER (report.is_anomaly < fact.is_anomaly) AS warehouse_only_flags
FROM {{statement_ledger}} AS report
LEFT JOIN (WITH raw_transactions AS {{raw_append}} SELECT *
FROM {{scored_transactions}}) AS fact USING (statement_id, seq)
GROUP BY statement_id
