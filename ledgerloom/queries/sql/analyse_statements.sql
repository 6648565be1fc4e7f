SELECT statement_id, coalesce(failure, if(transactions > 0, 'ok', 'no_transactions')) AS status,
    if(failure IS NULL, coalesce(bank_name, 'UNKNOWN'), NULL) AS bank_name,
    total_spend, total_income, net_cash_flow, transactions, anomalies, top_category
FROM {{decoded_files}}
LEFT JOIN (WITH page_text AS {{decoded_pages}} SELECT * FROM {{detect_bank}}) USING (statement_id)
LEFT JOIN (
    WITH parsed_transactions AS MATERIALIZED {{uploaded_transactions}} SELECT * FROM {{statement_headlines}}
) USING (statement_id)
