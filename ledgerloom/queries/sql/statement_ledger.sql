WITH scored AS (
    SELECT *, count(paise) OVER whole AS n, sum(paise) OVER whole AS total, sum(paise * paise) OVER whole AS squares
    FROM (SELECT *, nullif(debit::DECIMAL(38, 2) * 100, 0)::HUGEINT AS paise FROM {{kept_rows}})
    WINDOW whole AS (PARTITION BY statement_id)
)
SELECT statement_id, row_number() OVER (PARTITION BY statement_id ORDER BY txn_date, seq) AS position, seq, account_id,
    bank_name, txn_date, narration, ref_no, value_date, debit, credit, balance, merchant, category,
    (n >= 3 AND (n * paise - total) * abs(n * paise - total) > 4 * (n * squares - total * total)) IS TRUE AS is_anomaly
FROM scored
JOIN {{merchants_report}} USING (statement_id, seq)
JOIN {{categorise}} USING (statement_id, seq)
