SELECT statement_id, seq, account_id,
    md5(concat(account_id, '|', txn_date, '|', landed.narration, '|', debit, '|', credit)) AS transaction_id,
    txn_date, value_date, regexp_replace(landed.narration, {{outer_white_space}}, '', 'g') AS narration,
    nullif(regexp_replace(ref_no, {{outer_white_space}}, '', 'g'), '') AS ref_no,
    coalesce(debit, 0) AS debit_amount, coalesce(credit, 0) AS credit_amount, balance, merchant,
    coalesce(bank_name, 'UNKNOWN') AS bank_name, statement_period_start, statement_period_end, _loaded_at
FROM raw_transactions AS landed
LEFT JOIN {{merchants_warehouse}} USING (narration)
QUALIFY 1 = row_number() OVER (
    PARTITION BY account_id, txn_date, landed.narration, debit, credit, balance ORDER BY _loaded_at, statement_id, seq
)
