SELECT * FROM parsed_transactions
WHERE txn_date IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY statement_id, txn_date, left(narration, 30), debit, credit)
