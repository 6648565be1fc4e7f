SELECT statement_id, seq, lag(seq) OVER printed AS previous_seq, balance,
    (lag(balance) OVER printed)::DECIMAL(28, 2) + credit - debit AS expected_balance,
    balance - expected_balance AS difference
FROM {{kept_rows}}
WINDOW printed AS (PARTITION BY statement_id ORDER BY seq)
QUALIFY difference != 0
