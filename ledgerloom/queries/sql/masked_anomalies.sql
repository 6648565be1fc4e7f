WITH RECURSIVE scorings AS (
    SELECT statement_id, seq, _loaded_at, account_id, debit_amount, (debit_amount::DECIMAL(38, 2) * 100)::HUGEINT
        AS paise,
        0 AS round_no, false AS flagged, true AS account_changed
    FROM {{stg_transactions}}
    WHERE debit_amount > 0
    UNION ALL
    SELECT statement_id, seq, _loaded_at, account_id, debit_amount, paise, round_no + 1,
        (n * paise - total) * abs(n * paise - total) > 9 * (n * squares - total * total) AS exceeds,
        bool_or(exceeds) OVER (PARTITION BY account_id)
    FROM (
        SELECT *, count(*) OVER whole AS n, sum(paise) OVER whole AS total, sum(paise * paise) OVER whole AS squares
        FROM scorings
        WHERE account_changed AND NOT flagged
        WINDOW whole AS (PARTITION BY account_id)
    )
)
SELECT statement_id, seq, _loaded_at, account_id, debit_amount, round_no FROM scorings WHERE flagged
