SELECT statement_id, row_number() OVER (PARTITION BY statement_id ORDER BY sum(debit) DESC, min(position))::INT AS rank,
    merchant, sum(debit) AS total_spend
FROM {{statement_ledger}}
WHERE debit > 0
GROUP BY statement_id, merchant
QUALIFY rank <= 10
