SELECT statement_id, category, sum(if(debit != 0, debit, credit)) AS spend, count(*) AS txn_count,
    row_number() OVER (PARTITION BY statement_id ORDER BY spend DESC, min(position))::INT AS rank
FROM {{statement_ledger}}
GROUP BY statement_id, category
