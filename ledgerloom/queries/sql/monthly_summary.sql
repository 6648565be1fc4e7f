SELECT statement_id, date_trunc('month', txn_date)::DATE AS month, strftime(txn_date, '%b %Y') AS month_label,
    sum(credit) AS income, sum(debit) AS expense, sum(credit) - sum(debit) AS net
FROM {{kept_rows}}
GROUP BY ALL
