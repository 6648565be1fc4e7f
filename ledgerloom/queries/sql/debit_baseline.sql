SELECT statement_id, count(nullif(debit, 0)) AS debit_count, coalesce(avg(nullif(debit, 0)), 0) AS mean_debit,
    coalesce(stddev_pop(nullif(debit, 0)), 0) AS std_debit, mean_debit + 2 * std_debit AS threshold
FROM {{kept_rows}}
GROUP BY statement_id
