SELECT statement_id, account_id, path,
    first(statement_id) OVER (PARTITION BY content ORDER BY modification_time, statement_id) AS first_statement_id,
    count(*) OVER (PARTITION BY content) AS copies
FROM statement_files
WHERE octet_length(content) > 0
QUALIFY statement_id != first_statement_id
