SELECT table_name, column_name, value AS key_value, count(*) AS occurrences
FROM {{tested_values}}
WHERE must_be_unique AND value IS NOT NULL
GROUP BY ALL
HAVING occurrences > 1
