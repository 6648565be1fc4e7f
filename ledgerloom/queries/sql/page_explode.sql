SELECT statement_id, page_no, text, len(words) AS word_count, len(flatten(tables)) AS table_row_count, false AS failed
FROM {{decoded_pages}}
UNION ALL
SELECT statement_id, 0, NULL, 0, 0, true FROM {{decoded_files}} WHERE failure = 'undecodable'
