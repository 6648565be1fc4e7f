WITH page_text AS MATERIALIZED {{decoded_pages}},
page_words AS MATERIALIZED (
    SELECT statement_id, page_no, generate_subscripts(words, 1) AS word_no, unnest(words, max_depth := 2) FROM page_text
), table_rows AS MATERIALIZED (
    SELECT statement_id, page_no, 1 AS table_no, generate_subscripts(flatten(tables), 1) AS row_no,
        unnest(flatten(tables)) AS cells
    FROM page_text
)
SELECT statement_id, account_id, extracted.* EXCLUDE (statement_id)
FROM {{extract_transactions}} AS extracted JOIN statement_files USING (statement_id)
