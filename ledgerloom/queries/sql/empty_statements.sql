SELECT statement_id, bank_name,
    (SELECT count(*) FROM page_text WHERE page_text.statement_id = banks.statement_id) AS page_count,
    coalesce(words, 0) AS word_count,
    if(words IS NULL, 'no_words', 'no_rows') AS reason
FROM {{detect_bank}} AS banks
LEFT JOIN (SELECT statement_id, count(*) AS words FROM page_words GROUP BY ALL) USING (statement_id)
ANTI JOIN {{extract_transactions}} USING (statement_id)
