SELECT statement_id, page_no, banks.bank_name,
    CASE WHEN header_top IS NOT NULL THEN 'header' WHEN fallback_top IS NOT NULL THEN 'fallback' ELSE 'none' END
        AS start_rule,
    coalesce(words, 0) AS word_count, coalesce(kept, 0) AS body_words, coalesce(lines, 0) AS line_count,
    coalesce(footer, false) AS reached_footer, coalesce(dated, 0) AS transactions
FROM page_text
JOIN {{detect_bank}} AS banks USING (statement_id)
LEFT JOIN {{table_starts}} USING (statement_id, page_no)
LEFT JOIN (SELECT statement_id, page_no, count(*) AS words FROM page_words GROUP BY ALL) USING (statement_id, page_no)
LEFT JOIN (SELECT statement_id, page_no, count(*) AS kept
FROM {{table_words}} GROUP BY ALL) USING (statement_id, page_no)
LEFT JOIN (
    SELECT statement_id, page_no, count(*) AS lines, bool_or(in_footer) AS footer,
        count(line_date) FILTER (NOT in_footer) AS dated
    FROM {{table_lines}}
    GROUP BY ALL
) USING (statement_id, page_no)
WHERE banks.bank_name != 'PNB'
