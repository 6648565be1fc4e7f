WITH words AS (
    SELECT *, if(bank_name = 'UNKNOWN', 'HDFC', bank_name) AS layout, text AS printed
    FROM page_words JOIN {{detect_bank}} USING (statement_id)
    WHERE bank_name != 'PNB'
)
SELECT statement_id, page_no, bank_name, layout,
    arg_min(top, word_no) FILTER (CASE layout
        WHEN 'HDFC' THEN text IN ('Date', 'Narration')
        WHEN 'CUB' THEN text = 'Date' AND x0 < 50
        WHEN 'IOB' THEN contains(text, 'Date') AND x0 < 60 AND top > 200
        WHEN 'SBI' THEN text = 'Txn' AND x0 < 60
    END) AS header_top,
    min(top - 5) FILTER (CASE layout
        WHEN 'HDFC' THEN top > 215 AND x0 < 50 AND {{printed_date}} IS NOT NULL
        WHEN 'CUB' THEN top > 50 AND x0 >= 25 AND x0 < 103 AND {{printed_date}} IS NOT NULL
        WHEN 'SBI' THEN top > 30 AND x0 < 95 AND regexp_full_match(text, '\d\d?')
    END) AS fallback_top
FROM words
GROUP BY ALL
