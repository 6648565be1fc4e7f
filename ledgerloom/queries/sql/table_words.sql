WITH bands (layout, field, left_edge, right_edge) AS (VALUES
    ('HDFC', 'date', 28, 60), ('HDFC', 'narration', 60, 280), ('HDFC', 'ref', 280, 360),
    ('HDFC', 'value_date', 360, 405), ('HDFC', 'debit', 405, 490), ('HDFC', 'credit', 490, 560),
    ('HDFC', 'balance', 560, 700),
    ('CUB', 'date', 25, 103), ('CUB', 'narration', 103, 265), ('CUB', 'ref', 265, 390),
    ('CUB', 'debit', 390, 470), ('CUB', 'credit', 470, 525), ('CUB', 'balance', 525, 700),
    ('IOB', 'date', 44, 112), ('IOB', 'narration', 112, 278), ('IOB', 'ref', 278, 343),
    ('IOB', 'debit', 408, 462), ('IOB', 'credit', 462, 510), ('IOB', 'balance', 510, 700),
    ('SBI', 'date', 30, 95), ('SBI', 'value_date', 95, 143), ('SBI', 'narration', 143, 275),
    ('SBI', 'ref', 275, 379), ('SBI', 'debit', 379, 448), ('SBI', 'credit', 448, 509), ('SBI', 'balance', 509, 700)
), body AS (
    SELECT *, if(layout = 'HDFC', round_even(top / 8.6::DOUBLE, 0), round(top, 1))::DECIMAL(12, 1) AS height
    FROM page_words JOIN {{table_starts}} USING (statement_id, page_no)
    WHERE top > coalesce(header_top, fallback_top)
), heights AS (
    SELECT *, height - lag(height) OVER (PARTITION BY statement_id, page_no ORDER BY height) AS gap
    FROM (SELECT DISTINCT statement_id, page_no, layout, height FROM body)
), lines AS (
    SELECT statement_id, page_no, height,
        count(*) FILTER (gap > CASE layout WHEN 'HDFC' THEN 0 WHEN 'CUB' THEN 12 WHEN 'IOB' THEN 10 ELSE 11 END)
            OVER (PARTITION BY statement_id, page_no ORDER BY height)::INT + 1 AS line_no
    FROM heights
)
SELECT body.*, line_no, field
FROM body
JOIN lines USING (statement_id, page_no, height)
LEFT JOIN bands ON bands.layout = body.layout AND x0 >= left_edge AND x0 < right_edge
