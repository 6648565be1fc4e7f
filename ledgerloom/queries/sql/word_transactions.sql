WITH lines AS (
    SELECT *,
        max(line_no) FILTER (line_date IS NOT NULL) OVER (PARTITION BY statement_id, page_no ORDER BY line_no)
            AS opener,
        [{{printed_amount}} FOR printed IN [debit_text, credit_text, balance_text]] AS amounts,
        [{{printed_date}} FOR printed IN [value_date_text]][1] AS second_date
    FROM {{table_lines}}
    WHERE NOT in_footer
)
SELECT statement_id, row_number() OVER (PARTITION BY statement_id ORDER BY page_no, opener) AS seq, bank_name,
    max(line_date) AS txn_date,
    string_agg(narration_text, ' ' ORDER BY line_no) FILTER (line_no = opener OR narration_text != '') AS narration,
    arg_min(
        if(layout = 'CUB', regexp_replace(replace(ref_text, '-', ''), {{outer_white_space}}, '', 'g'), ref_text),
        line_no
    ) AS ref_no,
    arg_min(coalesce(second_date, line_date), line_no) AS value_date,
    coalesce(arg_min(amounts[1], line_no) FILTER (amounts[1] > 0 AND (line_no = opener OR layout = 'HDFC')), 0)
        AS debit,
    coalesce(arg_min(amounts[2], line_no) FILTER (amounts[2] > 0 AND (line_no = opener OR layout = 'HDFC')), 0)
        AS credit,
    coalesce(arg_min(amounts[3], line_no) FILTER (amounts[3] > 0), 0) AS balance
FROM lines
WHERE line_no = opener OR (line_no > opener AND layout IN ('HDFC', 'SBI'))
GROUP BY statement_id, bank_name, page_no, opener
