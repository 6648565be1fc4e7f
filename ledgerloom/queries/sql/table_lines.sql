WITH lines AS (
    SELECT statement_id, page_no, line_no, bank_name, layout,
        list({'field': field, 'text': text} ORDER BY if(layout = 'HDFC', 0, top), x0, word_no) AS words,
        upper(string_agg(text, '' ORDER BY if(layout = 'HDFC', x0, height), word_no)) AS run_on
    FROM {{table_words}}
    GROUP BY ALL
), fields AS (
    SELECT *, [
        [word.text FOR word IN words IF word.field = name]
        FOR name IN ['date', 'narration', 'ref', 'value_date', 'debit', 'credit', 'balance']
    ] AS texts, [coalesce(array_to_string(cell, ' '), '') FOR cell IN texts] AS cells
    FROM lines
)
SELECT statement_id, page_no, line_no, cells[1] AS date_text, cells[2] AS narration_text, cells[3] AS ref_text,
    cells[4] AS value_date_text, cells[5] AS debit_text, cells[6] AS credit_text, cells[7] AS balance_text,
    bool_or(CASE layout
        WHEN 'HDFC' THEN regexp_matches(run_on, 'STATEMENTSUMMARY|DRCOUNT|CRCOUNT|CLOSINGBAL|GENERATEDON')
        WHEN 'IOB' THEN regexp_matches(run_on, 'AVAILABLEBALANCE|COMPUTERGENERATEDSTATEMENT|DOESNOTREQUIRE')
        WHEN 'SBI' THEN regexp_matches(run_on, 'OPENINGBALANCE|CLOSINGBALANCE|TOTALDEBIT|TOTALCREDIT')
        ELSE false
    END) OVER (PARTITION BY statement_id, page_no ORDER BY line_no) AS in_footer,
    bank_name, layout,
    list_any_value([
        {{printed_date}} FOR printed IN if(layout = 'IOB', [trim(word, '()') FOR word IN texts[1]], [cells[1]])
    ]) AS line_date
FROM fields
