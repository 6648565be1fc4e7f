WITH candidates AS (
    SELECT *,
        [{{printed_date}} FOR printed IN [cells[2]]][1] AS txn_date,
        [
            {{printed_amount}}
            FOR printed IN [cells[6], cells[7], rtrim(regexp_replace(cells[8], '[^0-9,.]', '', 'g'), '.')]
        ] AS amounts
    FROM table_rows JOIN {{detect_bank}} USING (statement_id)
    WHERE bank_name = 'PNB' AND len(cells) >= 7 AND (contains(cells[1], 'Txn') AND contains(cells[1], 'No')) IS NOT TRUE
)
SELECT statement_id, row_number() OVER (PARTITION BY statement_id ORDER BY page_no, table_no, row_no) AS seq, txn_date,
    regexp_replace(replace(coalesce(cells[3], ''), chr(10), ' '), {{outer_white_space}}, '', 'g') AS narration,
    regexp_replace(coalesce(cells[1], ''), {{outer_white_space}}, '', 'g') AS ref_no,
    txn_date AS value_date, amounts[1] AS debit, amounts[2] AS credit, amounts[3] AS balance
FROM candidates
WHERE txn_date IS NOT NULL
