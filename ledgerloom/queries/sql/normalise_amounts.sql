SELECT statement_id, page_no, table_no, row_no, amounts[1] AS debit, amounts[2] AS credit
FROM (SELECT *, list_transform([cells[6], cells[7]], lambda printed: {{printed_amount}}) AS amounts FROM table_rows)
