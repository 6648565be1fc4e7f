SELECT statement_id, page_no, table_no, row_no, printed AS date_text, {{printed_date}} AS txn_date
FROM (SELECT *, cells[2] AS printed FROM table_rows)
