SELECT statement_id, page_no, word_no, bank_name, text, line_no, field FROM {{table_words}}
