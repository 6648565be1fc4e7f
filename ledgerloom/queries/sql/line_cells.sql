SELECT * EXCLUDE (bank_name, layout, line_date) FROM {{table_lines}}
