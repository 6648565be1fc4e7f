SELECT statement_id, generate_subscripts(pages, 1)::INT AS page_no, unnest(pages, max_depth := 2) FROM {{decoded_files}}
