SELECT statement_id, path, reason IS NULL AS admitted, reason AS reject_reason
FROM (
    SELECT *, CASE
        WHEN lower(path) NOT LIKE '%.pdf' THEN 'extension'
        WHEN length > 20971520 THEN 'too_large'
        WHEN content IS NULL OR octet_length(content) = 0 THEN 'empty'
        WHEN content[1:5] != '%PDF-'::BLOB THEN 'not_pdf'
    END AS reason
    FROM statement_files
)
