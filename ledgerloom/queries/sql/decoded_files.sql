WITH bodies AS (
    SELECT statement_id, account_id, reject_reason,
        regexp_extract(try(decode(content)), '(?s)\n(.*)', 1) AS body
    FROM statement_files JOIN {{statement_admission}} USING (statement_id)
)
SELECT statement_id, account_id,
    from_json(
        if(reject_reason IS NULL AND json_valid(body), body, NULL),
        '{"pages": [{"text": "VARCHAR", "words": [{"text": "VARCHAR", "x0": "DOUBLE", "top": "DOUBLE"}],
                     "tables": [[["VARCHAR"]]]}]}'
    ).pages AS pages,
    coalesce(reject_reason, if(pages IS NULL, 'undecodable', NULL)) AS failure
FROM bodies
