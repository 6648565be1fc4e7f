WITH payees AS (
    SELECT statement_id, seq, regexp_replace(narration, {{outer_white_space}}, '', 'g') AS text, coalesce(
        nullif(regexp_extract(text, '(?i)^UPI-([A-Z0-9 &'']+?)(?:-[A-Z0-9@]{4,}|-\p{Nd}|$)', 1), ''),
        nullif(regexp_extract(text, '(?i)POS[\s\v\x{85}\p{Z}]+([A-Z][A-Z0-9 &'']+)', 1), ''),
        nullif(regexp_extract(text, '(?i)(?:NEFT|IMPS|RTGS)[-/ :]+[^\s\v\x{85}\p{Z}]+[-/ :]+([A-Z][A-Z0-9 ]+)', 1), '')
    ) AS payee
    FROM parsed_transactions
)
SELECT statement_id, seq, left(if(
    payee IS NULL,
    text,
    array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(trim(payee), '\pL+|.')], '')
), 40) AS merchant
FROM payees
