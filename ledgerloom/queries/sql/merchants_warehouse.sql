WITH payees AS (
    SELECT DISTINCT narration, coalesce(
        nullif(regexp_extract(upper(narration), '^UPI-([A-Z0-9 &'']+?)-', 1), ''),
        nullif(regexp_extract(upper(narration), '^POS[\s\v]+([A-Z][A-Z0-9 &'']+)', 1), ''),
        nullif(regexp_extract(upper(narration), '^(?:NEFT|IMPS|RTGS)[-/ :]+[^\s\v]+[-/ :]+([A-Z][A-Z0-9 ]+)', 1), ''),
        upper(narration)
    ) AS payee
    FROM raw_transactions
    WHERE narration IS NOT NULL
)
SELECT narration,
    array_to_string([word[1] || lower(word[2:]) FOR word IN regexp_extract_all(payee, '(?s)[\pL\pN'']+|.')], '')
        AS merchant
FROM payees
