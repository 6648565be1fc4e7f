SELECT * FROM {{word_transactions}}
UNION ALL BY NAME
SELECT *, 'PNB' AS bank_name FROM {{extract_pnb}}
