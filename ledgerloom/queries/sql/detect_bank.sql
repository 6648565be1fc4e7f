WITH openings AS (
    SELECT statement_id, upper(concat(max(text) FILTER (page_no = 1), ' ', max(text) FILTER (page_no = 2))) AS opening
    FROM page_text
    GROUP BY statement_id
)
SELECT statement_id, CASE
    WHEN contains(opening, 'HDFC') THEN 'HDFC'
    WHEN contains(opening, 'CITY UNION BANK') THEN 'CUB'
    WHEN contains(opening, 'INDIAN OVERSEAS BANK') THEN 'IOB'
    WHEN contains(opening, 'PUNJAB NATIONAL BANK') THEN 'PNB'
    WHEN contains(opening, 'STATE BANK OF INDIA') THEN 'SBI'
    WHEN regexp_matches(opening, 'DEBIT\(RS\)|CREDIT\(RS\)|DATE\(VALUE') THEN 'IOB'
    WHEN regexp_matches(opening, 'DR AMOUNT|CR AMOUNT|TXN NO\.') THEN 'PNB'
    WHEN regexp_matches(opening, '\(CID:9\)|ACCOUNT STATEMENT FROM') THEN 'SBI'
    WHEN contains(opening, 'CITY UNION') THEN 'CUB'
    ELSE 'UNKNOWN'
END AS bank_name
FROM openings
