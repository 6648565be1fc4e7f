SELECT DISTINCT ON (merchant) merchant, category, count(*) AS txn_count
FROM {{categorised_transactions}}
WHERE merchant IS NOT NULL
GROUP BY merchant, category
ORDER BY txn_count DESC, category
