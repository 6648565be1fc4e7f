SELECT md5(coalesce(merchant, '')) AS merchant_key, merchant AS merchant_name, count(*) AS txn_count,
    min(txn_date) AS first_seen_date, max(txn_date) AS last_seen_date
FROM {{stg_transactions}}
GROUP BY ALL
