SELECT kept.category AS stored_category, fresh.category AS fresh_category, kept.is_anomaly AS stored_anomaly,
    fresh.is_anomaly AS fresh_anomaly, count(DISTINCT transaction_id) AS transactions
FROM {{fct_incremental}} AS kept JOIN {{fct_full_refresh}} AS fresh USING (transaction_id)
GROUP BY ALL
