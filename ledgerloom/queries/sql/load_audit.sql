SELECT statement_id, _loaded_at, count(*) AS rows_landed, coalesce(max(kept), 0) AS rows_kept,
    rows_landed - rows_kept AS rows_dropped, (timezone('UTC', _loaded_at)::DATE - max(txn_date))::INT AS delay_days
FROM raw_transactions
LEFT JOIN (SELECT statement_id, _loaded_at, count(*) AS kept FROM {{stg_transactions}} GROUP BY ALL)
    USING (statement_id, _loaded_at)
GROUP BY statement_id, _loaded_at
