SELECT * REPLACE (nullif(ref_no, '') AS ref_no),
    min(txn_date) OVER (PARTITION BY statement_id) AS statement_period_start,
    max(txn_date) OVER (PARTITION BY statement_id) AS statement_period_end,
    TIMESTAMPTZ '2026-04-01 00:00:00+00' AS _loaded_at
FROM {{kept_rows}}
