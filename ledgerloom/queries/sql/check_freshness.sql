SELECT if(account_id IS NULL, 'all', 'account') AS scope, account_id, max(_loaded_at) AS last_loaded_at,
    (epoch_us(TIMESTAMPTZ '2026-01-08 00:00:00+00') - epoch_us(last_loaded_at)) / 3.6e9 AS age_hours,
    if(age_hours <= 48, 'pass', 'warn') AS status
FROM raw_transactions
GROUP BY ROLLUP (account_id)
