SELECT * FROM raw_transactions WHERE _loaded_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
