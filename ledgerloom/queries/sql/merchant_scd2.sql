WITH first_loads AS {{first_run_loads}}, second_loads AS {{second_run_loads}}, snapshots AS (
    (
        WITH raw_transactions AS (SELECT * FROM first_loads)
        SELECT *, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS valid_from FROM {{dominant_category}}
    ) UNION ALL (
        WITH raw_transactions AS (SELECT * FROM second_loads), category_rules AS (SELECT * FROM revised_rules)
        SELECT *, TIMESTAMPTZ '2025-07-01 00:00:00+00' FROM {{dominant_category}}
    ) UNION ALL (
        WITH category_rules AS (SELECT * FROM revised_rules)
        SELECT *, TIMESTAMPTZ '2026-02-01 00:00:00+00' FROM {{dominant_category}}
    )
), changes AS (
    SELECT * FROM snapshots
    QUALIFY category IS DISTINCT FROM lag(category) OVER (PARTITION BY merchant ORDER BY valid_from)
)
SELECT merchant, category, valid_from, lead(valid_from) OVER (PARTITION BY merchant ORDER BY valid_from) AS valid_to
FROM changes
