WITH rules AS {{usable_rules}}, matches AS (
    SELECT rules.*, rank() OVER (PARTITION BY statement_id, seq, _loaded_at ORDER BY priority, category) AS place
    FROM {{stg_transactions}}
    JOIN rules ON contains(lower(narration), keyword) AND (credit_amount > 0 OR NOT requires_credit)
)
SELECT rules.*, count(place) AS matched, count(*) FILTER (place = 1) AS decided, count(*) FILTER (place > 1) AS shadowed
FROM rules NATURAL LEFT JOIN matches
GROUP BY ALL
