SELECT (tenths / 10)::DECIMAL(2, 1) AS z, count(*) FILTER (exceeds) AS flagged,
    coalesce(sum(debit_amount) FILTER (exceeds), 0) AS flagged_amount, count(DISTINCT account_id) FILTER (exceeds)
        AS accounts
FROM (
    SELECT *, 100 * distance > tenths * tenths * spread AS exceeds
    FROM (SELECT *, unnest([15, 20, 25, 30, 40]) AS tenths FROM {{scored_transactions}})
)
GROUP BY tenths
