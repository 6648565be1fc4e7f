-- A row is z deviations above its account's mean when its signed squared distance is z squared times the spread.
SELECT *, (n * paise - total) * abs(n * paise - total) AS distance, n * squares - total * total AS spread,
    (distance > 4 * spread) IS TRUE AS is_anomaly
FROM (
    SELECT *, count(paise) OVER whole AS n, sum(paise) OVER whole AS total, sum(paise * paise) OVER whole AS squares
    FROM (SELECT *, nullif(debit_amount::DECIMAL(38, 2) * 100, 0)::HUGEINT AS paise FROM {{categorised_transactions}})
    WINDOW whole AS (PARTITION BY account_id)
)
