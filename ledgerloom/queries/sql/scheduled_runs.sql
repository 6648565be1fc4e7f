-- While the rules stay the same only seven of the data tests can fail, and once one does it keeps failing.
WITH runs AS (
    SELECT make_timestamptz(2026, 1, unnest([4, 10, 11]), 18, 30, 0, 'UTC') AS run_at, unnest([1, 2, 3]) AS run
), seen AS MATERIALIZED (
    SELECT *, (SELECT min(run) FROM runs WHERE _loaded_at < run_at) AS first_run FROM raw_transactions
), facts AS (
    SELECT * FROM (
        (WITH raw_transactions AS (FROM seen WHERE first_run <= 1) SELECT *, 1 AS run FROM {{fct_transactions}})
        UNION ALL
        (WITH raw_transactions AS (FROM seen WHERE first_run <= 2) SELECT *, 2 FROM {{fct_transactions}})
        UNION ALL
        (WITH raw_transactions AS (FROM seen WHERE first_run <= 3) SELECT *, 3 FROM {{fct_transactions}})
    )
    QUALIFY run = min(run) OVER (PARTITION BY transaction_id)
), broken AS (
    SELECT run, unnest([
        if(merchant IS NULL, 'merchant of the fact', NULL),
        if(balance IS NULL, 'balance', NULL),
        if(count(*) OVER (PARTITION BY transaction_id) > 1, 'transaction id', NULL),
        if(category IN (SELECT bad_value FROM {{check_accepted_values}}), 'category', NULL),
        if(least(debit_amount, credit_amount) > 0, 'debit or credit', NULL)
    ]) AS test
    FROM facts
    UNION ALL
    SELECT first_run, 'merchant name' FROM seen WHERE narration IS NULL
    UNION ALL
    SELECT max(run), 'merchant key'
    FROM (SELECT min(first_run) AS run FROM seen WHERE coalesce(narration, '') = '' GROUP BY narration)
    HAVING count(run) = 2
)
SELECT run_at,
    (SELECT count(*) FROM seen WHERE first_run = run) AS rows_landed,
    (SELECT count(*) FROM facts WHERE facts.run = runs.run) AS inserted,
    (SELECT count(*) FROM facts WHERE facts.run = runs.run AND is_anomaly) AS new_anomalies,
    (SELECT count(*) FROM facts WHERE facts.run <= runs.run) AS fact_rows,
    (SELECT count(DISTINCT test) FROM broken WHERE broken.run <= runs.run) AS failed_tests,
    (SELECT max(_loaded_at) FROM seen WHERE first_run <= run) AS last_loaded_at,
    if(EXISTS (FROM seen WHERE first_run <= run AND _loaded_at >= run_at - INTERVAL 48 HOUR), 'pass', 'warn')
        AS freshness
FROM runs
