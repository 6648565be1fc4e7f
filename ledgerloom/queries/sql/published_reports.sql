WITH outcomes AS MATERIALIZED {{analyse_statements}},
report_rows AS MATERIALIZED (
    WITH parsed_transactions AS MATERIALIZED {{uploaded_transactions}}
    SELECT 'summary' AS table_name, statement_id FROM {{spending_stats}}
    UNION ALL SELECT 'transactions', statement_id FROM {{kept_rows}}
    UNION ALL SELECT 'monthly', statement_id FROM {{monthly_summary}}
    UNION ALL SELECT 'categories', statement_id FROM {{category_summary}}
    UNION ALL SELECT 'top_merchants', statement_id FROM {{top_merchants}}
    UNION ALL SELECT 'anomalies', statement_id FROM {{statement_ledger}} WHERE is_anomaly
    UNION ALL SELECT 'outcomes', statement_id FROM outcomes
    UNION ALL SELECT if(status = 'ok', 'headlines', 'quarantine'), statement_id FROM outcomes
), rows_of_runs AS (
    SELECT table_name, statement_id,
        unnest(if(modification_time < TIMESTAMPTZ '2026-03-01 00:00:00+00', [1, 2], [2])) AS run_no
    FROM report_rows JOIN statement_files USING (statement_id)
), readings AS (
    SELECT run_no, unnest([
        'summary', 'transactions', 'monthly', 'categories', 'top_merchants', 'anomalies', 'outcomes', 'headlines',
        'quarantine'
    ]) AS table_name
    FROM (VALUES (1), (2)) AS runs (run_no)
)
SELECT run_no, table_name, count(statement_id) AS row_count, count(DISTINCT statement_id) AS statements
FROM readings LEFT JOIN rows_of_runs USING (run_no, table_name)
GROUP BY ALL
