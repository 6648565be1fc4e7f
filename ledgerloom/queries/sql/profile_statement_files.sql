SELECT statement_id, status, outcomes.bank_name, profiles.* EXCLUDE (statement_id, bank_name)
FROM {{analyse_statements}} AS outcomes
LEFT JOIN (
    WITH parsed_transactions AS MATERIALIZED {{uploaded_transactions}} SELECT * FROM {{statement_profile}}
) AS profiles USING (statement_id)
