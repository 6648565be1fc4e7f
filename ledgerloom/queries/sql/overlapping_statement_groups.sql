WITH RECURSIVE links AS (
    SELECT DISTINCT one.statement_id AS one, other.statement_id AS other
    FROM raw_transactions AS one JOIN raw_transactions AS other USING (account_id, txn_date)
    WHERE (one.narration, one.debit, one.credit, one.balance)
        IS NOT DISTINCT FROM (other.narration, other.debit, other.credit, other.balance)
), reached AS (
    SELECT one AS statement_id, other AS member FROM links
    UNION
    SELECT statement_id, other FROM reached JOIN links ON member = one
)
SELECT statement_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY statement_id
