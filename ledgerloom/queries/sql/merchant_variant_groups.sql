WITH RECURSIVE names AS MATERIALIZED (
    SELECT merchant_name AS name, txn_count FROM {{dim_merchant}}
    WHERE length(name) >= 8 AND NOT regexp_matches(name, '\d')
), ends AS (
    -- One edit leaves either the first or the last four characters of such a name alone.
    SELECT name, unnest([left(name, 4), right(name, 4)]) AS piece FROM names
), candidates AS (
    SELECT DISTINCT a.name AS one, b.name AS other, greatest(length(one), length(other)) AS longer
    FROM ends AS a JOIN ends AS b USING (piece)
    WHERE abs(length(one) - length(other)) <= 1
), links AS MATERIALIZED (
    SELECT one, other
    FROM candidates
    WHERE list_bool_or([
        left(one, kept) = left(other, kept) AND right(one, longer - kept - 1) = right(other, longer - kept - 1)
        FOR kept IN range(longer)
    ])
), reached AS (
    SELECT one AS merchant_name, other AS name FROM links
    UNION
    SELECT merchant_name, other FROM reached JOIN links ON name = one
)
SELECT merchant_name, first(name ORDER BY txn_count DESC, name) AS canonical_name, count(*) AS group_size,
    sum(txn_count)::BIGINT AS group_txn_count
FROM reached JOIN names USING (name)
GROUP BY merchant_name
