WITH judged AS (
    SELECT part, quality, toxic, concat(
        if(len(words) < 50, 'A', ''),
        if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(rank() OVER (PARTITION BY body ORDER BY doc_id NULLS FIRST) > 1, 'E', '')
    ) AS fails
    FROM (
        SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
            regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
        FROM documents
    )
    LEFT JOIN labels USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT concat(a.letter, b.letter, c.letter, d.letter, e.letter) AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters AS a, letters AS b, letters AS c, letters AS d, letters AS e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), fates AS (
    SELECT *, list_min([6] || [instr(filter_order, letter) FOR letter IN regexp_extract_all(fails, '.')]) AS gone_at
    FROM (SELECT *, count(*) AS docs FROM judged GROUP BY ALL), steps
)
SELECT part, filter_order, step,
    sum(if(gone_at > step, docs, 0))::BIGINT AS kept,
    sum(if(gone_at = step, docs, 0))::BIGINT AS removed,
    sum(if(gone_at < step AND contains(fails, filter_order[step]), docs, 0))::BIGINT AS redundant,
    sum(if(fails = filter_order[step], docs, 0))::BIGINT AS unique_fails,
    sum(if(gone_at = step AND quality = 1, docs, 0))::BIGINT AS good_lost,
    sum(if(gone_at = step AND toxic = 1, docs, 0))::BIGINT AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley
FROM fates
GROUP BY part, filter_order, step
