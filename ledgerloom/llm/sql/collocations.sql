WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT lang, unnest(regexp_split_to_array(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )) AS piece
        FROM documents
    )
), frequent AS MATERIALIZED (
    SELECT lang, words[start:start + size - 1] AS phrase, count(*) AS f
    FROM (SELECT *, generate_subscripts(words, 1) AS start FROM pieces), (VALUES (1), (2), (3)) AS sizes(size)
    WHERE start + size - 1 <= len(words)
    GROUP BY ALL
    HAVING f >= 10
), absorbing AS (
    SELECT lang, unnest([phrase[1:2], phrase[2:3]]) AS phrase, f FROM frequent WHERE len(phrase) = 3
), scored AS (
    SELECT whole.lang, array_to_string(whole.phrase, ' ') AS phrase, whole.f AS a, head.f AS l, tail.f AS r,
        (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(phrase))) AS cut FROM frequent) AS whole
    JOIN frequent AS head ON head.lang = whole.lang AND head.phrase = whole.phrase[:cut]
    JOIN frequent AS tail ON tail.lang = whole.lang AND tail.phrase = whole.phrase[cut + 1:]
    WHERE NOT EXISTS (
        FROM absorbing
        WHERE absorbing.lang = whole.lang AND absorbing.phrase = whole.phrase AND 100 * absorbing.f >= 50 * whole.f
    )
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
