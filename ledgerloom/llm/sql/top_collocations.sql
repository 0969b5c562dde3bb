WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
),
windows AS (
    SELECT lang, unnest(words) AS first, unnest(words[2:]) AS second, unnest(words[3:]) AS third
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
),
counts AS (
    SELECT lang, words, count(*) AS f FROM (
        SELECT lang, [first] AS words FROM windows
        UNION ALL SELECT lang, [first, second] FROM windows WHERE second IS NOT NULL
        UNION ALL SELECT lang, [first, second, third] FROM windows WHERE third IS NOT NULL
    ) GROUP BY ALL
),
candidates AS (SELECT *, array_to_string(words, ' ') AS phrase FROM counts WHERE len(words) > 1 AND f >= 10),
inner_pairs AS (SELECT lang, unnest([words[1:2], words[2:3]]) AS words, f FROM candidates WHERE len(words) = 3),
cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM candidates c
    WHERE NOT EXISTS (FROM inner_pairs i WHERE i.lang = c.lang AND i.words = c.words AND 100 * i.f >= 50 * c.f)
),
scored AS (
    SELECT c.lang, c.phrase, c.f AS a, head.f AS l, tail.f AS r,
        (1000000::HUGEINT * c.f * c.f // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:c.k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[c.k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, c.k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, count(*) AS n FROM windows GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
