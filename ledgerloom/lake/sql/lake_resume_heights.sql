WITH @include listing,
safe AS (
    SELECT prefix, network,
        nullif(coalesce(min(first_height - 1) FILTER (depth = 0), max(last_height)), min(first_height - 1))
            AS safe_height
    FROM coverage GROUP BY ALL
),
markers AS (
    SELECT prefix, network, kind,
        TRY_CAST(regexp_extract(body, '^\+?([0-9]+)$', 1) AS UINTEGER)::BIGINT AS saved_height
    FROM listing WHERE kind = 'marker'
)
SELECT prefix, network, saved_height, safe_height,
    CASE WHEN kind IS NULL THEN 'no_marker' WHEN saved_height IS NULL THEN 'unreadable'
        WHEN safe_height = saved_height THEN 'ok' WHEN safe_height > saved_height THEN 'behind' ELSE 'ahead'
    END AS verdict
FROM safe FULL JOIN markers USING (prefix, network)
