WITH RECURSIVE @include lake_rows,
weighed AS (
    SELECT table_name, height, count(weight) AS row_count, coalesce(sum(weight), 0)::BIGINT AS weight
    FROM (SELECT table_name, height FROM lake_tables, feed) LEFT JOIN lake_rows USING (table_name, height)
    GROUP BY ALL
),
pieces AS (
    SELECT table_name, least(104857600, (sum(weight) + 19) // 20) AS most, list(weighed ORDER BY height) AS run
    FROM weighed GROUP BY table_name
    UNION ALL
    SELECT table_name, most, unnest([run[:len(run) // 2], run[len(run) // 2 + 1:]])
    FROM pieces WHERE len(run) > 1 AND list_sum([b.weight FOR b IN run]) > most
)
SELECT table_name, run[1].height AS first_height, run[-1].height AS last_height, len(run) AS block_count,
    list_sum([b.row_count FOR b IN run])::BIGINT AS row_count, size_bytes, size_bytes > most AS oversize
FROM (SELECT *, list_sum([b.weight FOR b IN run])::BIGINT AS size_bytes FROM pieces)
WHERE len(run) = 1 OR size_bytes <= most
