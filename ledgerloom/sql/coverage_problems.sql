@include listing,
runs AS (
    SELECT *, if(depth = 0, 'gap', 'overlap') AS problem,
        last_height - sum(last_height - first_height + 1)
            OVER (PARTITION BY prefix, network, table_name, depth = 0 ORDER BY first_height) AS run
    FROM coverage WHERE depth != 1
),
coverage_problems AS (
    SELECT prefix, network, table_name, min(first_height) AS first_height, max(last_height) AS last_height, problem,
        max(last_height) - min(first_height) + 1 AS height_count
    FROM runs GROUP BY prefix, network, table_name, problem, run
)
