WITH @include coverage_problems,
gaps AS (
    SELECT *, (height_count + 3599) // 3600 AS files, (height_count + files - 1) // files AS width
    FROM coverage_problems WHERE problem = 'gap'
)
SELECT prefix, network, table_name, range_start, least(range_start + width - 1, last_height) AS range_end
FROM (SELECT *, unnest(generate_series(first_height, last_height, width)) AS range_start FROM gaps)
