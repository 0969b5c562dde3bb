WITH heights AS (SELECT block_height AS height FROM hist_blocks UNION SELECT height FROM block_feed),
runs AS (
    SELECT min(height) AS first_height, max(height) AS last_height
    FROM (SELECT height, height - row_number() OVER (ORDER BY height) AS run FROM heights) GROUP BY run
)
SELECT last_height + 1 AS gap_start, lead(first_height) OVER (ORDER BY first_height) - 1 AS gap_end,
    gap_end - last_height AS missing_heights, last_height - first_height + 1 AS run_before,
    row_number() OVER (ORDER BY first_height) AS gap_number,
    if(last_height IN (SELECT height FROM block_feed), 'feed', 'history') AS found_in
FROM runs QUALIFY gap_end IS NOT NULL
