WITH @include lake_rows
SELECT table_name, hour_start,
    table_name || strftime(timezone('UTC', hour_start), '/year=%Y/month=%m/day=%d/hour=%H') AS location,
    count(*) AS row_count, min(height) AS min_height, max(height) AS max_height
FROM (SELECT *, to_timestamp(block_seconds // 3600 * 3600) AS hour_start FROM lake_rows)
GROUP BY ALL
