WITH @include history,
stored AS (
    SELECT 'blocks' AS table_name, block_height, block_time, created_at FROM blocks
    UNION ALL SELECT 'transactions', block_height, block_time, created_at FROM transactions
    UNION ALL SELECT 'inputs', block_height, block_time, created_at FROM inputs
    UNION ALL SELECT 'outputs', block_height, block_time, created_at FROM outputs
    UNION ALL SELECT 'receipts', block_height, block_time, created_at FROM receipts
    UNION ALL SELECT 'messages', block_height, block_time, created_at FROM messages
),
marked AS (SELECT *, block_height = max(block_height) OVER (PARTITION BY table_name) AS is_last FROM stored)
SELECT table_name, min(block_height) AS first_height, max(block_height) AS last_height,
    count(*) FILTER (is_last) AS last_rows, max(block_time) FILTER (is_last) AS last_block_time,
    max(created_at) AS last_loaded_at, (SELECT max(block_height) FROM blocks) - max(block_height) AS lag_blocks
FROM (SELECT unnest(['blocks', 'transactions', 'inputs', 'outputs', 'receipts', 'messages']) AS table_name)
LEFT JOIN marked USING (table_name)
GROUP BY table_name
