WITH @include history,
stored AS (
    SELECT 'blocks' AS table_name, block_height, block_time, created_at FROM blocks
    UNION ALL SELECT 'transactions', block_height, block_time, created_at FROM transactions
    UNION ALL SELECT 'inputs', block_height, block_time, created_at FROM inputs
    UNION ALL SELECT 'outputs', block_height, block_time, created_at FROM outputs
    UNION ALL SELECT 'receipts', block_height, block_time, created_at FROM receipts
    UNION ALL SELECT 'messages', block_height, block_time, created_at FROM messages
)
SELECT table_name, block_height, 'loaded_early' AS problem, count(*) AS row_count
FROM stored WHERE created_at < block_time GROUP BY ALL
UNION ALL
SELECT table_name, block_height, 'differs_from_block', count(*)
FROM stored s JOIN blocks b USING (block_height) WHERE s.block_time != b.block_time GROUP BY ALL
UNION ALL
SELECT 'blocks', b.block_height, 'steps_back', 1
FROM blocks b JOIN blocks p ON p.block_height = b.block_height - 1
WHERE b.block_time < p.block_time AND b.consensus_type != 'genesis'
