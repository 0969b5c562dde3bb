WITH @include history,
stored (table_name, column_name, bad_value, block_height, allowed) AS (
    SELECT 'blocks', 'consensus_type', consensus_type, block_height, ['genesis', 'poa_consensus'] FROM blocks
    UNION ALL
    SELECT 'transactions', 'type', type, block_height, ['script', 'create', 'mint', 'upgrade', 'upload', 'blob']
    FROM transactions
    UNION ALL
    SELECT 'transactions', 'status', status, block_height,
        ['success', 'failed', 'submitted', 'squeezed_out', 'pre_confirmation_success', 'pre_confirmation_failed']
    FROM transactions
    UNION ALL SELECT 'inputs', 'type', type, block_height, ['contract', 'coin', 'message'] FROM inputs
    UNION ALL
    SELECT 'outputs', 'type', type, block_height, ['coin', 'contract', 'change', 'variable', 'contract_created']
    FROM outputs
    UNION ALL
    SELECT 'receipts', 'type', type, block_height, [
        'call', 'return', 'return_data', 'panic', 'revert', 'log', 'log_data', 'transfer', 'transfer_out',
        'script_result', 'message_out', 'mint', 'burn']
    FROM receipts
    UNION ALL SELECT 'messages', 'type', type, block_height, ['imported', 'consumed'] FROM messages
),
outside AS (
    SELECT *, regexp_replace(bad_value, '([a-z])([A-Z])', '\1_\2', 'g') AS parted,
        trim(regexp_replace(parted, '[ _-]+', '_', 'g'), '_') AS snake_cased,
        lower(if(table_name = 'messages', bad_value, snake_cased)) AS respelled
    FROM stored WHERE NOT list_contains(allowed, bad_value)
)
SELECT table_name, column_name, bad_value, count(*) AS row_count, min(block_height) AS first_height,
    if(list_contains(allowed, respelled), respelled, NULL) AS repaired
FROM outside GROUP BY ALL
