WITH @include history,
rules (table_name, names) AS (
    VALUES
        ('blocks', [
            'version', 'producer_address', 'header_application_hash', 'header_prev_root', 'header_transactions_root']),
        ('transactions', ['status']),
        ('inputs', ['utxo_id', 'amount', 'asset_id', 'owner_id']),
        ('outputs', ['amount', 'asset_id', 'to_address']),
        ('receipts', ['from_contract_id', 'to_contract_id', 'amount', 'asset_id']),
        ('messages', ['sender', 'recipient', 'nonce', 'amount', 'data', 'da_height'])
),
covered AS (
    SELECT 'blocks' AS table_name, block_height, to_json(r) AS content FROM blocks r
    UNION ALL SELECT 'transactions', block_height, to_json(r) FROM transactions r
    UNION ALL SELECT 'inputs', block_height, to_json(r) FROM spends r
    UNION ALL SELECT 'outputs', block_height, to_json(r) FROM coins r
    UNION ALL SELECT 'receipts', block_height, to_json(r) FROM receipts r WHERE type IN ('call', 'transfer')
    UNION ALL SELECT 'messages', block_height, to_json(r) FROM messages r
)
SELECT table_name, column_name, count(content) AS checked_rows,
    count(content) FILTER (json_type(content, column_name) = 'NULL') AS null_rows,
    min(block_height) FILTER (json_type(content, column_name) = 'NULL') AS first_height
FROM (SELECT table_name, unnest(names) AS column_name FROM rules) LEFT JOIN covered USING (table_name)
GROUP BY ALL
