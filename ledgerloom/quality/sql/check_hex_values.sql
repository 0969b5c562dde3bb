WITH @include history,
stored (table_name, block_height, column_name, value) AS (
    SELECT 'blocks', block_height, unnest(['producer_address', 'header_prev_root', 'consensus_signature']),
        unnest([producer_address, header_prev_root, consensus_signature]) FROM blocks
    UNION ALL SELECT 'transactions', block_height, 'tx_id', tx_id FROM transactions
    UNION ALL SELECT 'inputs', block_height, unnest(['utxo_id', 'owner_id']), unnest([utxo_id, owner_id]) FROM inputs
    UNION ALL
    SELECT 'outputs', block_height, unnest(['to_address', 'asset_id']), unnest([to_address, asset_id]) FROM outputs
    UNION ALL
    SELECT 'receipts', block_height, unnest(['contract_id', 'to_contract_id']), unnest([contract_id, to_contract_id])
    FROM receipts
    UNION ALL SELECT 'messages', block_height, unnest(['sender', 'nonce']), unnest([sender, nonce]) FROM messages
)
SELECT table_name, column_name,
    CASE
        WHEN length(digits) != CASE column_name WHEN 'consensus_signature' THEN 128 WHEN 'utxo_id' THEN 68 ELSE 64 END
            THEN 'bad_length'
        WHEN regexp_matches(digits, '[^0-9a-fA-F]') THEN 'bad_digit'
        WHEN value != '0x' || lower(digits) THEN 'not_canonical'
        ELSE 'ok'
    END AS verdict,
    count(*) AS row_count, min(block_height) AS first_height
FROM (SELECT *, regexp_replace(value, '^0x', '') AS digits FROM stored WHERE value IS NOT NULL)
GROUP BY ALL
