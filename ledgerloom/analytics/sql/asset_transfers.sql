WITH @include history,
base AS (SELECT '0x' || repeat('ba', 32) AS base_asset),
payers AS (
    SELECT tx_id, if(type = 'coin', asset_id, base_asset) AS asset_id,
        first(if(type = 'coin', owner_id, recipient_address) ORDER BY input_index) AS payer
    FROM inputs, base WHERE type IN ('coin', 'message') GROUP BY 1, 2
),
moves AS (
    SELECT type AS kind, tx_id || '-' || output_index AS source_key, block_height, block_time, tx_id,
        true AS by_payer, NULL AS sender, to_address AS to_party, asset_id, unsigned_amount
    FROM outputs WHERE type = 'coin'
    UNION ALL
    SELECT type, tx_id || '-' || receipt_index, block_height, block_time, tx_id,
        from_contract_id = '0x' || repeat('0', 64), from_contract_id,
        if(type = 'transfer_out', to_address, to_contract_id), asset_id, unsigned_amount
    FROM effective_receipts WHERE type IN ('call', 'transfer', 'transfer_out')
    UNION ALL
    SELECT type, tx_id || '-' || receipt_index, block_height, block_time, tx_id,
        false, sender_address, recipient_address, base_asset, unsigned_amount
    FROM effective_receipts, base WHERE type = 'message_out'
    UNION ALL
    SELECT type, block_height || '-' || message_index, block_height, block_time, NULL,
        false, sender, recipient, base_asset, unsigned_amount
    FROM messages, base WHERE type = 'imported'
)
SELECT kind, source_key, block_height, block_time, if(by_payer, payer, sender) AS from_party, to_party, asset_id,
    unsigned_amount::DECIMAL(38, 0) AS amount
FROM moves LEFT JOIN payers USING (tx_id, asset_id)
WHERE unsigned_amount != 0
