WITH @include history,
indexed AS (
    SELECT 'receipts' AS entity, tx_id, [block_height, tx_index, receipt_index] AS place, block_time,
        unnest(['panic_reason', 'sender_address', 'recipient_address', 'from_contract_id', 'asset_id']) AS field_name,
        unnest([panic_reason::VARCHAR, sender_address, recipient_address, from_contract_id, asset_id]) AS field_value
    FROM receipts
    UNION ALL
    SELECT 'predicate_uses', tx_id, [block_height, tx_index, input_index], block_time,
        unnest(['predicate_address', 'asset_id']),
        unnest([coalesce(owner_id, recipient_address), if(type = 'message', '0x' || repeat('ba', 32), asset_id)])
    FROM inputs WHERE predicate NOT IN ('', '0x')
)
SELECT entity, field_name, field_value,
    row_number() OVER (same_key ORDER BY place DESC, tx_id DESC)::INT AS page_position,
    tx_id, array_to_string(place, '-') AS "cursor", block_time, count(*) OVER same_key AS match_count
FROM indexed WHERE field_value IS NOT NULL
WINDOW same_key AS (PARTITION BY entity, field_name, field_value)
QUALIFY page_position <= 100
