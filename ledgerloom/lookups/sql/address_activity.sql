WITH @include history,
mentions AS (
    SELECT 'input' AS source, tx_id, block_height,
        unnest(list_distinct([owner_id, sender_address, recipient_address])) AS address FROM inputs
    UNION ALL SELECT 'output', tx_id, block_height, to_address FROM outputs
    UNION ALL
    SELECT 'receipt', tx_id, block_height,
        unnest(list_distinct([to_address, sender_address, recipient_address])) FROM receipts
    UNION ALL SELECT 'message', NULL, block_height, unnest(list_distinct([sender, recipient])) FROM messages
)
SELECT address, count(*) FILTER (source = 'input') AS input_rows, count(*) FILTER (source = 'output') AS output_rows,
    count(*) FILTER (source = 'receipt') AS receipt_rows, count(*) FILTER (source = 'message') AS message_rows,
    count(DISTINCT tx_id) AS transaction_count, min(block_height) AS first_height, max(block_height) AS last_height
FROM mentions WHERE address IS NOT NULL GROUP BY address
