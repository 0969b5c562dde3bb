WITH keyed AS (
    SELECT 'blocks' AS check_name, block_height::VARCHAR AS key_text, to_json(r) AS content, block_height
    FROM hist_blocks r
    UNION ALL SELECT 'transactions', tx_id, to_json(r), block_height FROM hist_transactions r
    UNION ALL SELECT 'inputs', tx_id || '-' || input_index, to_json(r), block_height FROM hist_inputs r
    UNION ALL SELECT 'outputs', tx_id || '-' || output_index, to_json(r), block_height FROM hist_outputs r
    UNION ALL SELECT 'receipts', tx_id || '-' || receipt_index, to_json(r), block_height FROM hist_receipts r
    UNION ALL SELECT 'messages', block_height || '-' || message_index, to_json(r), block_height FROM hist_messages r
    UNION ALL
    SELECT 'spent_coins', utxo_id, to_json(r), block_height
    FROM hist_inputs r WHERE type = 'coin' AND utxo_id IS NOT NULL
)
SELECT check_name, key_text, count(*) AS row_count, count(DISTINCT content) AS distinct_rows,
    min(block_height) AS first_height
FROM keyed GROUP BY ALL HAVING row_count > 1
