WITH @include history,
@include feed,
@include feed_inputs,
@include feed_outputs,
@include feed_receipts,
offered AS (
    SELECT 'transactions' AS entity, false AS in_feed, tx_id, NULL::INT AS own_index, type, NULL::BIGINT AS amount,
        block_height, tx_index, block_time
    FROM transactions
    UNION ALL SELECT 'inputs', false, tx_id, input_index, type, amount, block_height, tx_index, block_time FROM inputs
    UNION ALL
    SELECT 'outputs', false, tx_id, output_index, type, amount, block_height, tx_index, block_time FROM outputs
    UNION ALL
    SELECT 'receipts', false, tx_id, receipt_index, type, amount, block_height, tx_index, block_time FROM receipts
    UNION ALL SELECT 'transactions', true, tx_id, NULL, t.type, NULL, block_height, tx_index, block_time FROM paired
    UNION ALL
    SELECT 'inputs', true, tx_id, input_index, type, amount, block_height, tx_index, block_time FROM feed_inputs
    UNION ALL
    SELECT 'outputs', true, tx_id, output_index, type, amount, block_height, tx_index, block_time FROM feed_outputs
    UNION ALL
    SELECT 'receipts', true, tx_id, receipt_index, type, amount, block_height, tx_index, block_time FROM feed_receipts
),
stored AS (SELECT DISTINCT ON (entity, tx_id, own_index) * FROM offered ORDER BY in_feed, block_height, tx_index),
found AS (SELECT * FROM stored WHERE tx_id IN (SELECT tx_id FROM stored WHERE entity = 'transactions')),
lookups AS (SELECT tx_id FROM status_updates UNION SELECT tx_id FROM paired WHERE tx_id IS NOT NULL)
SELECT 'tx_id' AS field_name, tx_id AS field_value, tx_id, coalesce(entity, 'none') AS entity,
    coalesce(own_index, 0) AS row_index, type, nullif(concat_ws('-', block_height, tx_index, own_index), '') AS cursor,
    amount, block_time
FROM lookups LEFT JOIN found USING (tx_id)
