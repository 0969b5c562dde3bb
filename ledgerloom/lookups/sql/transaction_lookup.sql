WITH @include history,
lookups AS (
    SELECT 'tx_id' AS field_name, tx_id AS field_value FROM status_updates
    UNION SELECT 'blob_id', blob_id FROM transactions WHERE blob_id IS NOT NULL
),
found AS (
    SELECT field_name, field_value, tx_id
    FROM lookups LEFT JOIN (
        SELECT 'tx_id' AS field_name, tx_id AS field_value, tx_id FROM transactions
        UNION ALL SELECT 'blob_id', blob_id, tx_id FROM transactions
    ) USING (field_name, field_value)
),
stored AS (
    SELECT 'transactions' AS entity, * FROM transactions
    UNION ALL BY NAME SELECT 'inputs' AS entity, input_index AS own_index, * FROM inputs
    UNION ALL BY NAME SELECT 'outputs' AS entity, output_index AS own_index, * FROM outputs
    UNION ALL BY NAME SELECT 'receipts' AS entity, receipt_index AS own_index, * FROM receipts
)
SELECT field_name, field_value, coalesce(tx_id, field_value) AS tx_id, coalesce(entity, 'none') AS entity,
    coalesce(own_index, 0) AS row_index, type, nullif(concat_ws('-', block_height, tx_index, own_index), '') AS cursor,
    amount, block_time
FROM found LEFT JOIN stored USING (tx_id)
