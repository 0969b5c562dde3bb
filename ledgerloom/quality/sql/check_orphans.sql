WITH @include history,
children AS (
    SELECT 'transactions' AS child_table, block_height, tx_id FROM transactions
    UNION ALL SELECT 'inputs', block_height, tx_id FROM inputs
    UNION ALL SELECT 'outputs', block_height, tx_id FROM outputs
    UNION ALL SELECT 'receipts', block_height, tx_id FROM receipts
    UNION ALL SELECT 'messages', block_height, NULL FROM messages
)
SELECT child_table, 'blocks' AS parent_table, block_height::VARCHAR AS parent_key, count(*) AS orphan_rows,
    min(block_height) AS first_height
FROM children ANTI JOIN blocks USING (block_height) GROUP BY ALL
UNION ALL
SELECT child_table, 'transactions', tx_id, count(*), min(block_height)
FROM children ANTI JOIN transactions USING (tx_id) WHERE child_table != 'messages' GROUP BY ALL
