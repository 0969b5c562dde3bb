WITH @include feed,
@include feed_inputs
SELECT 'transaction_input_asset_ids' AS table_name, block_height, tx_index,
    (row_number() OVER (PARTITION BY block_height, tx_index ORDER BY input_index) - 1)::INT AS entry_index, tx_id,
    if(type = 'coin', asset_id, '0x' || repeat('ba', 32)) AS entry_id, block_time
FROM feed_inputs WHERE type != 'contract'
UNION
SELECT 'transaction_input_contracts', block_height, tx_index,
    (dense_rank() OVER (PARTITION BY block_height, tx_index ORDER BY contract_id) - 1)::INT, tx_id,
    contract_id, block_time
FROM feed_inputs WHERE type = 'contract'
