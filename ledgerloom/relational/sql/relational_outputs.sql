WITH @include feed,
@include feed_outputs
SELECT block_height, tx_index, output_index, tx_id, concat_ws('-', block_height, tx_index, output_index) AS "cursor",
    type, amount, asset_id, to_id AS to_address, state_root, balance_root, input_index, contract_id, block_time
FROM feed_outputs
