WITH @include feed,
@include feed_inputs
SELECT block_height, tx_index, input_index, tx_id, concat_ws('-', block_height, tx_index, input_index) AS "cursor",
    type, utxo_id, amount, asset_id, owner AS owner_id, balance_root, contract_id, state_root, tx_pointer,
    sender AS sender_address, recipient AS recipient_address, nonce, data, data_length, witness_index,
    predicate_gas_used, predicate, predicate_data, predicate_length, predicate_data_length, block_time
FROM feed_inputs
