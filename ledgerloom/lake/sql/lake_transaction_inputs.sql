WITH @include feed,
@include feed_inputs
SELECT block_height AS blockHeight, tx_index AS txIndex, type || 'Inputs' AS listName,
    (row_number() OVER (PARTITION BY block_height, tx_index, type ORDER BY input_index) - 1)::INT AS listIndex,
    utxo_id AS utxoId, tx_pointer AS txPointer, contract_id AS contractId, balance_root AS balanceRoot,
    state_root AS stateRoot, amount, asset_id AS assetId, owner, sender, recipient, nonce, data, predicate,
    predicate_data AS predicateData, predicate_gas_used AS predicateGasUsed,
    if(type = 'message', predicate_length, NULL)::BIGINT AS predicateLength,
    if(type = 'message', predicate_data_length, NULL)::BIGINT AS predicateDataLength,
    witness_index::BIGINT AS witnessIndex
FROM feed_inputs
