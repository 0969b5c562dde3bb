WITH @include feed,
@include feed_outputs
SELECT block_height AS blockHeight, tx_index AS txIndex, replace(type, '_c', 'C') || 'Outputs' AS listName,
    (row_number() OVER (PARTITION BY block_height, tx_index, type ORDER BY output_index) - 1)::INT AS listIndex,
    output_index AS outputIndex, amount, asset_id AS assetId, to_id AS toAddress, input_index::BIGINT AS inputIndex,
    balance_root AS balanceRoot, state_root AS stateRoot, contract_id AS contractId
FROM feed_outputs
