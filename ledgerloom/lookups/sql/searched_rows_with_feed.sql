WITH @include history,
@include feed,
@include feed_inputs,
@include feed_outputs,
@include feed_receipts,
delivered AS (
    SELECT 'inputs' AS entity, tx_id, input_index AS row_index, owner AS party, asset_id, block_height, tx_index
    FROM feed_inputs
    UNION ALL SELECT 'outputs', tx_id, output_index, to_id, asset_id, block_height, tx_index FROM feed_outputs
    UNION ALL
    SELECT 'receipts', tx_id, receipt_index, if(type IN ('mint', 'burn'), contract_id, id), asset_id, block_height,
        tx_index
    FROM feed_receipts
)
(SELECT DISTINCT ON (entity, tx_id, row_index) * EXCLUDE (tx_index) FROM delivered ORDER BY block_height, tx_index)
UNION SELECT 'inputs', tx_id, input_index, owner_id, asset_id, block_height FROM inputs
UNION SELECT 'outputs', tx_id, output_index, to_address, asset_id, block_height FROM outputs
UNION
SELECT 'receipts', tx_id, receipt_index, coalesce(contract_id, from_contract_id), asset_id, block_height FROM receipts
