WITH @include history,
@include feed,
@include feed_inputs,
@include feed_outputs,
records AS (
    SELECT utxo_id, 'unspent' AS status, 'output_' || type AS type, tx_id, block_height, tx_index, amount, asset_id,
        to_address, NULL AS contract_id, output_index AS own_index
    FROM coins
    UNION ALL
    SELECT tx_id || printf('%04x', output_index), 'unspent', 'output_' || type, tx_id, block_height, tx_index,
        amount, asset_id, to_id, NULL, output_index
    FROM feed_outputs WHERE type IN ('coin', 'change', 'variable')
    UNION ALL
    SELECT utxo_id, 'spent', 'input_' || type, tx_id, block_height, tx_index, amount, asset_id, owner_id,
        contract_id, input_index
    FROM inputs WHERE type IN ('coin', 'contract')
    UNION ALL
    SELECT utxo_id, 'spent', 'input_' || type, tx_id, block_height, tx_index, amount, asset_id, owner,
        contract_id, input_index
    FROM feed_inputs WHERE type IN ('coin', 'contract')
)
SELECT DISTINCT ON (utxo_id) * EXCLUDE (own_index) FROM records WHERE utxo_id IS NOT NULL
ORDER BY status, block_height DESC, tx_index DESC, own_index DESC, tx_id DESC
