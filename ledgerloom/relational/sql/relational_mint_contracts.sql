WITH @include feed
SELECT block_height, tx_index, tx_id, '0x' || lower(hex(i.contract_id)) AS contract_id,
    '0x' || lower(hex(i.utxo_id.tx_id)) || printf('%04x', i.utxo_id.output_index) AS utxo_id,
    i.tx_pointer.block_height || '-' || i.tx_pointer.tx_index AS tx_pointer,
    '0x' || lower(hex(i.balance_root)) AS input_balance_root, '0x' || lower(hex(i.state_root)) AS input_state_root,
    o.input_index AS input_index, '0x' || lower(hex(o.balance_root)) AS output_balance_root,
    '0x' || lower(hex(o.state_root)) AS output_state_root, block_time
FROM (SELECT *, t.input_contract AS i, t.output_contract AS o FROM paired WHERE t.type = 'mint')
