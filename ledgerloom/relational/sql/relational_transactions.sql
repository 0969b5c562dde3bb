WITH @include feed_transactions
SELECT block_height, tx_index, tx_id, block_height || '-' || tx_index AS "cursor", type, status, blob_id,
    bytecode_root, bytecode_witness_index, mint_amount, mint_asset_id, mint_gas_price, receipts_root, salt,
    script_gas_limit, subsection_index, subsections_number, tx_pointer,
    '0x' || lower(hex(coalesce(upgrade_purpose.checksum, upgrade_purpose.root))) AS upgrade_purpose, maturity,
    script_length::INT AS script_length, script_data_length::INT AS script_data_length,
    storage_slots_count::INT AS storage_slots_count, proof_set_count::INT AS proof_set_count,
    witnesses_count::INT AS witnesses_count, inputs_count::INT AS inputs_count, outputs_count::INT AS outputs_count,
    block_time
FROM feed_transactions
