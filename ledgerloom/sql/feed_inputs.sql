feed_inputs AS (
    SELECT block_height, block_time, tx_index, tx_id, input_index, split_part(type, '_', 1) AS type,
        '0x' || lower(hex(utxo_id.tx_id)) || printf('%04x', utxo_id.output_index) AS utxo_id,
        tx_pointer.block_height || '-' || tx_pointer.tx_index AS tx_pointer,
        '0x' || lower(hex(COLUMNS([
            'owner', 'asset_id', 'contract_id', 'balance_root', 'state_root', 'sender', 'recipient', 'nonce',
            'data', 'predicate', 'predicate_data']))),
        ((COLUMNS(['amount', 'predicate_gas_used'])::HUGEINT + 9223372036854775808)
            % 18446744073709551616 - 9223372036854775808)::BIGINT,
        octet_length(COLUMNS(['data', 'predicate', 'predicate_data']))::INT AS "\0_length",
        CASE WHEN type IN ('coin_signed', 'message_data_signed') THEN witness_index
            WHEN type != 'contract' THEN 0 END AS witness_index
    FROM (
        SELECT * REPLACE (
            if(type LIKE '%signed', ''::BLOB, predicate) AS predicate,
            if(type LIKE '%signed', ''::BLOB, predicate_data) AS predicate_data,
            if(type LIKE '%signed', 0, predicate_gas_used) AS predicate_gas_used,
            if(type LIKE 'message_coin%', ''::BLOB, data) AS data)
        FROM (
            SELECT *, unnest(item) FROM (
                SELECT block_height, block_time, tx_index, tx_id,
                    unnest(range(len(t.inputs)))::INT AS input_index, unnest(t.inputs) AS item
                FROM paired
            )
        )
    )
)
