feed_outputs AS (
    SELECT block_height, block_time, tx_index, tx_id, output_index, type, input_index,
        '0x' || lower(hex(COLUMNS(['to_id', 'asset_id', 'contract_id', 'balance_root', 'state_root']))),
        ((amount::HUGEINT + 9223372036854775808) % 18446744073709551616 - 9223372036854775808)::BIGINT AS amount
    FROM (
        SELECT *, unnest(item) FROM (
            SELECT block_height, block_time, tx_index, tx_id,
                unnest(range(len(t.outputs)))::INT AS output_index, unnest(t.outputs) AS item
            FROM paired
        )
    )
)
