feed_receipts AS (
    SELECT block_height, block_seconds, block_time, version, producer, tx_index, tx_id, receipt_index, type,
        reason, instruction, result, failure_code AS unsigned_code, octet_length(data) AS data_length,
        '0x' || lower(hex(COLUMNS([
            'id', 'to_id', 'asset_id', 'contract_id', 'sub_id', 'sender', 'recipient', 'nonce', 'digest', 'data']))),
        ((COLUMNS([
            'amount', 'gas', 'param1', 'param2', 'pc', 'instr_start', 'val', 'ptr', 'len', 'ra', 'rb', 'rc', 'rd',
            'gas_used', 'failure_code'])::HUGEINT + 9223372036854775808)
            % 18446744073709551616 - 9223372036854775808)::BIGINT
    FROM (
        SELECT *, unnest(item) FROM (
            SELECT block_height, block_seconds, block_time, header.version, producer, tx_index, tx_id,
                unnest(range(len(s.receipts)))::INT AS receipt_index, unnest(s.receipts) AS item
            FROM paired
        )
    )
)
