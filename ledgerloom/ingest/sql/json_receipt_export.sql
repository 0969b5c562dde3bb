WITH @include feed,
written AS (
    SELECT block_height, tx_index, receipt_index, type,
        '0x' || lower(hex(COLUMNS([
            'id', 'to', 'asset_id', 'contract_id', 'sub_id', 'sender', 'recipient', 'nonce', 'digest', 'data']))),
        COLUMNS([
            'amount', 'gas', 'param1', 'param2', 'pc', 'is', 'val', 'ptr', 'len', 'ra', 'rb', 'rc', 'rd', 'gas_used'
        ])::VARCHAR,
        struct_pack(reason, instruction) AS reason,
        if(result = 'GenericFailure', json_object(result, failure_code::UBIGINT), to_json(result)) AS result
    FROM (
        SELECT *, unnest(item), item.to_id AS "to", item.instr_start AS "is" FROM (
            SELECT block_height, tx_index, unnest(range(len(s.receipts)))::INT AS receipt_index,
                unnest(s.receipts) AS item
            FROM paired
        )
    )
)
SELECT block_height, tx_index, receipt_index,
    CASE
        WHEN type = 'call' THEN to_json(struct_pack(type, id, "to", amount, asset_id, gas, param1, param2, pc, "is"))
        WHEN type = 'return' THEN to_json(struct_pack(type, id, val, pc, "is"))
        WHEN type = 'return_data' THEN to_json(struct_pack(type, id, ptr, len, digest, pc, "is", data))
        WHEN type = 'panic' THEN to_json(struct_pack(type, id, reason, pc, "is", contract_id))
        WHEN type = 'revert' THEN to_json(struct_pack(type, id, ra, pc, "is"))
        WHEN type = 'log' THEN to_json(struct_pack(type, id, ra, rb, rc, rd, pc, "is"))
        WHEN type = 'log_data' THEN to_json(struct_pack(type, id, ra, rb, ptr, len, digest, pc, "is", data))
        WHEN type LIKE 'transfer%' THEN to_json(struct_pack(type, id, "to", amount, asset_id, pc, "is"))
        WHEN type = 'script_result' THEN to_json(struct_pack(type, result, gas_used))
        WHEN type = 'message_out' THEN to_json(struct_pack(type, sender, recipient, amount, nonce, len, digest, data))
        ELSE to_json(struct_pack(type, sub_id, contract_id, val, pc, "is"))
    END::VARCHAR AS payload
FROM written
