WITH @include feed,
@include feed_receipts
SELECT block_height, tx_index, receipt_index, tx_id,
    concat_ws('-', block_height, tx_index, receipt_index) AS "cursor", type,
    if(type IN ('call', 'transfer', 'transfer_out'), id, NULL) AS from_contract_id,
    if(type = 'transfer_out', NULL, to_id) AS to_contract_id,
    CASE WHEN type IN ('mint', 'burn') THEN contract_id
        WHEN type NOT IN ('call', 'transfer', 'transfer_out') THEN id END AS contract_id,
    if(type = 'transfer_out', to_id, NULL) AS to_address, amount, asset_id, gas, param1, param2, pc, instr_start,
    val, ptr, len, digest, data, ra, rb, rc, rd, reason AS panic_reason,
    if(instruction >= 2147483648, instruction - 4294967296, instruction)::INT AS panic_instruction,
    if(result = 'GenericFailure', 'generic_failure(' || unsigned_code || ')', lower(result)) AS result,
    gas_used, sender AS sender_address, recipient AS recipient_address, nonce, sub_id, block_time
FROM feed_receipts
