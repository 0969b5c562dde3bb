@include feed,
feed_transactions AS (
    SELECT block_height, block_seconds, block_time, header, producer, tx_index, tx_id, type,
        lower(s.result) AS status, subsection_index, subsections_number, upgrade_purpose,
        '0x' || lower(hex(COLUMNS([
            'bytecode_root', 'blob_id', 'mint_asset_id', 'receipts_root', 'salt', 'raw_payload', 'script',
            'script_data']))),
        ((COLUMNS(['mint_amount', 'mint_gas_price', 'script_gas_limit'])::HUGEINT + 9223372036854775808)
            % 18446744073709551616 - 9223372036854775808)::BIGINT,
        CASE WHEN type = 'upload' THEN bytecode_witness_index END AS bytecode_witness_index,
        CASE WHEN type != 'mint' THEN coalesce(policies.maturity::HUGEINT % 4294967296, 0) END::BIGINT AS maturity,
        tx_pointer.block_height || '-' || tx_pointer.tx_index AS tx_pointer,
        octet_length(COLUMNS(['script', 'script_data'])) AS "\0_length",
        coalesce(len(COLUMNS(['storage_slots', 'proof_set', 'witnesses', 'inputs', 'outputs'])), 0) AS "\0_count"
    FROM (SELECT *, unnest(t) FROM paired)
)
