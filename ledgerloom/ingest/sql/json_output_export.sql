WITH @include history
SELECT tx_id, output_index, payload, strlen(payload)::INT AS size_bytes
FROM (
    SELECT *, CASE
        WHEN type IN ('coin', 'change', 'variable') THEN json_object(
            'type', upper(type[1]) || type[2:], 'amount', unsigned_amount::VARCHAR, 'asset_id', asset_id,
            'to', to_address)
        WHEN type = 'contract' THEN json_object(
            'type', 'Contract', 'balance_root', '0x' || repeat('0', 64), 'input_index', input_index,
            'state_root', state_root)
        WHEN type = 'contract_created' THEN json_object(
            'type', 'ContractCreated', 'contract_id', contract_id, 'state_root', state_root)
    END::VARCHAR AS payload
    FROM outputs
)
WHERE payload IS NOT NULL
