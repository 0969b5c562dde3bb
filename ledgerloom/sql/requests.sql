@include history,
indexed AS (
    SELECT 'transactions' AS entity, tx_id, [block_height, tx_index] AS place,
        unnest(['type', 'status']) AS field_name, unnest([type, status]) AS field_value FROM transactions
    UNION ALL
    SELECT 'inputs', tx_id, [block_height, tx_index, input_index],
        unnest(['owner_id', 'contract_id', 'asset_id']), unnest([owner_id, contract_id, asset_id]) FROM inputs
    UNION ALL
    SELECT 'outputs', tx_id, [block_height, tx_index, output_index],
        unnest(['to_address', 'asset_id']), unnest([to_address, asset_id]) FROM outputs
    UNION ALL
    SELECT 'receipts', tx_id, [block_height, tx_index, receipt_index],
        unnest(['contract_id', 'to_contract_id', 'to_address', 'sub_id']),
        unnest([contract_id, to_contract_id, to_address, sub_id]) FROM receipts
    UNION ALL
    SELECT 'messages', NULL, [block_height, message_index],
        unnest(['sender', 'recipient']), unnest([sender, recipient]) FROM messages
),
requests AS (
    SELECT *,
        list_transform(string_split(after_cursor, '-'), lambda part: TRY_CAST(part AS BIGINT)) AS after_place,
        CASE
            WHEN api_role NOT IN ('ADMIN', 'AMM', 'BUILDER') THEN 'forbidden'
            WHEN field_value IS NULL OR field_name IS NULL OR entity || '.' || field_name NOT IN (
                'transactions.type', 'transactions.status', 'inputs.owner_id', 'inputs.contract_id',
                'inputs.asset_id', 'outputs.to_address', 'outputs.asset_id', 'receipts.contract_id',
                'receipts.to_contract_id', 'receipts.to_address', 'receipts.sub_id', 'messages.sender',
                'messages.recipient') THEN 'bad_field'
            WHEN NOT regexp_full_match(
                after_cursor,
                '[0-9]{1,18}' || repeat('-[0-9]{1,18}', if(entity IN ('transactions', 'messages'), 1, 2))
            ) THEN 'bad_cursor'
            ELSE 'ok'
        END AS verdict
    FROM lookup_requests WHERE entity != 'blocks'
),
matching AS (
    SELECT request_id, entity, tx_id, place, array_to_string(place, '-') AS "cursor",
        row_number() OVER (PARTITION BY request_id ORDER BY place, tx_id)::INT AS page_position,
        least(coalesce(page_size, 100), 100) AS page_size
    FROM requests JOIN indexed USING (entity, field_name, field_value)
    WHERE verdict = 'ok' AND (after_cursor IS NULL OR place > after_place)
        AND (api_role != 'BUILDER' OR place[1] > (SELECT max(block_height) - 600 FROM blocks))
)
