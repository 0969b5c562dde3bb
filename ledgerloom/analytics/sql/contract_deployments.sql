WITH @include history,
deployed AS (
    SELECT DISTINCT ON (contract_id) * FROM outputs WHERE type = 'contract_created' AND contract_id IS NOT NULL
    ORDER BY block_height, tx_index, output_index, tx_id
),
payers AS (
    SELECT tx_id, any_value(coalesce(owner_id, recipient_address) ORDER BY input_index) AS deployer
    FROM inputs GROUP BY ALL
)
SELECT d.contract_id, d.tx_id, d.block_height AS deployed_height, d.block_time AS deployed_at, deployer,
    count(r.tx_id) AS call_count, min(r.block_height) AS first_call_height, max(r.block_height) AS last_call_height,
    min(r.block_height - d.block_height) AS blocks_to_first_call
FROM deployed d LEFT JOIN payers USING (tx_id)
LEFT JOIN receipts r ON r.type = 'call' AND r.to_contract_id = d.contract_id
GROUP BY ALL
