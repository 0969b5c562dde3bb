WITH @include history,
completed AS (
    SELECT i.tx_id, i.type, coalesce(i.asset_id, o.asset_id) AS asset_id,
        coalesce(i.unsigned_amount, if(i.type = 'coin', o.unsigned_amount, NULL)) AS unsigned_amount
    FROM inputs i LEFT JOIN outputs o ON i.utxo_id = o.tx_id || printf('%04x', o.output_index)
),
movements AS (
    SELECT tx_id, unsigned_amount AS incoming FROM completed
    WHERE type = 'message' OR type = 'coin' AND asset_id = '0x' || repeat('ba', 32)
    UNION ALL BY NAME
    SELECT tx_id, unsigned_amount AS outgoing FROM outputs
    WHERE type IN ('coin', 'change') AND asset_id = '0x' || repeat('ba', 32)
    UNION ALL BY NAME
    SELECT tx_id, unsigned_amount AS sent FROM receipts
    WHERE (type = 'message_out' OR asset_id = '0x' || repeat('ba', 32) AND from_contract_id = '0x' || repeat('0', 64))
        AND tx_id IN (SELECT tx_id FROM receipts WHERE type = 'script_result' AND result = 'success')
),
fees AS (
    SELECT tx_id, block_height, coalesce(sum(incoming), 0)::DECIMAL(38, 0) AS paid_in,
        coalesce(sum(outgoing), 0)::DECIMAL(38, 0) AS paid_out, coalesce(sum(sent), 0)::DECIMAL(38, 0) AS forwarded,
        paid_in - paid_out - forwarded AS fee
    FROM transactions LEFT JOIN movements USING (tx_id) WHERE type != 'mint' GROUP BY tx_id, block_height
),
mints AS (
    SELECT block_height, coalesce(sum(mint_amount::HUGEINT & 18446744073709551615), 0)::DECIMAL(38, 0) AS minted
    FROM transactions WHERE type = 'mint' GROUP BY block_height
)
SELECT fees.*, sum(fee) OVER (PARTITION BY block_height) - minted AS block_difference
FROM fees LEFT JOIN mints USING (block_height)
