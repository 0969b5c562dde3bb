WITH @include history,
paid AS (
    SELECT tx_id, asset_id, min(block_height) AS block_height, sum(unsigned_amount) AS amount
    FROM coins WHERE type != 'variable' AND asset_id IS NOT NULL GROUP BY ALL
),
funded AS (
    SELECT tx_id, if(type = 'coin', asset_id, '0x' || repeat('ba', 32)) AS asset_id, sum(unsigned_amount) AS amount
    FROM inputs WHERE type IN ('coin', 'message') GROUP BY ALL
)
SELECT tx_id, asset_id, block_height, coalesce(funded.amount, 0)::DECIMAL(38, 0) AS brought,
    paid.amount::DECIMAL(38, 0) AS paid_out
FROM paid LEFT JOIN funded USING (tx_id, asset_id) WHERE paid_out > brought
