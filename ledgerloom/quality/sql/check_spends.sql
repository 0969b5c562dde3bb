WITH @include history,
checked AS (
    SELECT s.tx_id, s.input_index, s.block_height, s.utxo_id,
        c.utxo_id IS NULL AS unknown_coin,
        s.utxo_id IS NOT NULL AND row_number() OVER (
            PARTITION BY s.utxo_id ORDER BY s.block_height, s.tx_index, s.input_index, s.tx_id) > 1 AS double_spend,
        NOT unknown_coin AND [s.block_height, s.tx_index] <= [c.block_height, c.tx_index] AS spent_early,
        NOT unknown_coin AND (s.amount IS DISTINCT FROM c.amount OR s.asset_id IS DISTINCT FROM c.asset_id
            OR s.owner_id IS DISTINCT FROM c.to_address) AS mismatch
    FROM spends s LEFT JOIN coins c ON c.utxo_id = s.utxo_id
)
SELECT tx_id, input_index, problem, block_height, utxo_id
FROM (UNPIVOT checked ON unknown_coin, double_spend, spent_early, mismatch INTO NAME problem VALUE applies)
WHERE applies
