WITH @include history,
per_block AS (
    SELECT contract_id, sub_id, block_height, sum(if(type = 'mint', unsigned_val, 0))::DECIMAL(38, 0) AS minted,
        sum(if(type = 'burn', unsigned_val, 0))::DECIMAL(38, 0) AS burned
    FROM effective_receipts
    WHERE type IN ('mint', 'burn') AND contract_id IS NOT NULL AND sub_id IS NOT NULL AND val IS NOT NULL
    GROUP BY ALL
)
SELECT *, max(supply) OVER (PARTITION BY contract_id, sub_id ORDER BY block_height) AS peak_supply
FROM (
    SELECT *, sum(minted - burned) OVER (PARTITION BY contract_id, sub_id ORDER BY block_height) AS supply
    FROM per_block
)
