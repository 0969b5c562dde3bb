@include history,
balances AS (
    SELECT to_address AS address, asset_id, sum(unsigned_amount)::DECIMAL(38, 0) AS balance,
        count(*) AS coin_count, max(unsigned_amount)::DECIMAL(38, 0) AS largest_coin,
        min(block_height) AS oldest_height
    FROM coins ANTI JOIN spends USING (utxo_id)
    WHERE to_address IS NOT NULL AND asset_id IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL HAVING balance > 0
)
