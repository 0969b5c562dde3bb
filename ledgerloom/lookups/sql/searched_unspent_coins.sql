WITH @include history
SELECT utxo_id, to_address AS party, asset_id, block_height
FROM coins ANTI JOIN (SELECT utxo_id FROM inputs WHERE type IN ('coin', 'contract')) USING (utxo_id)
