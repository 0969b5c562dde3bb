WITH @include history
SELECT s.tx_id, s.input_index, utxo_id, to_address, c.asset_id, c.unsigned_amount::DECIMAL(38, 0) AS amount,
    epoch_us(s.block_time) // 1000000 - epoch_us(c.block_time) // 1000000 AS held_seconds
FROM spends s JOIN coins c USING (utxo_id)
WHERE epoch_us(s.block_time) - epoch_us(c.block_time) BETWEEN 0 AND 3600000000
